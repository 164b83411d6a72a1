"""From sign-up to first order, from first to second order, and what experiments change on the way."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import day_offset, month_start
from orderlens.functions.money import percent
from orderlens.operators.dedupe import current_orders
from orderlens.operators.ranking import group_medians
from orderlens.plans._sql import CURRENT_ORDERS_CTE, pct_sql
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _dated_orders(shop_orders: DataFrame) -> DataFrame:
    """Current orders with a customer and a purchase time."""
    orders = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    return orders.where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull())


def signup_conversion_by_cohort(signups: DataFrame, shop_orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Per sign-up month: who ordered before signing up, who after, how soon, and the median wait."""
    joined = (signups.where(F.col("registered_at").isNotNull()).groupBy("customer_id")
              .agg(F.min("registered_at").alias("signed_up")))
    firsts = _dated_orders(shop_orders).groupBy("customer_id").agg(F.min(TS).alias("first_order"))
    wait = F.timestamp_diff("MICROSECOND", F.col("signed_up"), F.col("first_order"))
    waits = cut_lineage(joined.join(firsts, "customer_id", "left")
                        .select(month_start("signed_up").alias("signup_month"), wait.alias("_wait")))
    counts = waits.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.coalesce(F.col("_wait") < 0, F.lit(False))).alias("ordered_before"),
        F.count_if(F.coalesce(F.col("_wait") >= 0, F.lit(False))).alias("converted"),
        F.count_if(F.coalesce(F.col("_wait").between(0, window_days * _MICROS_PER_DAY), F.lit(False)))
        .alias("converted_in_window"))
    medians = group_medians(waits.where(F.col("_wait") >= 0), "signup_month", "_wait", _MICROS_PER_HOUR)
    return counts.join(medians, "signup_month", "left").select(
        "signup_month", "signups", "ordered_before", "converted", "converted_in_window",
        percent("converted", "signups").alias("conversion_pct"),
        (F.col("median") / _MICROS_PER_DAY).alias("median_days"))


def repeat_purchase_gap(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per first-purchase cohort: customers by days between their first and second paid order.

    At most two orders per customer leave each task, so a very active account costs no more
    than others. Customers with fewer than two paid orders have a NULL gap.
    """
    orders = cut_lineage(_dated_orders(shop_orders).select("order_id", "customer_id", TS))
    cohorts = orders.groupBy("customer_id").agg(month_start(F.min(TS)).alias("cohort_month"))
    in_order = Window.partitionBy("customer_id").orderBy(TS)
    first_two = (orders.join(payments.select("order_id").distinct(), "order_id")
                 .withColumn("_nth", F.row_number().over(in_order)).where(F.col("_nth") <= 2)
                 .groupBy("customer_id").agg(F.min(TS).alias("_first"), F.max(TS).alias("_second"),
                                             F.max("_nth").alias("_orders")))
    gap = F.when(F.col("_orders") == 2, day_offset(F.col("_first").cast("date"), F.col("_second").cast("date")))
    counts = (cohorts.join(first_two, "customer_id", "left").groupBy("cohort_month", gap.alias("gap_days"))
              .agg(F.count(F.lit(1)).alias("customers")))
    cohort = Window.partitionBy("cohort_month")
    upto = cohort.orderBy(F.col("gap_days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    share = percent(F.sum("customers").over(upto), F.sum("customers").over(cohort))
    return counts.select("cohort_month", "gap_days", "customers",
                         F.when(F.col("gap_days").isNotNull(), share).alias("cumulative_pct"))


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from zero; called on one row per variant."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)), na_action="ignore").astype(float)


def experiment_order_readout(assignments: DataFrame, shop_orders: DataFrame, window_days: int = 30,
                             control: str = "control") -> DataFrame:
    """Share of each variant's customers who order within the window, tested against control.

    Customers seen in several variants of an experiment are left out of it.
    """
    starts = cut_lineage(
        assignments.where(F.col("variant").isNotNull()).groupBy("experiment_id", "customer_id")
        .agg(F.min("assigned_at").alias("start"), F.min("variant").alias("variant"), F.max("variant").alias("_other"))
        .where(F.col("variant") == F.col("_other")).drop("_other"))
    waited = F.timestamp_diff("MICROSECOND", F.col("start"), F.col(TS))
    converts = (_dated_orders(shop_orders).join(starts, "customer_id")
                .where((waited >= 0) & (waited < window_days * _MICROS_PER_DAY))
                .select("experiment_id", "customer_id").distinct().withColumn("_converted", F.lit(1)))
    per = (starts.join(converts, ["experiment_id", "customer_id"], "left").groupBy("experiment_id", "variant")
           .agg(F.count(F.lit(1)).alias("customers"), F.count("_converted").alias("converted")))
    is_control, experiment = F.col("variant") == control, Window.partitionBy("experiment_id")
    per = per.withColumns({"_m": F.max(F.when(is_control, F.col("customers"))).over(experiment),
                           "_c": F.max(F.when(is_control, F.col("converted"))).over(experiment)})
    both = (F.col("converted") + F.col("_c")) / (F.col("customers") + F.col("_m"))
    root = F.sqrt(both * (1 - both) * (1 / F.col("customers") + 1 / F.col("_m")))
    difference = F.col("converted") / F.col("customers") - F.col("_c") / F.col("_m")
    z = F.when(~is_control, F.try_divide(difference, root))
    return per.select("experiment_id", "variant", "customers", "converted",
                      percent("converted", "customers").alias("conversion_pct"), z.alias("z")) \
        .withColumn("p_value", two_sided_p("z"))


SIGNUP_CONVERSION_BY_COHORT_SQL = CURRENT_ORDERS_CTE + """, s AS (
  SELECT customer_id, min(registered_at) AS t FROM signups WHERE registered_at IS NOT NULL GROUP BY 1
), f AS (
  SELECT customer_id, min(order_purchase_timestamp) AS o FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
), w AS (
  SELECT date_trunc('month', t)::DATE AS m, epoch_us(o) - epoch_us(t) AS wait FROM s LEFT JOIN f USING (customer_id)
), c AS (
  SELECT m, count(*) AS n, count(*) FILTER (WHERE wait < 0) AS b, count(*) FILTER (WHERE wait >= 0) AS c,
         count(*) FILTER (WHERE wait BETWEEN 0 AND 2592000000000) AS w,
         median(wait::DOUBLE) FILTER (WHERE wait >= 0) AS med
  FROM w GROUP BY m
)
SELECT m AS signup_month, n::BIGINT AS signups, b::BIGINT AS ordered_before, c::BIGINT AS converted,
       w::BIGINT AS converted_in_window, {pct} AS conversion_pct, med / 86400000000 AS median_days FROM c
""".replace("{pct}", pct_sql("c", "n"))

REPEAT_PURCHASE_GAP_SQL = CURRENT_ORDERS_CTE + """, o AS (
  SELECT * FROM cur WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), c AS (SELECT customer_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS m FROM o GROUP BY 1
), p AS (
  SELECT customer_id, order_purchase_timestamp::DATE AS d,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp) AS nth
  FROM o WHERE order_id IN (SELECT order_id FROM payments)
), g AS (
  SELECT c.m, (b.d - a.d)::BIGINT AS gap FROM c LEFT JOIN p a ON a.customer_id = c.customer_id AND a.nth = 1
  LEFT JOIN p b ON b.customer_id = c.customer_id AND b.nth = 2
), n AS (SELECT m, gap, count(*) AS k FROM g GROUP BY 1, 2),
r AS (
  SELECT *, sum(k) OVER (PARTITION BY m ORDER BY gap NULLS LAST) AS run, sum(k) OVER (PARTITION BY m) AS total FROM n
)
SELECT m AS cohort_month, gap AS gap_days, k::BIGINT AS customers,
       CASE WHEN gap IS NOT NULL THEN {pct} END AS cumulative_pct FROM r
""".replace("{pct}", pct_sql("run", "total"))
