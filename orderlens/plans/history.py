"""Point-in-time histories, appended one month end at a time.

For each month end M the segment table is computed from the orders purchased
on or before M (their current versions) and written as the partition
``as_of=M`` of a history table. Each customer's running totals are computed once per run, with one
row for each month in which they change; a month end then only filters and labels them. Months already
present are skipped, so a rerun after a stop resumes at the first month not written; ``rewrite`` forces
given months to be recomputed and replaced. Each month is one write that replaces
only its own partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_ends, month_start, months_before
from orderlens.functions.money import MONEY, exact_sum, percent, to_cents
from orderlens.operators.dedupe import latest_per_key
from orderlens.operators.ranking import group_medians
from orderlens.operators.scalars import with_row
from orderlens.plans._sql import pct_sql
from orderlens.plans.revenue import paid_orders
from orderlens.plans.segments import action_label, segments_monthly_history_sql
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"
# Medians first count revenues in bins of this width, then sort only the middle bin.
MEDIAN_BIN_CENTS = 1000
SEGMENTS_SCHEMA = ("customer_id string, total_orders long, total_revenue decimal(28,2), action_segment string, "
                   "as_of date")
FIGURES_SCHEMA = "purchase_month date, orders long, delivered_orders long, revenue decimal(28,2), known_at date"


def _written_months(spark, history_dir: str, column: str = "as_of") -> set[dt.date]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(history_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    months = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            months.add(dt.date.fromisoformat(name[len(column) + 1:]))
    return months


def _running_totals(paid: DataFrame) -> DataFrame:
    """Each customer's totals, with one row per month end that changes them.

    A row holds from the month end ``since`` until just before ``until``, or for good where that is NULL.
    """
    changes = (paid.where(F.col(TS).isNotNull()).groupBy("customer_id", F.last_day(TS).alias("since"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"), F.max(TS).alias("last")))
    in_order = Window.partitionBy("customer_id").orderBy("since")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "customer_id", "since", F.lead("since").over(in_order).alias("until"),
        F.sum("orders").over(upto).alias("total_orders"),
        to_cents(F.sum("paid").over(upto), via_thousandths=True).alias("total_revenue"),
        F.max("last").over(upto).cast("date").alias("last_purchase_date"))


def _holds_at(month_end: Column) -> Column:
    return (F.col("since") <= month_end) & (F.col("until").isNull() | (F.col("until") > month_end))


def _month_benchmarks(totals: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Per month end: the sum, count and median of all customers' revenue, the median cut to cents."""
    months = F.filter(F.array(*[F.lit(end) for end in ends]), _holds_at)
    held = (totals.where(F.col("total_revenue").isNotNull())
            .select(F.explode(months).alias("as_of"), "total_revenue",
                    (F.col("total_revenue") * 100).cast("long").alias("cents")))
    moments = held.groupBy("as_of").agg(F.sum("total_revenue").alias("revenue_sum"),
                                        F.count("total_revenue").alias("revenue_n"))
    median = (F.col("median").cast("long").cast("decimal(26,0)") / 100).cast(MONEY)
    return moments.join(group_medians(held, "as_of", "cents", MEDIAN_BIN_CENTS), "as_of") \
        .withColumn("median_revenue", median)


def append_monthly_segments(shop_orders: DataFrame, payments: DataFrame, history_dir: str,
                            first_month: dt.date, last_month: dt.date,
                            rewrite: Iterable[dt.date] = ()) -> DataFrame:
    """Write each missing month end's segments; return the history for the range."""
    spark = shop_orders.sparkSession
    ends = month_ends(first_month, last_month)
    forced = set(rewrite)
    done = _written_months(spark, history_dir) - forced
    pending = [m for m in ends if m not in done]
    if pending:
        totals = cut_lineage(_running_totals(paid_orders(shop_orders, payments)))
        benchmarks = cut_lineage(_month_benchmarks(totals, pending))
    for month_end in pending:
        known = totals.where(_holds_at(F.lit(month_end)))
        (with_row(known, benchmarks.where(F.col("as_of") == F.lit(month_end)).drop("as_of"))
         .withColumn("m3", months_before(month_end, 3)).withColumn("m6", months_before(month_end, 6))
         .select("customer_id", "total_orders", "total_revenue", action_label().alias("action_segment"),
                 F.lit(month_end).alias("as_of"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(history_dir))
    history = spark.read.schema(SEGMENTS_SCHEMA).parquet(history_dir)
    return (history.where(F.col("as_of").isin(*ends))
            .select(F.col("as_of").cast("date").alias("as_of"), "customer_id", "total_orders",
                    "total_revenue", "action_segment"))


def segment_revenue_shares(history: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share per month end and action segment."""
    per = history.groupBy("as_of", "action_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    whole = F.sum("total_revenue").over(Window.partitionBy("as_of"))
    return per.withColumn("pct_of_total_revenue", percent(F.col("total_revenue"), whole))


def _figure_changes(shop_orders: DataFrame, payments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What changes in the monthly figures at each month end, per purchase month.

    An order's version counts from the first month end that knows it until the one that knows a
    newer version. Payments count with it once they are known too. The result has one row
    per pair of months, so every report is a sum over a small table.
    """
    feed = shop_orders.select("order_id", "order_status", TS, "ingested_at",
                              F.last_day("ingested_at").alias("known_from"))
    newer = F.lead("known_from").over(Window.partitionBy("order_id").orderBy("known_from"))
    versions = cut_lineage(
        latest_per_key(feed, ["order_id", "known_from"], "ingested_at").withColumn("known_until", newer)
        .where(F.col(TS).isNotNull())
        .select("order_id", "known_from", "known_until", month_start(TS).alias("purchase_month"),
                F.coalesce(F.col("order_status") == "delivered", F.lit(False)).cast("long").alias("delivered")))
    arrived = arrivals.groupBy("order_id", "payment_sequential").agg(F.min("received_at").alias("received_at"))
    paid = (payments.join(arrived, ["order_id", "payment_sequential"])
            .groupBy("order_id", F.last_day("received_at").alias("paid_from"))
            .agg(exact_sum("payment_value").alias("paid"), F.count("payment_value").alias("amounts")))
    paid_from = F.greatest("known_from", "paid_from")
    paid_versions = (versions.join(paid, "order_id").withColumn("known_from", paid_from)
                     .where(F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until"))))

    def changes(rows: DataFrame, *values: str) -> DataFrame:
        """Each row's values at its start, and their opposites at its end."""
        ends = F.explode(F.array(F.struct(F.col("known_from").alias("at"), F.lit(1).alias("sign")),
                                 F.struct(F.col("known_until").alias("at"), F.lit(-1).alias("sign"))))
        return (rows.select("purchase_month", *values, ends.alias("end")).where(F.col("end.at").isNotNull())
                .groupBy("purchase_month", F.col("end.at").alias("at"))
                .agg(*[F.sum(F.col(v) * F.col("end.sign")).alias(v) for v in values]))

    counted = changes(versions.withColumn("orders", F.lit(1).cast("long")), "orders", "delivered")
    return cut_lineage(counted.unionByName(changes(paid_versions, "paid", "amounts"), allowMissingColumns=True))


def append_monthly_figures(shop_orders: DataFrame, payments: DataFrame, arrivals: DataFrame, folder: str,
                           first_month: dt.date, last_month: dt.date, rewrite: Iterable[dt.date] = ()) -> DataFrame:
    """Monthly orders and revenue as each month end's report would have shown them.

    Month ends already in ``folder`` are kept, except those in ``rewrite``, so a run after a
    stop goes on at the first month not written.
    """
    ends = month_ends(first_month, last_month)
    done = _written_months(shop_orders.sparkSession, folder, "known_at") - set(rewrite)
    pending = [month for month in ends if month not in done]
    changes = _figure_changes(shop_orders, payments, arrivals) if pending else None
    for month_end in pending:
        (changes.where(F.col("at") <= F.lit(month_end)).groupBy("purchase_month")
         .agg(F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered_orders"),
              F.when(F.sum("amounts") > 0, to_cents(F.sum("paid"))).alias("revenue"))
         .where(F.col("orders") > 0).withColumn("known_at", F.lit(month_end)).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("known_at").parquet(folder))
    return (shop_orders.sparkSession.read.schema(FIGURES_SCHEMA).parquet(folder).where(F.col("known_at").isin(*ends))
            .select("known_at", "purchase_month", "orders", "delivered_orders", "revenue"))


def segment_revenue_shares_sql(month_end_dates) -> str:
    return f"""WITH h AS ({segments_monthly_history_sql(month_end_dates)}), s AS (
  SELECT as_of, action_segment, count(*) AS customers, sum(total_revenue) AS revenue FROM h GROUP BY 1, 2
), t AS (SELECT *, sum(revenue) OVER (PARTITION BY as_of) AS whole FROM s)
SELECT as_of, action_segment, customers::BIGINT AS customers, revenue::DECIMAL(28,2) AS total_revenue,
       {pct_sql("revenue", "whole", 100)} AS pct_of_total_revenue
FROM t
"""


def monthly_figures_sql(month_end_dates) -> str:
    ends = ", ".join(f"(DATE '{day.isoformat()}')" for day in month_end_dates)
    return f"""WITH e AS (SELECT * FROM (VALUES {ends}) t(m)), v AS (
  SELECT * FROM (
    SELECT m, o.*, row_number() OVER (PARTITION BY m, order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders o JOIN e ON o.ingested_at::DATE <= m) WHERE rn = 1 AND order_purchase_timestamp IS NOT NULL
), a AS (SELECT order_id, payment_sequential, min(received_at)::DATE AS d FROM payment_arrivals GROUP BY 1, 2
), p AS (
  SELECT m, order_id, sum(payment_value::DECIMAL(30,10)) AS paid
  FROM payments JOIN a USING (order_id, payment_sequential) JOIN e ON a.d <= m GROUP BY 1, 2
)
SELECT v.m AS known_at, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*)::BIGINT AS orders, (count(*) FILTER (WHERE order_status = 'delivered'))::BIGINT AS delivered_orders,
       round(sum(paid), 2)::DECIMAL(28,2) AS revenue
FROM v LEFT JOIN p USING (m, order_id) GROUP BY 1, 2
"""
