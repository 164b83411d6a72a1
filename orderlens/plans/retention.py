"""First-purchase cohorts and their retention at month, week and day grain.

A customer's cohort is the period of their earliest current order. Counting
distinct buyers per (cohort, offset) is done in one shuffle on the customer: each
customer is reduced to its first purchase and the small set of periods it
bought in (bounded by the calendar, not by the number of orders), and that set
is exploded into offsets. No join of orders back to cohorts is needed, and a
guest account holding a large share of orders is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import day_offset, month_offset, month_start, week_start
from orderlens.functions.money import exact_sum, percent, to_cents
from orderlens.operators.dedupe import current_orders
from orderlens.plans.funnel import account_persons
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"


def _current(shop_orders: DataFrame) -> DataFrame:
    return current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))


def customer_cohorts(shop_orders: DataFrame) -> DataFrame:
    """``customer_id, cohort_month``: month of each buyer's earliest purchase time."""
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(month_start(F.min(TS)).alias("cohort_month"))


def cohort_activity(shop_orders: DataFrame) -> DataFrame:
    """Each current order with its customer's cohort month and months since it.

    Joins orders to the per-customer cohort on ``customer_id``. The cohorts are
    saved first: Spark splits a very active customer only if both sides of a join come
    straight from a shuffle, which an aggregate doesn't.
    """
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull())
    cohorts = cut_lineage(orders.groupBy("customer_id").agg(month_start(F.min(TS)).alias("cohort_month")))
    purchase_month = month_start(TS)
    return (orders.join(cohorts, "customer_id")
            .select("order_id", "customer_id", "cohort_month",
                    purchase_month.alias("purchase_month"),
                    month_offset(F.col("cohort_month"), purchase_month).alias("month_number")))


def _periods(per_key: DataFrame, key: str, period: Column, keep_null: bool) -> DataFrame:
    """Per key: earliest period and the set of periods bought in (+ NULL marker)."""
    aggs = [F.min(period).alias("cohort"), F.collect_set(period).alias("periods")]
    if keep_null:
        aggs.append(F.max(F.col(TS).isNull()).alias("has_null"))
    return per_key.groupBy(key).agg(*aggs)


def _explode_periods(periods: DataFrame, key: str, keep_null: bool) -> DataFrame:
    arr = F.col("periods")
    if keep_null:
        null_marker = F.when(F.col("has_null"), F.array(F.lit(None).cast("date"))) \
            .otherwise(F.array().cast("array<date>"))
        arr = F.concat(arr, null_marker)
    return periods.select(key, "cohort", F.explode(arr).alias("period"))


def _monthly_customer_periods(orders: DataFrame, key: str) -> DataFrame:
    """``key, cohort, period`` with one row per distinct purchase month (and NULL)."""
    withp = orders.withColumn("_m", month_start(TS))
    periods = withp.groupBy(key).agg(
        F.min("_m").alias("cohort"),
        F.collect_set("_m").alias("periods"),
        F.max(F.col(TS).isNull()).alias("has_null"))
    return _explode_periods(periods, key, keep_null=True)


def retention_cohort_counts(shop_orders: DataFrame, current: bool = False) -> DataFrame:
    """``cohort_month, month_number, active_customers`` for every pair that occurs.

    NULL purchase times give a NULL offset; a customer with only NULL times has a
    NULL cohort. Counts, not rates: offset 0 is the cohort size. ``current`` says that
    ``shop_orders`` holds only the current version of each order.
    """
    orders = (shop_orders if current else _current(shop_orders)).where(F.col("customer_id").isNotNull())
    rows = _monthly_customer_periods(orders, "customer_id")
    return (rows.groupBy(F.col("cohort").alias("cohort_month"),
                         month_offset("cohort", "period").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def person_retention_counts(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly retention counted by person (accounts merged by person id).

    Orders are first reduced per account, then mapped to the person (one row per
    account on both sides of the join), then merged per person.
    """
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull())
    withp = orders.withColumn("_m", month_start(TS))
    per_account = withp.groupBy("customer_id").agg(
        F.min("_m").alias("cohort"),
        F.collect_set("_m").alias("periods"),
        F.max(F.col(TS).isNull()).alias("has_null"))
    persons = account_persons(customers).where(F.col("person_id").isNotNull())
    per_person = (per_account.join(persons, "customer_id")
                  .groupBy("person_id").agg(
                      F.min("cohort").alias("cohort"),
                      F.array_distinct(F.flatten(F.collect_list("periods"))).alias("periods"),
                      F.max("has_null").alias("has_null")))
    rows = _explode_periods(per_person, "person_id", keep_null=True)
    return (rows.groupBy(F.col("cohort").alias("cohort_month"),
                         month_offset("cohort", "period").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("active_persons")))


def weekly_cohort_counts(shop_orders: DataFrame) -> DataFrame:
    """``cohort_week, week_number, active_customers``; weeks start on Monday."""
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull())
    periods = _periods(orders, "customer_id", week_start(TS), keep_null=False)
    rows = _explode_periods(periods, "customer_id", keep_null=False)
    return (rows.groupBy(F.col("cohort").alias("cohort_week"),
                         (day_offset("cohort", "period") / 7).cast("long").alias("week_number"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def daily_cohort_counts(shop_orders: DataFrame) -> DataFrame:
    """``cohort_day, day_number, active_customers`` at calendar-day grain."""
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull())
    periods = _periods(orders, "customer_id", F.col(TS).cast("date"), keep_null=False)
    rows = _explode_periods(periods, "customer_id", keep_null=False)
    return (rows.groupBy(F.col("cohort").alias("cohort_day"),
                         day_offset("cohort", "period").alias("day_number"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def retention_cohort_pivot(counts: DataFrame, offsets: Sequence[int] = tuple(range(36))) -> DataFrame:
    """Wide matrix: one row per non-NULL cohort, one column per offset, 0 if empty.

    Offsets are given explicitly so the schema is fixed and no extra job runs to
    find the pivot values; counts at other or NULL offsets are left out.
    """
    names = [str(o) for o in offsets]
    wide = (counts.where(F.col("cohort_month").isNotNull())
            .groupBy("cohort_month")
            .pivot("month_number", list(offsets))
            .agg(F.sum("active_customers")))
    return (wide.select("cohort_month",
                        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
            .orderBy("cohort_month"))


def retention_heatmap_table(counts: DataFrame, cohorts: int = 24, periods: int = 12) -> DataFrame:
    """Long form of the heatmap: first ``cohorts`` cohorts x first ``periods`` offsets.

    Offsets are the smallest ones that occur anywhere, not necessarily 0..n-1.
    Both sides of the grid are capped by the parameters (at most 24 x 12 cells):
    the first offsets are one sorted array (a scalar subquery of at most
    ``periods`` values) exploded beside each of the first cohorts.
    """
    known = counts.where(F.col("cohort_month").isNotNull() & F.col("month_number").isNotNull())
    first_cohorts = known.select("cohort_month").distinct().orderBy("cohort_month").limit(cohorts)
    first_offsets = (known.select("month_number").distinct().orderBy("month_number").limit(periods)
                     .agg(F.sort_array(F.collect_list("month_number")).alias("offsets")))
    grid = first_cohorts.select("cohort_month", F.explode(first_offsets.scalar()).alias("month_number"))
    return (grid.join(known, ["cohort_month", "month_number"], "left")
            .select("cohort_month", "month_number",
                    F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers")))


def retention_rates(counts: DataFrame) -> DataFrame:
    """Each cohort's active customers per offset as a fraction of offset 0."""
    known = counts.where(F.col("cohort_month").isNotNull() & F.col("month_number").isNotNull())
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return (known.withColumn("cohort_size", size.cast("long"))
            .select("cohort_month", "month_number", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention_rate")))


def early_repeat_rate_by_cohort(shop_orders: DataFrame) -> DataFrame:
    """Share of each cohort buying again one or two calendar months after the first."""
    orders = _current(shop_orders).where(F.col("customer_id").isNotNull())
    withp = orders.withColumn("_m", month_start(TS))
    per_customer = withp.groupBy("customer_id").agg(
        F.min("_m").alias("cohort"), F.collect_set("_m").alias("periods"))
    early = F.exists("periods", lambda m: month_offset(F.col("cohort"), m).isin(1, 2))
    return (per_customer.where(F.col("cohort").isNotNull())
            .groupBy(F.col("cohort").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("cohort_customers"),
                 F.count_if(early).alias("early_repeaters"))
            .withColumn("early_repeat_pct", percent("early_repeaters", "cohort_customers")))


def order_payment_sums(payments: DataFrame) -> DataFrame:
    """``order_id, paid`` exact sum of an order's payment rows (NULL if all NULL).

    Summing per order before any join keeps joins one row per order and is exact,
    because decimal addition does not depend on grouping.
    """
    return payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))


def cohort_revenue_matrix(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``cohort_month, month_number, paying_customers, revenue`` from paid orders."""
    activity = cohort_activity(shop_orders).where(
        F.col("cohort_month").isNotNull() & F.col("month_number").isNotNull())
    paid = activity.join(order_payment_sums(payments), "order_id")
    return (paid.groupBy("cohort_month", "month_number")
            .agg(F.countDistinct("customer_id").alias("paying_customers"),
                 to_cents(F.sum("paid"), via_thousandths=True).alias("revenue")))


def cohort_ltv_cumulative(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort member by months since the first purchase.

    Every offset from 0 to the cohort's largest occurring offset gets a row, so
    the curve has no gaps. Windows are partitioned by cohort, whose count is
    bounded by the calendar.
    """
    activity = cohort_activity(shop_orders).where(
        F.col("cohort_month").isNotNull() & F.col("month_number").isNotNull())
    per_cell = (activity.join(order_payment_sums(payments), "order_id", "left")
                .groupBy("cohort_month", "month_number")
                .agg(F.sum("paid").alias("paid")))
    per_cohort = activity.groupBy("cohort_month").agg(
        F.countDistinct("customer_id").alias("cohort_size"),
        F.max("month_number").alias("last_offset"))
    grid = per_cohort.select("cohort_month", "cohort_size",
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_offset")))
                             .alias("month_number"))
    upto = Window.partitionBy("cohort_month").orderBy("month_number") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = to_cents(F.coalesce(F.sum("paid").over(upto), F.lit(0).cast("decimal(38,10)")))
    return (grid.join(per_cell, ["cohort_month", "month_number"], "left")
            .select("cohort_month", "month_number", F.col("cohort_size").cast("long").alias("cohort_size"),
                    cumulative.alias("cumulative_revenue"))
            .withColumn("revenue_per_customer",
                        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).cast("double")))


_CUR = """WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)"""

_ACTIVITY = _CUR + """, cust AS (
  SELECT customer_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), act AS (
  SELECT cur.order_id, cur.customer_id, cust.cohort_month,
         date_trunc('month', cur.order_purchase_timestamp)::DATE AS purchase_month,
         (12 * (year(date_trunc('month', cur.order_purchase_timestamp)) - year(cust.cohort_month))
          + month(date_trunc('month', cur.order_purchase_timestamp)) - month(cust.cohort_month))::BIGINT
           AS month_number
  FROM cur JOIN cust USING (customer_id)
)"""

CUSTOMER_COHORTS_SQL = _CUR + """
SELECT customer_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COHORT_ACTIVITY_SQL = _ACTIVITY + """
SELECT order_id, customer_id, cohort_month, purchase_month, month_number FROM act
"""

RETENTION_COHORT_COUNTS_SQL = _ACTIVITY + """
SELECT cohort_month, month_number, count(DISTINCT customer_id)::BIGINT AS active_customers
FROM act GROUP BY cohort_month, month_number
"""

RETENTION_RATES_SQL = _ACTIVITY + """, c AS (
  SELECT cohort_month, month_number, count(DISTINCT customer_id)::BIGINT AS active_customers
  FROM act WHERE cohort_month IS NOT NULL AND month_number IS NOT NULL
  GROUP BY cohort_month, month_number
)
SELECT c.cohort_month, c.month_number, z.active_customers AS cohort_size, c.active_customers,
       c.active_customers::DOUBLE / z.active_customers AS retention_rate
FROM c JOIN c z ON z.cohort_month = c.cohort_month AND z.month_number = 0
"""

WEEKLY_COHORT_COUNTS_SQL = _CUR + """, o AS (
  SELECT customer_id, date_trunc('week', order_purchase_timestamp)::DATE AS wk
  FROM cur WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), f AS (SELECT customer_id, min(wk) AS cohort_week FROM o GROUP BY customer_id)
SELECT f.cohort_week, ((o.wk - f.cohort_week) // 7)::BIGINT AS week_number,
       count(DISTINCT o.customer_id)::BIGINT AS active_customers
FROM o JOIN f USING (customer_id) GROUP BY 1, 2
"""

DAILY_COHORT_COUNTS_SQL = _CUR + """, o AS (
  SELECT customer_id, order_purchase_timestamp::DATE AS d
  FROM cur WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), f AS (SELECT customer_id, min(d) AS cohort_day FROM o GROUP BY customer_id)
SELECT f.cohort_day, (o.d - f.cohort_day)::BIGINT AS day_number,
       count(DISTINCT o.customer_id)::BIGINT AS active_customers
FROM o JOIN f USING (customer_id) GROUP BY 1, 2
"""

PERSON_RETENTION_COUNTS_SQL = _CUR + """, acc AS (
  SELECT customer_id, min(customer_unique_id) AS pid FROM customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(customer_unique_id) IS NOT NULL
), o AS (
  SELECT acc.pid, date_trunc('month', cur.order_purchase_timestamp)::DATE AS m
  FROM cur JOIN acc USING (customer_id)
), f AS (SELECT pid, min(m) AS cohort_month FROM o GROUP BY pid)
SELECT f.cohort_month,
       (12 * (year(o.m) - year(f.cohort_month)) + month(o.m) - month(f.cohort_month))::BIGINT AS month_number,
       count(DISTINCT o.pid)::BIGINT AS active_persons
FROM o JOIN f USING (pid) GROUP BY 1, 2
"""

EARLY_REPEAT_RATE_BY_COHORT_SQL = _ACTIVITY + """, per AS (
  SELECT customer_id, cohort_month, max(CASE WHEN month_number IN (1, 2) THEN 1 ELSE 0 END) AS early
  FROM act WHERE cohort_month IS NOT NULL GROUP BY customer_id, cohort_month
)
SELECT cohort_month, count(*)::BIGINT AS cohort_customers, sum(early)::BIGINT AS early_repeaters,
       ((sum(early)::HUGEINT * 20000 + count(*)) // (2 * count(*)))::DOUBLE / 100 AS early_repeat_pct
FROM per GROUP BY cohort_month
"""

RETENTION_COHORT_PIVOT_SQL = _ACTIVITY + """, c AS (
  SELECT cohort_month, month_number, count(DISTINCT customer_id)::BIGINT AS n
  FROM act WHERE cohort_month IS NOT NULL GROUP BY cohort_month, month_number
)
SELECT cohort_month, {columns} FROM c GROUP BY cohort_month ORDER BY cohort_month
""".replace("{columns}", ", ".join(
    f"coalesce(sum(CASE WHEN month_number = {i} THEN n END), 0)::BIGINT AS \"{i}\"" for i in range(36)))

RETENTION_HEATMAP_TABLE_SQL = _ACTIVITY + """, c AS (
  SELECT cohort_month, month_number, count(DISTINCT customer_id)::BIGINT AS n
  FROM act WHERE cohort_month IS NOT NULL AND month_number IS NOT NULL GROUP BY cohort_month, month_number
), cs AS (SELECT DISTINCT cohort_month FROM c ORDER BY cohort_month LIMIT 24),
ms AS (SELECT DISTINCT month_number FROM c ORDER BY month_number LIMIT 12)
SELECT cs.cohort_month, ms.month_number, coalesce(c.n, 0)::BIGINT AS active_customers
FROM cs CROSS JOIN ms LEFT JOIN c USING (cohort_month, month_number)
"""

COHORT_REVENUE_MATRIX_SQL = _ACTIVITY + """
SELECT cohort_month, month_number, count(DISTINCT customer_id)::BIGINT AS paying_customers,
       round(round(sum(p.payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS revenue
FROM act JOIN payments p USING (order_id)
WHERE cohort_month IS NOT NULL AND month_number IS NOT NULL
GROUP BY cohort_month, month_number
"""

COHORT_LTV_CUMULATIVE_SQL = _ACTIVITY + """, a AS (
  SELECT * FROM act WHERE cohort_month IS NOT NULL AND month_number IS NOT NULL
), pc AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, max(month_number) AS last_offset
  FROM a GROUP BY cohort_month
), cell AS (
  SELECT a.cohort_month, a.month_number, sum(p.payment_value::DECIMAL(30,10)) AS paid
  FROM a JOIN payments p USING (order_id) GROUP BY 1, 2
), grid AS (
  SELECT cohort_month, cohort_size, unnest(range(0, last_offset + 1)) AS month_number FROM pc
)
SELECT g.cohort_month, g.month_number::BIGINT AS month_number, g.cohort_size::BIGINT AS cohort_size,
       round(coalesce(sum(c.paid), 0), 2)::DECIMAL(28,2) AS cumulative_revenue,
       round(coalesce(sum(c.paid), 0), 2)::DOUBLE / g.cohort_size AS revenue_per_customer
FROM grid g LEFT JOIN cell c ON c.cohort_month = g.cohort_month AND c.month_number <= g.month_number
GROUP BY g.cohort_month, g.month_number, g.cohort_size
"""
