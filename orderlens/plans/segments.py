"""Rule-based customer segments: lifecycle, spending tier, engagement and action.

All four labels derive from per-customer metrics (paid orders, revenue, last paid
purchase date) and one row of benchmarks: the exact median and mean customer
revenue and the recency cutoffs relative to ``as_of``. The benchmark row is a
global aggregate of exactly one row and is broadcast to every customer.

Comparisons are exact: ``revenue >= mean`` is evaluated as
``revenue * count >= sum`` on decimals, and the median is cut toward zero to
cents. The reference date is a parameter instead of the clock, so reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, months_before
from orderlens.functions.money import MONEY, percent, to_cents
from orderlens.operators.ranking import SortKey, exact_median, truncate_to_cents
from orderlens.operators.scalars import with_row
from orderlens.plans._sql import CURRENT_ORDERS_CTE, pct_sql
from orderlens.plans.revenue import paid_orders
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"
AsOf = dt.date | str | Column | None

NEW = "New Customer"
OCCASIONAL = "Occasional Repeat"
LOYAL = "Loyal Repeat"
HIGH = "High Value"
MEDIUM = "Medium Value"
LOW = "Low Value"
ACTIVE = "Active"
AT_RISK = "At Risk"
INACTIVE = "Inactive"
VIP = "VIP - Retain & Grow"
CORE = "Core - Nurture"
CONVERT = "New - Convert to Repeat"
WIN_BACK = "Churned VIP - Win Back"
STANDARD = "Standard - Engage"


def customer_metrics(shop_orders: DataFrame, payments: DataFrame, current: bool = False) -> DataFrame:
    """Paid orders, revenue, and last and first paid purchase date per customer."""
    return metrics_of_paid(paid_orders(shop_orders, payments, current))


def metrics_of_paid(paid: DataFrame) -> DataFrame:
    """Per-customer metrics from current paid orders (``customer_id, TS, paid``)."""
    return (paid.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 to_cents(F.sum("paid"), via_thousandths=True).alias("total_revenue"),
                 F.max(TS).cast("date").alias("last_purchase_date"),
                 F.min(TS).cast("date").alias("first_purchase_date")))


def benchmark_row(metrics: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row: median, exact revenue sum and count, mean, and both cutoffs.
    """
    median = exact_median(metrics, "total_revenue", tiebreak=["customer_id"]) \
        .select(truncate_to_cents(F.col("median")).alias("median_revenue"))
    moments = metrics.agg(F.sum("total_revenue").alias("revenue_sum"),
                          F.count("total_revenue").alias("revenue_n"))
    # Two global aggregates of one row each.
    return (with_row(median, moments)
            .withColumn("avg_revenue", F.try_divide(F.col("revenue_sum").cast("double"), F.col("revenue_n")))
            .withColumn("m3", months_before(as_of, 3))
            .withColumn("m6", months_before(as_of, 6)))


def revenue_benchmarks(metrics: DataFrame, as_of: AsOf = None) -> DataFrame:
    """``median_revenue, avg_revenue, active_threshold`` (as_of minus 3 months)."""
    return benchmark_row(metrics, as_of).select(
        "median_revenue", "avg_revenue", F.col("m3").alias("active_threshold"))


def _at_or_above_mean() -> Column:
    return F.coalesce(F.col("total_revenue") * F.col("revenue_n") >= F.col("revenue_sum"), F.lit(False))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def lifecycle_label(loyal_orders: int = 3) -> Column:
    n = F.col("total_orders")
    return (F.when(n == 1, NEW).when(n >= loyal_orders, LOYAL).otherwise(OCCASIONAL))


def tier_label() -> Column:
    return (F.when(_at_or_above_mean(), HIGH)
            .when(_true(F.col("total_revenue") >= F.col("median_revenue")), MEDIUM)
            .otherwise(LOW))


def engagement_label() -> Column:
    d = F.col("last_purchase_date")
    return F.when(_true(d >= F.col("m3")), ACTIVE).when(_true(d >= F.col("m6")), AT_RISK).otherwise(INACTIVE)


def action_label() -> Column:
    n, r, d = F.col("total_orders"), F.col("total_revenue"), F.col("last_purchase_date")
    return (F.when((n >= 3) & _at_or_above_mean() & _true(d >= F.col("m3")), VIP)
            .when((n >= 2) & _true(r >= F.col("median_revenue")) & _true(d >= F.col("m6")), CORE)
            .when((n == 1) & _true(d >= F.col("m3")), CONVERT)
            .when(_at_or_above_mean() & _true(d < F.col("m6")), WIN_BACK)
            .otherwise(STANDARD))


def with_benchmarks(metrics: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Metrics with the one-row benchmarks attached as constants."""
    # Without a checkpoint folder the plan comes back unchanged and is not materialised.
    saved = cut_lineage(metrics)
    return with_row(saved, benchmark_row(saved, as_of))


def customer_lifecycle(metrics: DataFrame, loyal_orders: int = 3) -> DataFrame:
    """``customer_id, total_orders, customer_lifecycle``."""
    return metrics.select("customer_id", "total_orders",
                          lifecycle_label(loyal_orders).alias("customer_lifecycle"))


def spending_tier(metrics: DataFrame) -> DataFrame:
    """``customer_id, total_revenue, spending_tier`` against mean and median."""
    return with_benchmarks(metrics).select("customer_id", "total_revenue",
                                           tier_label().alias("spending_tier"))


def engagement_status(metrics: DataFrame, as_of: AsOf = None) -> DataFrame:
    """``customer_id, last_purchase_date, engagement_status``."""
    d = F.col("last_purchase_date")
    status = (F.when(_true(d >= months_before(as_of, 3)), ACTIVE)
              .when(_true(d >= months_before(as_of, 6)), AT_RISK).otherwise(INACTIVE))
    return metrics.select("customer_id", "last_purchase_date", status.alias("engagement_status"))


def action_segment(metrics: DataFrame, as_of: AsOf = None) -> DataFrame:
    """``customer_id, action_segment``: the first matching marketing action."""
    return with_benchmarks(metrics, as_of).select("customer_id", action_label().alias("action_segment"))


def segment_table(metrics: DataFrame, as_of: AsOf = None, loyal_orders: int = 3) -> DataFrame:
    """All labels, unsorted (for further aggregation)."""
    return with_benchmarks(metrics, as_of).select(
        "customer_id", "total_orders", "total_revenue", "last_purchase_date",
        lifecycle_label(loyal_orders).alias("customer_lifecycle"),
        tier_label().alias("spending_tier"),
        engagement_label().alias("engagement_status"),
        action_label().alias("action_segment"))


def customer_segments(shop_orders: DataFrame, payments: DataFrame, as_of: AsOf = None,
                      loyal_orders: int = 3) -> DataFrame:
    """The full segment table, highest revenue first (ties by customer id)."""
    table = segment_table(customer_metrics(shop_orders, payments), as_of, loyal_orders)
    return table.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last())


def action_segment_counts(segments: DataFrame) -> DataFrame:
    """``action_segment, count``, largest first; empty segments have no row."""
    return (segments.groupBy("action_segment").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("action_segment")))


def segment_revenue_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue, mean orders and revenue share per action segment."""
    per = segments.groupBy("action_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.avg("total_orders").cast("double").alias("avg_orders"))
    grand = F.sum("total_revenue").over(Window.partitionBy())  # at most five rows
    return per.withColumn("pct_of_total_revenue", percent(F.col("total_revenue"), grand))


def point_in_time_orders(shop_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Feed rows whose current version was purchased on or before ``as_of``.

    The filter applies after choosing the current version, so the whole feed is
    read; NULL purchase times are left out.
    """
    from orderlens.operators.dedupe import current_orders

    cur = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    return cur.where(F.col(TS).cast("date") <= as_date(as_of))


def segments_as_of(shop_orders: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Segment table computed from orders purchased on or before ``as_of``."""
    orders = point_in_time_orders(shop_orders, as_of)
    return segment_table(customer_metrics(orders, payments), as_of)


def paid_history(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current paid orders with their paid sum, checkpointed for several as-of dates.

    The current version of an order does not depend on the as-of date (the date
    filter applies after choosing it), so several dates can share one pass over
    the feed and the payments.
    """
    return cut_lineage(paid_orders(shop_orders, payments))


def segments_from_paid(paid: DataFrame, as_of: dt.date) -> DataFrame:
    """``segments_as_of`` over ``paid_history``: orders purchased on or before ``as_of``."""
    known = paid.where(F.col(TS).cast("date") <= as_date(as_of))
    return segment_table(metrics_of_paid(known), as_of)


def segment_transitions(shop_orders: DataFrame, payments: DataFrame,
                        as_of_from: dt.date, as_of_to: dt.date) -> DataFrame:
    """Customers per (segment at ``as_of_from``, segment at ``as_of_to``).

    ``from_segment`` is NULL for customers without a paid order at the earlier
    date. The NULL customer id is matched null-safely and counts as one customer.
    """
    paid = paid_history(shop_orders, payments)
    before = segments_from_paid(paid, as_of_from) \
        .select(F.col("customer_id").alias("_cid"), F.col("action_segment").alias("from_segment"))
    after = segments_from_paid(paid, as_of_to) \
        .select("customer_id", F.col("action_segment").alias("to_segment"))
    moved = after.join(before, after["customer_id"].eqNullSafe(before["_cid"]), "left")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


_CUR = CURRENT_ORDERS_CTE

_METRICS = _CUR + """, cm AS (
  SELECT cur.customer_id, count(DISTINCT cur.order_id)::BIGINT AS total_orders,
         round(round(sum(p.payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS total_revenue,
         max(cur.order_purchase_timestamp)::DATE AS last_purchase_date,
         min(cur.order_purchase_timestamp)::DATE AS first_purchase_date
  FROM cur JOIN payments p USING (order_id) GROUP BY cur.customer_id
), vals AS (
  SELECT total_revenue AS v, row_number() OVER (ORDER BY total_revenue) AS rk, count(*) OVER () AS n
  FROM cm WHERE total_revenue IS NOT NULL
), med AS (
  SELECT sign(sum(v * 100)::HUGEINT) * (abs(sum(v * 100)::HUGEINT) // count(*)) * 0.01 AS median_revenue
  FROM vals WHERE rk IN ((n + 1) // 2, n // 2 + 1)
), b AS (
  SELECT (SELECT median_revenue FROM med) AS median_revenue,
         sum(total_revenue) AS rsum, count(total_revenue) AS rn,
         avg(total_revenue::DOUBLE) AS avg_revenue,
         (DATE '{as_of}' - INTERVAL 3 MONTH)::DATE AS m3,
         (DATE '{as_of}' - INTERVAL 6 MONTH)::DATE AS m6
  FROM cm
), seg AS (
  SELECT cm.*,
    CASE WHEN total_orders = 1 THEN 'New Customer' WHEN total_orders >= 3 THEN 'Loyal Repeat'
         ELSE 'Occasional Repeat' END AS customer_lifecycle,
    CASE WHEN total_revenue * rn >= rsum THEN 'High Value'
         WHEN total_revenue >= median_revenue THEN 'Medium Value' ELSE 'Low Value' END AS spending_tier,
    CASE WHEN last_purchase_date >= m3 THEN 'Active' WHEN last_purchase_date >= m6 THEN 'At Risk'
         ELSE 'Inactive' END AS engagement_status,
    CASE WHEN total_orders >= 3 AND total_revenue * rn >= rsum AND last_purchase_date >= m3
           THEN 'VIP - Retain & Grow'
         WHEN total_orders >= 2 AND total_revenue >= median_revenue AND last_purchase_date >= m6
           THEN 'Core - Nurture'
         WHEN total_orders = 1 AND last_purchase_date >= m3 THEN 'New - Convert to Repeat'
         WHEN total_revenue * rn >= rsum AND last_purchase_date < m6 THEN 'Churned VIP - Win Back'
         ELSE 'Standard - Engage' END AS action_segment
  FROM cm, b
)"""

CUSTOMER_METRICS_SQL = _METRICS + """
SELECT customer_id, total_orders, total_revenue, last_purchase_date, first_purchase_date FROM cm
"""

REVENUE_BENCHMARKS_SQL = _METRICS + """
SELECT median_revenue::DECIMAL(28,2) AS median_revenue, avg_revenue, m3 AS active_threshold FROM b
"""

CUSTOMER_LIFECYCLE_SQL = _METRICS + """
SELECT customer_id, total_orders, customer_lifecycle FROM seg
"""

SPENDING_TIER_SQL = _METRICS + """
SELECT customer_id, total_revenue, spending_tier FROM seg
"""

ENGAGEMENT_STATUS_SQL = _METRICS + """
SELECT customer_id, last_purchase_date, engagement_status FROM seg
"""

ACTION_SEGMENT_SQL = _METRICS + """
SELECT customer_id, action_segment FROM seg
"""

CUSTOMER_SEGMENTS_SQL = _METRICS + """
SELECT customer_id, total_orders, total_revenue, last_purchase_date, customer_lifecycle,
       spending_tier, engagement_status, action_segment
FROM seg ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST
"""

ACTION_SEGMENT_COUNTS_SQL = _METRICS + """
SELECT action_segment, count(*)::BIGINT AS count FROM seg GROUP BY action_segment
ORDER BY count DESC, action_segment
"""

SEGMENT_REVENUE_SUMMARY_SQL = _METRICS + """, s AS (
  SELECT action_segment, count(*) AS customers, sum(total_revenue) AS total_revenue,
         avg(total_orders)::DOUBLE AS avg_orders
  FROM seg GROUP BY action_segment
), t AS (SELECT sum(total_revenue) AS g FROM s)
SELECT action_segment, customers::BIGINT AS customers, total_revenue::DECIMAL(28,2) AS total_revenue,
       avg_orders, {pct} AS pct_of_total_revenue
FROM s, t
""".replace("{pct}", pct_sql("total_revenue", "g", 100))



_POINT_IN_TIME = _CUR + """, d AS (SELECT * FROM (VALUES {dates}) t(as_of)),
pt AS (
  SELECT d.as_of, cur.* FROM cur JOIN d ON cur.order_purchase_timestamp::DATE <= d.as_of
), cm AS (
  SELECT pt.as_of, pt.customer_id, count(DISTINCT pt.order_id)::BIGINT AS total_orders,
         round(round(sum(p.payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS total_revenue,
         max(pt.order_purchase_timestamp)::DATE AS last_purchase_date
  FROM pt JOIN payments p USING (order_id) GROUP BY pt.as_of, pt.customer_id
), vals AS (
  SELECT as_of, total_revenue AS v, row_number() OVER (PARTITION BY as_of ORDER BY total_revenue) AS rk,
         count(*) OVER (PARTITION BY as_of) AS n
  FROM cm WHERE total_revenue IS NOT NULL
), med AS (
  SELECT as_of, sign(sum(v * 100)::HUGEINT) * (abs(sum(v * 100)::HUGEINT) // count(*)) * 0.01 AS median_revenue
  FROM vals WHERE rk IN ((n + 1) // 2, n // 2 + 1) GROUP BY as_of
), b AS (
  SELECT cm.as_of, med.median_revenue, sum(total_revenue) AS rsum, count(total_revenue) AS rn,
         (cm.as_of - INTERVAL 3 MONTH)::DATE AS m3, (cm.as_of - INTERVAL 6 MONTH)::DATE AS m6
  FROM cm LEFT JOIN med USING (as_of) GROUP BY cm.as_of, med.median_revenue
), seg AS (
  SELECT cm.*,
    CASE WHEN total_orders >= 3 AND total_revenue * rn >= rsum AND last_purchase_date >= m3
           THEN 'VIP - Retain & Grow'
         WHEN total_orders >= 2 AND total_revenue >= median_revenue AND last_purchase_date >= m6
           THEN 'Core - Nurture'
         WHEN total_orders = 1 AND last_purchase_date >= m3 THEN 'New - Convert to Repeat'
         WHEN total_revenue * rn >= rsum AND last_purchase_date < m6 THEN 'Churned VIP - Win Back'
         ELSE 'Standard - Engage' END AS action_segment
  FROM cm JOIN b USING (as_of)
)"""


def point_in_time_sql(dates) -> str:
    """Segment CTEs (``seg``) for several as-of dates at once, keyed by ``as_of``."""
    return _POINT_IN_TIME.replace("{dates}", ", ".join(f"(DATE '{d.isoformat()}')" for d in dates))


def segment_transitions_sql(as_of_from, as_of_to) -> str:
    return point_in_time_sql([as_of_from, as_of_to]) + f"""
SELECT f.action_segment AS from_segment, t.action_segment AS to_segment, count(*)::BIGINT AS customers
FROM (SELECT * FROM seg WHERE as_of = DATE '{as_of_to.isoformat()}') t
LEFT JOIN (SELECT * FROM seg WHERE as_of = DATE '{as_of_from.isoformat()}') f
  ON f.customer_id IS NOT DISTINCT FROM t.customer_id
GROUP BY 1, 2
"""


def segments_monthly_history_sql(month_end_dates) -> str:
    return point_in_time_sql(month_end_dates) + """
SELECT as_of, customer_id, total_orders, total_revenue, action_segment FROM seg
"""
