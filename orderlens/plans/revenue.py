"""Revenue per customer, equal-count revenue buckets, ranks and concentration.

Revenue is the sum of payment rows of a customer's current orders, whatever the
order status. Payments are summed per order first (exact decimals), so the join
with current orders is one row per order on both sides and both inputs arrive
hash-partitioned on ``order_id``. Global rankings use the range-partitioned
exact rank in ``orderlens.operators.ranking`` instead of one unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY, percent, to_cents
from orderlens.operators.dedupe import current_orders
from orderlens.operators.ranking import SortKey, bucket_of_rank, global_rank
from orderlens.operators.scalars import with_row
from orderlens.plans._sql import CURRENT_ORDERS_CTE, pct_sql
from orderlens.plans.retention import order_payment_sums
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"

# Revenue order used by every ranking: largest first, then by id; NULLs last.
REVENUE_ORDER = (SortKey("total_revenue", descending=True), SortKey("customer_id"))


def paid_orders(shop_orders: DataFrame, payments: DataFrame, current: bool = False) -> DataFrame:
    """Current orders that have a payment row, with their exact paid sum.

    ``current`` says that ``shop_orders`` holds only the current version of each order.
    """
    orders = shop_orders if current else current_orders(
        shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    return orders.join(order_payment_sums(payments), "order_id")


def customer_revenue(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``customer_id, total_orders, total_revenue`` for customers with a paid order."""
    return (paid_orders(shop_orders, payments).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 to_cents(F.sum("paid"), via_thousandths=True).alias("total_revenue")))


def customer_revenue_quintile(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Adds ``revenue_quintile``: equal-count buckets by revenue, 1 is the top."""
    ranked, total = global_rank(revenue, REVENUE_ORDER, rank_col="_rank")
    return (ranked.withColumn("revenue_quintile", bucket_of_rank(F.col("_rank"), total, buckets))
            .drop("_rank"))


def revenue_quintiles(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """``revenue_quintile, customers, total_revenue`` per non-empty bucket."""
    return (customer_revenue_quintile(revenue, buckets)
            .groupBy("revenue_quintile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
            .orderBy("revenue_quintile"))


def revenue_concentration(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Bucket summary plus each bucket's percentage of all revenue.

    The grand total is a window over the bucket rows, at most ``buckets`` of them.
    """
    summary = revenue_quintiles(revenue, buckets)
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return (summary.withColumn("pct_of_total_revenue", percent(F.col("total_revenue"), grand))
            .orderBy("revenue_quintile"))


def customer_revenue_rank(revenue: DataFrame) -> DataFrame:
    """``customer_id, total_revenue, revenue_rank, revenue_percentile`` (rank / N)."""
    ranked, total = global_rank(revenue.select("customer_id", "total_revenue"), REVENUE_ORDER,
                                rank_col="revenue_rank")
    return ranked.withColumn("revenue_percentile", (F.col("revenue_rank") / F.lit(max(total, 1))).cast("double"))


def top_customers_by_revenue(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue, with their position.

    ``orderBy().limit()`` becomes a per-partition top-k followed by a merge of at
    most k rows per partition; the position window sees only those k rows.
    """
    top = revenue.orderBy(*[key.order() for key in REVENUE_ORDER]).limit(k)
    position = F.row_number().over(Window.orderBy(*[key.order() for key in REVENUE_ORDER]))
    return top.select(position.cast("long").alias("position"), "customer_id", "total_orders", "total_revenue")


def revenue_pareto_cutoff(revenue: DataFrame, share: float = 0.8) -> DataFrame:
    """How many top customers bring ``share`` of all revenue, as a count and percent.

    A running revenue sum in rank order comes from the range-partitioned rank;
    the cutoff is the smallest rank whose running sum reaches the target.
    """
    values = cut_lineage(revenue.where(F.col("total_revenue").isNotNull())
                         .select("customer_id", "total_revenue"))
    totals = values.agg(F.count(F.lit(1)).alias("paying_customers"),
                        F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    ranked, _ = global_rank(values, REVENUE_ORDER, rank_col="_rank",
                            running_sum=("total_revenue", "_running"))
    # The one-row threshold is a scalar subquery compared against every ranked row.
    target = totals.select((F.col("total_revenue") * F.lit(Decimal(str(share)))).alias("_target")).scalar()
    cutoff = ranked.where(F.col("_running") >= target).agg(F.min("_rank").alias("_m"))
    m = F.when(F.coalesce(F.col("total_revenue"), F.lit(0)) == 0, F.lit(0)) \
        .otherwise(F.coalesce(F.col("_m"), F.lit(0)))
    return (with_row(totals, cutoff)
            .select(F.col("paying_customers").cast("long"), "total_revenue",
                    m.cast("long").alias("top_customers"))
            .withColumn("pct_of_customers", percent(F.col("top_customers"), F.col("paying_customers"))))


def repeat_vs_onetime_revenue(revenue: DataFrame) -> DataFrame:
    """Revenue of repeat customers (more than one paid order) against one-time ones."""
    kind = F.when(F.col("total_orders") > 1, F.lit("repeat")).otherwise(F.lit("one-time"))
    per_type = revenue.groupBy(kind.alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.count("total_revenue").alias("_valued"))
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return per_type.select(
        "buyer_type", "customers", "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("_valued")).alias("avg_revenue"),
        percent(F.col("total_revenue"), grand).alias("pct_of_total_revenue"))


_CUR = CURRENT_ORDERS_CTE

_REVENUE = _CUR + """, rev AS (
  SELECT cur.customer_id, count(DISTINCT cur.order_id)::BIGINT AS total_orders,
         round(round(sum(p.payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS total_revenue
  FROM cur JOIN payments p USING (order_id) GROUP BY cur.customer_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS rk,
         count(*) OVER () AS n
  FROM rev
)"""

CUSTOMER_REVENUE_SQL = _REVENUE + """
SELECT customer_id, total_orders, total_revenue FROM rev
"""

CUSTOMER_REVENUE_QUINTILE_SQL = _REVENUE + """
SELECT customer_id, total_orders, total_revenue,
       ntile(5) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST)::BIGINT
         AS revenue_quintile
FROM rev
"""

REVENUE_QUINTILES_SQL = _REVENUE + """, q AS (
  SELECT *, ntile(5) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS b FROM rev
)
SELECT b::BIGINT AS revenue_quintile, count(*)::BIGINT AS customers,
       sum(total_revenue)::DECIMAL(28,2) AS total_revenue
FROM q GROUP BY b ORDER BY b
"""

REVENUE_CONCENTRATION_SQL = _REVENUE + """, q AS (
  SELECT *, ntile(5) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS b FROM rev
), s AS (
  SELECT b, count(*) AS customers, sum(total_revenue) AS total_revenue FROM q GROUP BY b
), t AS (SELECT sum(total_revenue) AS g FROM s)
SELECT b::BIGINT AS revenue_quintile, customers::BIGINT AS customers,
       total_revenue::DECIMAL(28,2) AS total_revenue,
       {pct} AS pct_of_total_revenue
FROM s, t ORDER BY b
""".replace("{pct}", pct_sql("total_revenue", "g", 100))

CUSTOMER_REVENUE_RANK_SQL = _REVENUE + """
SELECT customer_id, total_revenue, rk::BIGINT AS revenue_rank, rk::DOUBLE / n AS revenue_percentile
FROM ranked
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _REVENUE + """
SELECT rk::BIGINT AS position, customer_id, total_orders, total_revenue FROM ranked WHERE rk <= 10
"""

REVENUE_PARETO_CUTOFF_SQL = _REVENUE + """, v AS (
  SELECT total_revenue, sum(total_revenue) OVER (ORDER BY total_revenue DESC, customer_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rk
  FROM rev WHERE total_revenue IS NOT NULL
), t AS (SELECT count(*) AS n, sum(total_revenue) AS total FROM rev WHERE total_revenue IS NOT NULL)
SELECT n::BIGINT AS paying_customers, total::DECIMAL(28,2) AS total_revenue,
       (CASE WHEN coalesce(total, 0) = 0 THEN 0
             ELSE (SELECT min(rk) FROM v WHERE run >= total * 0.8) END)::BIGINT AS top_customers,
       CASE WHEN n = 0 THEN NULL ELSE
         (((CASE WHEN coalesce(total, 0) = 0 THEN 0
                ELSE (SELECT min(rk) FROM v WHERE run >= total * 0.8) END)::HUGEINT * 20000 + n)
          // (2 * n))::DOUBLE / 100 END AS pct_of_customers
FROM t
"""

REPEAT_VS_ONETIME_REVENUE_SQL = _REVENUE + """, s AS (
  SELECT CASE WHEN total_orders > 1 THEN 'repeat' ELSE 'one-time' END AS buyer_type,
         count(*) AS customers, sum(total_revenue) AS total_revenue, count(total_revenue) AS valued
  FROM rev GROUP BY 1
), t AS (SELECT sum(total_revenue) AS g FROM s)
SELECT buyer_type, customers::BIGINT AS customers, total_revenue::DECIMAL(28,2) AS total_revenue,
       total_revenue::DOUBLE / nullif(valued, 0) AS avg_revenue,
       {pct} AS pct_of_total_revenue
FROM s, t
""".replace("{pct}", pct_sql("total_revenue", "g", 100))
