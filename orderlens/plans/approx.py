"""Approximate answers for dashboards over very large feeds.

These use Spark's mergeable sketches, so every task summarises its own rows
and only small sketches are shuffled:

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation;
* revenue deciles: the Greenwald-Khanna summary behind ``percentile_approx``
  with accuracy 1000 (rank error at most 0.1% of N), no global sort;
* large sellers: per-seller line counts combine map-side, so even a seller with
  a third of all lines costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.operators.scalars import with_row

TS = "order_purchase_timestamp"


def approx_distinct_buyers_monthly(shop_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``purchase_month, approx_buyers`` over all feed rows with a buyer and a time."""
    rows = shop_orders.where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull())
    return (rows.groupBy(month_start(TS).alias("purchase_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_buyers")))


def approx_revenue_deciles(revenue: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Nine rows ``quantile, revenue`` for 0.1 .. 0.9 of the non-NULL revenues."""
    quantiles = [round(i / 10, 1) for i in range(1, 10)]
    values = revenue.where(F.col("total_revenue").isNotNull()) \
        .select(F.col("total_revenue").cast("double").alias("r"))
    summary = values.agg(F.percentile_approx("r", quantiles, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("q").alias("revenue"))
    return (summary.where(F.col("n") > 0).select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"), F.col("p.revenue").cast("double").alias("revenue")))


def approx_top_sellers(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers with more than ``share`` of all order lines, with their line counts."""
    per_seller = order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = order_items.agg(F.count(F.lit(1)).alias("_n"))
    # The total is a one-row aggregate attached to every seller row.
    return (with_row(per_seller, total)
            .where(F.col("approx_lines") > F.col("_n") * F.lit(share))
            .select("seller_id", "approx_lines"))
