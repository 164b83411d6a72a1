"""Matching orders with their payments while both arrive as streams.

Both streams feed one aggregate per order, so an order and its payment meet however far apart
they arrive and whichever comes first. The state keeps one small row per order; use the
RocksDB provider when orders outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.streaming.monitors import start_updates
from orderlens.streaming.state import read_latest_updates


def start_payment_match(feed: DataFrame, arrivals: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the match of the order feed with payment arrivals; repeated rows change nothing."""
    orders = feed.select("order_id", F.col("ingested_at").alias("order_arrived_at"))
    paid = arrivals.select("order_id", F.col("received_at").alias("first_payment_at"), "payment_sequential")
    per_order = (orders.unionByName(paid, allowMissingColumns=True).groupBy("order_id")
                 .agg(F.min("order_arrived_at").alias("order_arrived_at"),
                      F.min("first_payment_at").alias("first_payment_at"),
                      F.size(F.collect_set("payment_sequential")).cast("long").alias("payments")))
    return start_updates(per_order, out_dir, checkpoint, trigger)


def payment_match_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each order's arrival, first payment and state: matched, unpaid or orphan."""
    state = (F.when(F.col("first_payment_at").isNull(), "unpaid")
             .when(F.col("order_arrived_at").isNull(), "orphan").otherwise("matched"))
    return read_latest_updates(spark, out_dir, ["order_id"]).select(
        "order_id", "order_arrived_at", "first_payment_at", "payments", state.alias("match_state"))
