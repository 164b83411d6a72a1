"""Continuous validation of arriving order rows and payments.

Each micro-batch is split into clean and quarantined rows and written under
``out/batch=<id>/outcome=clean|quarantine`` in one write; a replayed batch
overwrites its own folder, so restarts neither lose nor repeat rows. Exact
repeats are removed by Spark's streaming deduplication, without a watermark: a
row that is sent again or filled in weeks later still reaches a table. The keys
seen live in the state store (use the RocksDB provider at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.text import normalize_status
from orderlens.plans.quality import order_feed_reason, payment_reason
from orderlens.session import cut_lineage
from orderlens.streaming.current import rows_of_orders


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _write_outcomes(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (batch.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome")
     .parquet(f"{out_dir.rstrip('/')}/batch={batch_id}"))


def start_order_ingest(orders: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving feed rows; clean rows get a trimmed, lower-case status."""
    rows = orders.dropDuplicates(["order_id", "ingested_at"])
    tagged = rows.withColumn("reason", order_feed_reason())
    tagged = tagged.withColumn(
        "order_status",
        F.when(F.col("reason").isNull(), normalize_status("order_status")).otherwise(F.col("order_status")))
    return _start(tagged, lambda batch, batch_id: _write_outcomes(batch, out_dir, batch_id), checkpoint, trigger)


def tag_payments(batch: DataFrame, feed_ids: DataFrame) -> DataFrame:
    """The payments with the ``reason`` why each fails, NULL if it doesn't.

    ``feed_ids`` holds every order of the feed; only those that the batch may pay for are shuffled.
    """
    return (batch.join(rows_of_orders(feed_ids, batch), "order_id", "left")
            .withColumn("reason", payment_reason(F.col("_in_feed"))).drop("_in_feed"))


def start_payments_ingest(payments: DataFrame, shop_orders: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving payments against the (static) order feed."""
    feed_ids = cut_lineage(shop_orders.select("order_id").distinct().withColumn("_in_feed", F.lit(True)))
    rows = payments.dropDuplicates(["order_id", "payment_sequential"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Saved first, as the batch is read twice and removing its repeats updates the state store.
        _write_outcomes(tag_payments(cut_lineage(batch), feed_ids), out_dir, batch_id)

    return _start(rows, sink, checkpoint, trigger)


def read_outcome(spark: SparkSession, out_dir: str, outcome: str = "clean", schema=None) -> DataFrame:
    """All rows of one outcome written so far, without the bookkeeping columns.

    Pass the row ``schema`` (with ``batch`` and ``outcome``) to read a folder
    that may hold no rows yet.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (reader.parquet(out_dir).where(F.col("outcome") == outcome)
            .drop("outcome", "batch", *([] if outcome == "quarantine" else ["reason"])))
