"""Arrival monitors on the order feed.

No watermark drops rows here: the monitors exist to count late ones, also those
that arrive weeks out of order. Late arrivals per day are a stateful aggregation in update
mode; each micro-batch's changed rows go to an update log keyed by batch id, and readers
take the newest row per key. Hourly counts are settled once, when their time has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.streaming.state import read_latest_updates, write_updates

TS = "order_purchase_timestamp"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
EARLIEST_PLAUSIBLE = "2000-01-01 00:00:00"


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(TS), F.col("ingested_at"))


def start_updates(agg: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (agg.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_updates(batch, out_dir, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_late_arrivals(feed: DataFrame, out_dir: str, checkpoint: str, allowed_delay_days: int = 3,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per ingestion day: distinct rows, late rows, rows without a time, max delay."""
    rows = feed.dropDuplicates(["order_id", "ingested_at"])
    delay = _delay_micros()
    agg = rows.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > allowed_delay_days * _MICROS_PER_DAY).alias("late_rows"),
        F.count_if(F.col(TS).isNull()).alias("null_time_rows"),
        (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"))
    out = agg.select("ingest_date", "rows", "late_rows",
                     "null_time_rows", "max_delay_hours")
    return start_updates(out, out_dir, checkpoint, trigger)


def late_arrivals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_updates(spark, out_dir, ["ingest_date"])


def _hour_start(time: str) -> F.Column:
    """The start of the hour, whatever the session's time zone."""
    return F.col(time).cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


_WAITING = "order_id string, ingested_at timestamp_ntz, hour_start timestamp_ntz, late boolean, batch long, settles date"
_SETTLED = "hour_start timestamp_ntz, late boolean, counted long, batch long"
_CLOCK = "day date, batch long"


def _count_hours(rows: DataFrame) -> DataFrame:
    """Per hour the distinct orders on time, and apart from them the distinct late rows."""
    counted = F.struct("order_id", F.when(F.col("late"), F.col("ingested_at")))
    return rows.groupBy("hour_start", "late").agg(F.count_distinct(counted).alias("counted"))


def _clock(spark: SparkSession, out_dir: str, before: int | None = None) -> tuple:
    """The latest arrival day of all batches (before one of them), and the latest batch."""
    clock = spark.read.schema(_CLOCK).parquet(f"{out_dir}/clock")
    return clock.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("day"), F.max("batch")).first()


def settle_hours(batch: DataFrame, batch_id: int, out_dir: str, max_delay_days: int) -> None:
    """File a batch's rows under the day that settles them, and count the hours now settled.

    The steps overwrite the batch's own folders, and ``clock`` is written last: a batch that is
    repeated after a stop leaves the same tables.
    """
    spark = batch.sparkSession
    last = batch.agg(F.max("ingested_at").cast("date")).first()[0]
    before = _clock(spark, out_dir, batch_id)[0] if batch_id else None
    now = max([day for day in (last, before) if day], default=None)
    late = _delay_micros() > max_delay_days * _MICROS_PER_DAY
    # An hour is open until its last minute's orders are too late. Of late rows only copies can follow.
    open_until = (F.col("hour_start") + F.make_dt_interval(days=F.lit(max_delay_days), hours=F.lit(1))).cast("date")
    settles = F.when(F.col("late"), F.col("ingested_at").cast("date")).otherwise(open_until)
    (batch.where(F.col(TS) >= F.lit(EARLIEST_PLAUSIBLE).cast("timestamp_ntz"))
     .select("order_id", "ingested_at", _hour_start(TS).alias("hour_start"), late.alias("late")).distinct()
     .withColumn("settles", F.greatest(settles, F.lit(before).cast("date"))).hint("rebalance", "settles")
     .write.mode("overwrite").partitionBy("settles").parquet(f"{out_dir}/waiting/batch={batch_id}"))
    due = (F.col("batch") <= batch_id) & (F.col("settles") < F.lit(now).cast("date"))
    if before is not None:
        due &= F.col("settles") >= F.lit(before)
    _count_hours(spark.read.schema(_WAITING).parquet(f"{out_dir}/waiting").where(due)) \
        .write.mode("overwrite").parquet(f"{out_dir}/settled/batch={batch_id}")
    spark.createDataFrame([(now,)], "day date").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/clock/batch={batch_id}")


def start_hourly_counts(feed: DataFrame, out_dir: str, checkpoint: str, max_delay_days: int = 2,
                        trigger: dict | None = None) -> StreamingQuery:
    """Orders per purchase hour from on-time rows, and late rows per hour, each counted once it is settled.

    Rows must come in the order of their arrival days. A row that comes after its hour was
    settled adds another row for that hour. No state grows with the stream: a batch writes
    its own rows and reads those of the days it settles.
    """
    out_dir = out_dir.rstrip("/")
    return (feed.writeStream
            .foreachBatch(lambda batch, batch_id: settle_hours(batch, batch_id, out_dir, max_delay_days))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def settled_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour_start, late, counted`` of what can no longer change."""
    out_dir = out_dir.rstrip("/")
    return (spark.read.schema(_SETTLED).parquet(f"{out_dir}/settled")
            .where(F.col("batch") <= _clock(spark, out_dir)[1]).drop("batch"))


def hourly_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour_start, orders, dropped_rows`` of all hours so far, those still open included."""
    out_dir = out_dir.rstrip("/")
    day, batch = _clock(spark, out_dir)
    waiting = spark.read.schema(_WAITING).parquet(f"{out_dir}/waiting")
    still_open = _count_hours(waiting.where((F.col("settles") >= F.lit(day).cast("date")) & (F.col("batch") <= batch)))
    counted = F.col("counted")
    return (settled_hours(spark, out_dir).unionByName(still_open).groupBy("hour_start")
            .agg(F.sum(F.when(F.col("late"), 0).otherwise(counted)).alias("orders"),
                 F.sum(F.when(F.col("late"), counted).otherwise(0)).alias("dropped_rows")))
