"""Keeping a current-orders table from the order feed.

Two ways to maintain it without a transactional table format:

* ``upsert_current_orders`` (copy-on-write): each merge reads the newest
  complete snapshot, merges the feed by latest ``ingested_at`` and writes the
  next numbered snapshot. A snapshot is complete once Spark's commit marker
  (``_SUCCESS``) is present, so a crashed merge is simply ignored and redone.
* ``apply_feed_by_day`` (merge-on-read): each ingestion day is written as its
  own partition holding that day's latest version per order, and a log records
  applied days. Readers take the latest version per order over all partitions.
  Applying a day rewrites only that day's partition, so a day applied twice
  leaves the same table, and a rerun resumes at the first day not in the log.
  A day is applied only once it has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedupe import latest_per_key
from orderlens.session import cut_lineage

_VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed snapshots under ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version:08d}"


def read_current_orders(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot, or None before the first merge."""
    versions = complete_versions(spark, root)
    return spark.read.parquet(_version_path(root, versions[-1])) if versions else None


def upsert_current_orders(feed: DataFrame, root: str) -> DataFrame:
    """Merge ``feed`` into the snapshot table at ``root``; return the new snapshot.

    A row replaces the stored version of its order only when its ``ingested_at``
    is later, so older rows arriving late never win, and merging the same feed
    again yields the same rows.
    """
    spark = feed.sparkSession
    versions = complete_versions(spark, root)
    incoming = feed.select(*[F.col(c) for c in feed.columns])
    if versions:
        incoming = spark.read.parquet(_version_path(root, versions[-1])).unionByName(incoming)
    merged = latest_per_key(incoming, ["order_id"], "ingested_at")
    target = _version_path(root, (versions[-1] + 1) if versions else 1)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _days(root: str) -> str:
    return f"{root.rstrip('/')}/days"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/log"


def day_log(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per ingestion day: rows read, orders first seen, orders seen before.

    An order is inserted on the first day it appears, in ``feed`` or in the days
    already ``stored``, and updated on every later day it appears again.
    """
    dated = feed.select("order_id", F.col("ingested_at").cast("date").alias("ingest_date"))
    seen = dated if stored is None else dated.union(stored.select("order_id", "ingest_date"))
    first = seen.groupBy("order_id").agg(F.min("ingest_date").alias("_first"))
    per_day_orders = dated.select("order_id", "ingest_date").distinct().join(first, "order_id")
    changes = per_day_orders.groupBy("ingest_date").agg(
        F.count_if(F.col("ingest_date") == F.col("_first")).alias("orders_inserted"),
        F.count_if(F.col("ingest_date") > F.col("_first")).alias("orders_updated"))
    reads = dated.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows_read"))
    return (reads.join(changes, "ingest_date")
            .select("ingest_date", "rows_read", "orders_inserted", "orders_updated"))


def applied_days(spark: SparkSession, root: str) -> DataFrame | None:
    fs, hlog = _fs(spark, _log(root))
    return spark.read.parquet(_log(root)) if fs.exists(hlog) else None


def _logged_days(spark: SparkSession, root: str) -> DataFrame | None:
    """Stored rows of the days in the log; None before the first. Days whose run stopped
    before logging them don't count."""
    done = applied_days(spark, root)
    if done is None:
        return None
    return spark.read.parquet(_days(root)).join(F.broadcast(done.select("ingest_date").distinct()),
                                                "ingest_date", "left_semi")


def apply_feed_by_day(feed: DataFrame, root: str, today: dt.date | None = None) -> DataFrame:
    """Apply every ingestion day that has ended and isn't in the log yet; return the whole log.

    Rows of ``today`` (the session's current date by default) and later wait for a run on another
    day, as more may arrive: a day is applied once, with all its rows.
    Pending days are written in one job as one partition each (dynamic
    partition overwrite, so other days are untouched), then their log rows are
    appended. A stop between the two steps only makes the next run rewrite the
    same partitions before logging them.
    """
    spark = feed.sparkSession
    dated = feed.withColumn("ingest_date", F.col("ingested_at").cast("date"))
    dated = dated.where(F.col("ingest_date") < (F.lit(today) if today else F.current_date()))
    done = applied_days(spark, root)
    if done is not None:
        done_days = done.select("ingest_date").distinct()
        dated = dated.join(F.broadcast(done_days), "ingest_date", "left_anti")  # bounded by the calendar
    log = cut_lineage(day_log(dated.drop("ingest_date"), _logged_days(spark, root)))
    if log.isEmpty():
        return log if done is None else done
    per_day = latest_per_key(dated, ["ingest_date", "order_id"], "ingested_at")
    # Few files a day, and several tasks for a large one.
    (per_day.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(_days(root)))
    log.write.mode("append").parquet(_log(root))
    return spark.read.parquet(_log(root))


def current_from_days(spark: SparkSession, root: str) -> DataFrame:
    """The current-orders table: latest version per order over all applied days."""
    return latest_per_key(_logged_days(spark, root).drop("ingest_date"), ["order_id"], "ingested_at")


ORDERS_CURRENT_UPSERT_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""

ORDERS_DAILY_MERGE_SQL = """
WITH d AS (SELECT order_id, ingested_at::DATE AS ingest_date FROM shop_orders),
f AS (SELECT order_id, min(ingest_date) AS first_day FROM d GROUP BY 1),
od AS (SELECT DISTINCT order_id, ingest_date FROM d)
SELECT r.ingest_date, r.rows_read::BIGINT AS rows_read, c.ins::BIGINT AS orders_inserted,
       c.upd::BIGINT AS orders_updated
FROM (SELECT ingest_date, count(*) AS rows_read FROM d GROUP BY 1) r
JOIN (SELECT od.ingest_date, count(*) FILTER (WHERE od.ingest_date = f.first_day) AS ins,
             count(*) FILTER (WHERE od.ingest_date > f.first_day) AS upd
      FROM od JOIN f USING (order_id) GROUP BY 1) c USING (ingest_date)
"""
