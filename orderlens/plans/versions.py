"""Every version of every order, with the time in which it was current.

The store only grows: a run appends the versions it doesn't hold yet, under the day they arrived.
Version numbers and time spans are worked out on reading, so a version that comes late simply
takes its place between the others and no stored row is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.schemas import SHOP_ORDERS

KEY = ["order_id", "ingested_at"]
STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SHOP_ORDERS)}, ingest_date date"


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def add_order_versions(feed: DataFrame, folder: str) -> None:
    """Append the versions in ``feed`` that ``folder`` doesn't hold yet.

    Rows equal in order and arrival are copies and count once. Only the stored days between the
    feed's first and last arrival are read to find what is new.
    """
    spark = feed.sparkSession
    new = feed.select(*SHOP_ORDERS.names, F.col("ingested_at").cast("date").alias("ingest_date")).dropDuplicates(KEY)
    if _exists(spark, folder):
        first, last = feed.agg(F.min("ingested_at").cast("date"), F.max("ingested_at").cast("date")).first()
        if first is None:
            return
        held = spark.read.schema(STORED).parquet(folder).where(F.col("ingest_date").between(first, last))
        new = new.join(held.select(*KEY), KEY, "left_anti")
    new.hint("rebalance", "ingest_date").write.mode("append").partitionBy("ingest_date").parquet(folder)


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history: all columns of the feed, and ``version``, ``valid_from``, ``valid_to``, ``changed_columns``.

    ``valid_to`` is NULL for the current version. ``changed_columns`` compares with the version
    before, NULL being a value like any other.
    """
    order = Window.partitionBy("order_id").orderBy("ingested_at")
    compared = [name for name in SHOP_ORDERS.names if name not in KEY]
    before = F.lag(F.struct(*compared)).over(order)
    numbered = spark.read.schema(STORED).parquet(folder).drop("ingest_date").select(
        "*", F.row_number().over(order).cast("long").alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"), before.alias("_before"))
    changed = [F.when((F.col("version") > 1) & ~F.col(name).eqNullSafe(F.col(f"_before.{name}")), F.lit(name))
               for name in compared]
    return numbered.withColumn("changed_columns", F.array_compact(F.array(*changed))).drop("_before")


def order_at(history: DataFrame, moment) -> DataFrame:
    """The orders as they stood at ``moment``: at most one version of each."""
    moment = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


_CHANGES = ", ".join(
    f"CASE WHEN version > 1 AND {name} IS DISTINCT FROM lag({name}) OVER w THEN '{name}' END"
    for name in SHOP_ORDERS.names if name not in KEY)

ORDER_VERSIONS_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (order_id, ingested_at) * FROM shop_orders),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS version FROM d)
SELECT order_id, version::BIGINT AS version, customer_id, order_status, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changed_columns
FROM n WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
"""
