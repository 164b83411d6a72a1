"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, also set as Spark's checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    A lost executor then re-reads files instead of recomputing what lies behind
    them, and joins see a plain table whose skewed partitions Spark can split.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``, a number of its own for each row, in the order of ``doc_id``.

    Ids serve as they are if none is null and no two rows share one. Otherwise the rows are
    sorted by id, null ids last and equal ones as they stand, and stored: each keeps its number
    however often it is read.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    placed = docs.withColumn("row_id", F.monotonically_increasing_id())
    placed = placed.orderBy(F.asc_nulls_last("doc_id"), "row_id")
    return stored(placed.withColumn("row_id", F.monotonically_increasing_id()))


#: Rows that go to a Python worker at a time; whole texts are longer than most values.
TEXTS_PER_BATCH = 2_000


def send_few_texts(spark: SparkSession) -> None:
    """Let this session hand its Python workers fewer rows at a time, which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def shuffle_buckets(spark: SparkSession, per_partition: int = 4) -> int:
    """How many buckets to deal packed rows into; follows the cluster's shuffle width."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same for the same keys on every run.

    Rows are drawn by a hash of ``key``. A share is filtered first, so that only about
    twice the bound is ever sorted, whatever the table's size.
    """
    total = df.count()
    order = F.xxhash64(F.col(key), F.lit("sample"))
    share = min(1.0, 2 * rows / max(total, 1))
    return (df.where(F.pmod(order, F.lit(1 << 30)) <= int(share * (1 << 30)))
            .orderBy(order, key).limit(rows))


_latest: dict[str, tuple] = {}


def per_worker(name: str, value, make):
    """``make(value)``, built once in each Python worker and kept until ``value`` is another object."""
    if name not in _latest or _latest[name][0] is not value:
        _latest[name] = value, make(value)
    return _latest[name][1]
