"""What the two vector searches share: usable vectors and scoring of index blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of an index block, and about the queries, that one task scores together.
BLOCK_ROWS, TILE_QUERIES = 4096, 8192


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that have an id and whose vector is there and wholly finite."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & fine & (F.size("vector") > 0))


def with_key(vectors: DataFrame) -> DataFrame:
    """Adds ``key``, 128 hashed bits that equal vectors share."""
    text = F.array_join(F.col("vector").cast("array<string>"), ",")
    return vectors.withColumn("key", F.md5(text))


def distinct_enough(keyed: DataFrame, k: int) -> DataFrame:
    """At most the ``k + 1`` smallest ids of each distinct vector; repeated rows count once.

    No more of them can be among a query's ``k`` best when ties go to smaller ids, so
    large groups of copies shrink before anything is compared.
    """
    rank = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    return keyed.dropDuplicates(["key", "vec_id"]).withColumn("copy", rank).where(F.col("copy") <= k + 1).drop("copy")


def score_blocks(index: DataFrame, visits: DataFrame, score, tiles: int) -> DataFrame:
    """Bring each block's rows and the queries that visit it together and score them.

    ``index`` has ``block``, ``vec_id`` and ``vector``; ``visits`` has ``block``, ``key`` and
    ``vector``. ``score(rows, queries)`` yields (key, ids, scores) triples. Queries are
    dealt over ``tiles`` copies of the index, so neither side of a task is unbounded.
    """
    rows = index.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    visits = visits.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles)).cast("int"))

    def run(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = list(score(block, queries)) if len(block) and len(queries) else []
        return pd.DataFrame({
            "key": np.repeat(np.array([f[0] for f in found], object), [len(f[1]) for f in found]),
            "vec_id": np.concatenate([f[1] for f in found]) if found else [],
            "score": np.concatenate([f[2] for f in found]) if found else []})

    return (rows.groupBy("block", "tile").cogroup(visits.groupBy("block", "tile"))
            .applyInPandas(run, "key string, vec_id long, score double"))


def query_tiles(asked: DataFrame) -> int:
    return max(1, -(-asked.count() // TILE_QUERIES))


def exact_best(query: np.ndarray, ids: np.ndarray, rows: np.ndarray, rough: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows, given scores right up to rounding.

    The few that can matter are scored anew row by row, so equal vectors score alike.
    """
    if len(rough) > k:
        floor = np.partition(rough, len(rough) - k)[len(rough) - k]
        some = np.flatnonzero(rough >= floor - 1e-9 * np.abs(rough).max())
        ids, rows = ids[some], rows[some]
    scores = (rows * query).sum(axis=1)
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def ranked(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows other than itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``key``; ``found`` has candidates by ``key``.
    """
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("key", "vec_id").agg(F.max("score").alias("score"))
    lists = (once.withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= k + 1).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return (queries.select(F.col("vec_id").alias("query_id"), "key").join(lists, "key")
            .select("query_id", F.posexplode(others).alias("at", "row"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", "row.score"))
