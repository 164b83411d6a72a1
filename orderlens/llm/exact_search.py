"""Exact top-k search by inner product over a pivot-distance index.

One more coordinate gives all vectors the same length, which turns the largest inner
product into the smallest distance. Every row is keyed by its nearest pivot and its
distance to it. A query scans a pivot's rows outwards from its own distance and stops
where the triangle inequality rules out anything better than its k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bounded_sample, stored
from orderlens.llm.vectors import (
    BLOCK_ROWS,
    distinct_enough,
    exact_best,
    query_tiles,
    ranked,
    score_blocks,
    with_key,
)

PIVOTS = 24
#: Rows by which a scan widens at a time, on either side.
ANNULUS_ROWS = 256


def lifted(rows: np.ndarray, length: float) -> np.ndarray:
    """``rows`` with the coordinate that brings each to ``length``."""
    rest = np.maximum(length * length - (rows * rows).sum(axis=1), 0)
    return np.hstack([rows, np.sqrt(rest)[:, None]])


def directed(queries: np.ndarray, length: float) -> np.ndarray:
    """Queries stretched to ``length``, which leaves their ranking as it is."""
    norms = np.sqrt((queries * queries).sum(axis=1))
    stretch = np.divide(length, norms, out=np.ones_like(norms), where=norms > 0)
    return np.hstack([queries * stretch[:, None], np.zeros((len(queries), 1))])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def reach(score: np.ndarray, norm: np.ndarray, length: float) -> np.ndarray:
    """The distance at which a row has ``score`` with a query of ``norm``, with room for rounding."""
    squares = 2 * length * length - 2 * length * score / np.where(norm > 0, norm, 1)
    return np.where(norm > 0, np.sqrt(np.maximum(squares, 0)) + 1e-6 * (1 + length), np.inf)


def scan(rows: pd.DataFrame, queries: pd.DataFrame, length: float, k: int) -> Iterator[tuple]:
    """The best ``k`` rows of one pivot's block for each query, by widening annuli."""
    rows = rows.sort_values(["distance", "vec_id"], ignore_index=True)
    ids, keys, vectors = rows.vec_id.to_numpy(), rows.distance.to_numpy(), np.stack(rows.vector)
    for key, vector, own, radius in zip(queries.key, queries.vector, queries.distance, queries.radius,
                                        strict=True):
        norm = np.sqrt(vector @ vector)
        low = high = int(np.searchsorted(keys, own))
        scores = np.empty(0)
        while True:
            # Only rows whose distance to the pivot is within the radius of the query's can win.
            first = np.searchsorted(keys, own - radius)
            last = np.searchsorted(keys, own + radius, "right")
            lower, higher = max(first, low - ANNULUS_ROWS), min(last, high + ANNULUS_ROWS)
            if lower >= low and higher <= high:
                break
            lower, higher = min(lower, low), max(higher, high)
            scores = np.concatenate([vectors[lower:low] @ vector, scores, vectors[high:higher] @ vector])
            low, high = lower, higher
            if len(scores) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                radius = min(radius, float(reach(worst, norm, length)))
        if high > low:
            yield key, *exact_best(vector, ids[low:high], vectors[low:high], scores, k)


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Both have ``vec_id`` and ``vector`` (doubles, equally long); a query's own row is no
    candidate. Ties go to smaller ids. Fewer than ``k`` other rows are all returned. Repeated rows count once. No rows
    or no queries give no rows.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    rows = stored(distinct_enough(with_key(vectors), k))
    queries = stored(with_key(queries).dropDuplicates(["key", "vec_id"]))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    length = rows.agg(F.max(norm)).first()[0]
    if length is None:
        return spark.createDataFrame([], schema)
    length = length or 1.0
    sample = bounded_sample(rows.where("vec_id is not null"), "vec_id", PIVOTS).collect()
    pivots = lifted(np.array([row.vector for row in sample]), length)

    @F.pandas_udf("pivot int, distance double")
    def keyed(vector: pd.Series) -> pd.DataFrame:
        far = distances(lifted(np.stack(vector), length), pivots) if len(vector) else np.zeros((0, 1))
        return pd.DataFrame({"pivot": far.argmin(axis=1), "distance": far.min(axis=1)})

    index = stored(rows.withColumn("at", keyed("vector")).select("vec_id", "vector", "at.*"))
    cells = index.groupBy("pivot").agg(F.count("*").alias("n"), F.min("distance").alias("low"),
                                       F.max("distance").alias("high")).toPandas()
    parts = {int(c.pivot): -(-int(c.n) // (4 * BLOCK_ROWS)) for c in cells.itertuples()}
    part_of = F.element_at(F.create_map(*(F.lit(x) for pair in parts.items() for x in pair)), F.col("pivot"))
    index = index.withColumn("block", F.col("pivot") * F.lit(1 << 32)
                             + F.pmod(F.xxhash64("vec_id"), part_of))
    asked = stored(queries.select("key", "vector").dropDuplicates(["key"]))
    tiles = query_tiles(asked)
    low, high = (cells.set_index("pivot")[c].to_dict() for c in ("low", "high"))

    def visits(reached: DataFrame, home: bool) -> DataFrame:
        """Blocks of the query's own pivot, or of all others that its radius still touches."""
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                points = np.stack(batch.vector) if len(batch) else np.zeros((0, pivots.shape[1] - 1))
                far = distances(directed(points, length), pivots)
                filled = sorted(parts)
                nearest = np.array(filled)[far[:, filled].argmin(axis=1)]
                radius = reach(batch.score.to_numpy(dtype=float), np.sqrt((points ** 2).sum(axis=1)), length)
                radius = np.where(np.isnan(radius), np.inf, radius)
                for pivot in filled:
                    own = far[:, pivot]
                    go = nearest == pivot if home else ((nearest != pivot) & (own - radius <= high[pivot])
                                                        & (own + radius >= low[pivot]))
                    for part in range(parts[pivot]):
                        yield batch.loc[go, ["key", "vector"]].assign(
                            distance=own[go], radius=radius[go], block=pivot * (1 << 32) + part)

        return reached.select("key", "vector", "score").mapInPandas(
            choose, "key string, vector array<double>, distance double, radius double, block long")

    def search(chosen: DataFrame) -> DataFrame:
        return score_blocks(index.select("block", "vec_id", "vector", "distance"), chosen,
                            lambda rows, queries: scan(rows, queries, length, k + 1), tiles)

    at_home = stored(search(visits(asked.withColumn("score", F.lit(None).cast("double")), home=True)))
    # The k-th best so far, which one row less would be if the query's own is among them.
    kth = at_home.groupBy("key").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s"))
    kth = kth.select("key", F.get("s", F.lit(k)).alias("score"))
    elsewhere = search(visits(asked.join(kth, "key", "left"), home=False))
    return ranked(queries, at_home.union(elsewhere), k)
