"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample and every row is filed under one leaf of each.
A query walks all trees through one priority queue, which always opens the branch
whose boundaries it is farthest inside, until it has enough leaves. Their rows are
then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bounded_sample, stored
from orderlens.llm.exact_search import lifted
from orderlens.llm.vectors import (
    BLOCK_ROWS,
    distinct_enough,
    exact_best,
    query_tiles,
    ranked,
    score_blocks,
    with_key,
)

TREES = 16
#: Rows the trees are fitted on, and the sampled rows a leaf holds.
SAMPLE_ROWS, LEAF_ROWS = 20_000, 128
#: Leaves a query opens, over all trees together.
LEAVES_OPENED = 96


@dataclass
class Forest:
    """Perfect binary trees: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    depth: int
    directions: np.ndarray
    splits: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        found = np.zeros((len(points), len(self.splits)), np.int64)
        for tree in range(len(self.splits)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                side = (points * self.directions[tree][node]).sum(axis=1) > self.splits[tree][node]
                node = 2 * node + 1 + side
            found[:, tree] = node
        return found

    def nearest_leaves(self, point: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The leaves to search, as (tree, node), best first."""
        inner = (1 << self.depth) - 1
        margins = self.directions @ point - self.splits
        queue = [(-np.inf, tree, 0) for tree in range(len(self.splits))]
        found = []
        while queue and len(found) < most:
            priority, tree, node = heappop(queue)
            if node >= inner:
                found.append((tree, node))
                continue
            margin = margins[tree, node]
            heappush(queue, (max(priority, -margin), tree, 2 * node + 2))
            heappush(queue, (max(priority, margin), tree, 2 * node + 1))
        return found


def fit_forest(points: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> Forest:
    """Split at medians of random directions until leaves hold about ``leaf_rows`` points."""
    draw = np.random.default_rng(7)
    depth = max(0, int(np.log2(max(len(points), 1) / leaf_rows)))
    nodes = (1 << depth) - 1
    directions = draw.standard_normal((trees, nodes, points.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, nodes))
    for tree in range(trees):
        inside = {0: np.arange(len(points))}
        for node in range(nodes):
            rows = inside.pop(node)
            if len(rows) > 1:
                # Towards one random member from another, so that splits follow the data.
                a, b = points[draw.choice(rows, 2, replace=False)]
                if (gap := np.linalg.norm(a - b)) > 0:
                    directions[tree, node] = (a - b) / gap
            along = points[rows] @ directions[tree, node]
            splits[tree, node] = np.median(along) if len(rows) else 0.0
            side = along > splits[tree, node]
            inside[2 * node + 1], inside[2 * node + 2] = rows[~side], rows[side]
    return Forest(depth, directions, splits)


def score_leaf(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple]:
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.vector)
    for start in range(0, len(queries), 512):
        part = queries.iloc[start:start + 512]
        asked = np.stack(part.vector)
        for key, query, rough in zip(part.key, asked, asked @ vectors.T, strict=True):
            yield key, *exact_best(query, ids, vectors, rough, k)


def nearest_approximately(vectors: DataFrame, queries: DataFrame, k: int,
                          leaves: int = LEAVES_OPENED) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query: ``query_id``,
    ``rank``, ``vec_id`` and the exact ``score``.

    Both have ``vec_id`` and ``vector`` (doubles, equally long); a query's own row is no
    candidate. Ties go to smaller ids. Repeated rows count once. No rows or no queries give no rows.
    """
    rows = stored(distinct_enough(with_key(vectors), k))
    queries = stored(with_key(queries).dropDuplicates(["key", "vec_id"]))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    length = rows.agg(F.max(norm)).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = bounded_sample(rows, "vec_id", SAMPLE_ROWS).select("vector").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(fit_forest(lifted(np.stack(sample.vector), length)))

    @F.pandas_udf("array<long>")
    def filed(vector: pd.Series) -> pd.Series:
        if not len(vector):
            return pd.Series([], dtype=object)
        found = shared.value.leaves(lifted(np.stack(vector), length))
        return pd.Series(list(found + np.arange(found.shape[1]) * (1 << 32)))

    index = stored(rows.select("vec_id", "vector", F.explode(filed("vector")).alias("leaf")))
    # Leaves grow with the table; large ones are dealt over parts that a query visits all.
    parts = stored(index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")))
    block = F.col("leaf") * F.lit(1 << 16) + F.col("part")
    index = index.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    asked = stored(queries.select("key", "vector").dropDuplicates(["key"]))

    @F.pandas_udf("array<long>")
    def opened(vector: pd.Series) -> pd.Series:
        points = np.stack(vector) if len(vector) else np.zeros((0, 1))
        points = np.hstack([points, np.zeros((len(points), 1))])
        return pd.Series([[tree * (1 << 32) + node for tree, node in shared.value.nearest_leaves(p, leaves)]
                          for p in points], dtype=object)

    visits = (asked.select("key", "vector", F.explode(opened("vector")).alias("leaf")).join(parts, "leaf")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = score_blocks(index.select(block.alias("block"), "vec_id", "vector"),
                         visits.select(block.alias("block"), "key", "vector"),
                         lambda rows, queries: score_leaf(rows, queries, k + 1), query_tiles(asked))
    return ranked(queries, found, k)
