"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Fingerprints within ``RADIUS`` differing bits are found by
covering locality-sensitive hashing. Bit ``i`` carries a non-zero vector of
``RADIUS + 1`` bits, and table ``v`` keeps the bits whose vector has an odd overlap
with ``v``. For any ``RADIUS`` differing bits some ``v`` overlaps none of them oddly,
so every pair within the radius shares a bucket in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import shared_folder, stored

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Buckets up to this many fingerprints are compared pairwise, larger ones by flipping bits.
PAIRWISE = 400


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The majority of each hash bit over all shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
        count = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles),
                         np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 14):
        octets = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every document."""
    @F.pandas_udf("long")
    def bits(text: pd.Series) -> pd.Series:
        values = [fingerprint(t, words_per_shingle) for t in text]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("fingerprint"))


def table_masks(radius: int = RADIUS) -> list[int]:
    """The bits each covering table compares."""
    size = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(64) if (1 + bit % size & table).bit_count() % 2)
            for table in range(1, size + 1)]


def bucket_links(values: np.ndarray, mask: int, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket exactly as all their close pairs would.

    ``values`` are distinct and agree on ``mask``. At most one link a fingerprint returns.
    """
    values = np.sort(values.astype(np.int64).view(np.uint64))
    root = list(range(len(values)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def join(left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)

    if len(values) <= PAIRWISE:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        join(*np.nonzero(np.triu(near, 1)))
    else:
        flips = {0}
        for _ in range(radius):
            flips |= {f ^ 1 << bit for f in flips for bit in range(64) if not mask >> bit & 1}
        for flip in flips - {0}:
            other = values ^ np.uint64(flip)
            at = np.searchsorted(values, other).clip(max=len(values) - 1)
            hit = np.flatnonzero((values[at] == other) & (at > np.arange(len(values))))
            join(hit, at[hit])
    signed = values.view(np.int64)
    return [(int(signed[i]), int(signed[find(i)])) for i in range(len(root)) if find(i) != i]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``left``, ``right``) between distinct fingerprints within ``radius`` bits."""
    masks = table_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*(F.struct(F.lit(i).alias("table"),
                                F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(signed)))
    buckets = (distinct.select("fingerprint", F.inline(tables))
               .groupBy("table", "bits").agg(F.collect_list("fingerprint").alias("members"))
               .where(F.size("members") > 1))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for t, m in zip(batch.table, batch.members, strict=True)
                     for pair in bucket_links(np.asarray(m), masks[t], radius)]
            yield pd.DataFrame(found, columns=["left", "right"], dtype=np.int64)

    return buckets.select("table", "members").mapInPandas(link, "left long, right long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    Alternates the large-star and small-star steps, which hang each node under
    the smallest neighbour, until nothing changes. Every round is checkpointed.
    """
    shared_folder(links.sparkSession)

    def star(edges: DataFrame) -> DataFrame:
        """Each node's neighbours, hung under the smallest of them and the node."""
        least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        return edges.join(least, "node")

    def under(edges: DataFrame) -> DataFrame:
        return edges.where("node != other").distinct().checkpoint()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38)"))).first())

    edges = under(links.select(F.greatest("left", "right").alias("node"),
                               F.least("left", "right").alias("other")))
    now = state(edges)
    while True:
        both = edges.union(edges.select("other", "node"))
        edges = under(star(both).where("other > node").select(F.col("other").alias("node"),
                                                              F.col("root").alias("other")))
        small = star(edges)
        edges = under(small.select(F.col("other").alias("node"), F.col("root").alias("other"))
                      .union(small.select("node", "root")))
        was, now = now, state(edges)
        if was == now:
            return edges.select("node", F.col("other").alias("root"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest document id reachable
    over links of at most ``radius`` differing bits.

    Null, empty and blank texts have fingerprint zero and link like any other. Copies meet
    in one fingerprint before any comparison, so groups of copies of any size cost
    one row each. Repeated rows come back repeated; no rows give no rows.
    """
    prints = stored(fingerprints(docs, words_per_shingle))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    first = stored(first)
    a, b = first.toDF("left", "left_id"), first.toDF("right", "right_id")
    links = (near_links(first.select("fingerprint"), radius).join(a, "left").join(b, "right")
             .select(F.col("left_id").alias("left"), F.col("right_id").alias("right")))
    roots = connected(links)
    groups = stored(first.join(roots, first.first_id == roots.node, "left")
                    .select("fingerprint", F.coalesce("root", "first_id").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
