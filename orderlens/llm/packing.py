"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces first. Every pattern of
up to three pieces that fills a sequence exactly is enumerated, and non-negative
least squares fits how often to repeat each one so that together they use up the
histogram of piece lengths. The counts are rounded; what is left over is packed
best-fit, longest first, again on the histogram. The plan depends on the sequence
length, not on the corpus. Pieces then find their place by rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import ID_BYTES, TEXTS_AT_ONCE
from orderlens.llm.common import per_worker, stored
from orderlens.llm.word_bpe import byte_alphabet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
FIT_ROUNDS = 600
#: The pre-tokens of byte-level tokenizer files, written so that matching never goes back in a run.
PRE_TOKENS = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
              r"|\s++$|\s+(?!\S)|\s")
_LONG_SPACE = re.compile(r"\s{1000}")


def text_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Encodes whole texts by a byte-level tokenizer file; its special tokens count as ordinary text.

    The file's ids must follow the order of its merges. They are then ranks too, which encode much
    faster. Only texts with very long runs of white space take the slower way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    byte = {shown: b for b, shown in enumerate(byte_alphabet())}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    merges = json.loads(tokenizer_json)["model"]["merges"]
    made = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
    if any(a >= b for a, b in pairwise(made)):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_BYTES)
        return np.array(fast.encode_ordinary(text), ID_BYTES)

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens; only the first may be shorter.

    Null and empty texts hold just the end token. ``chunk`` and ``nth`` number the
    pieces of one length within the task that made them. ``with_ids`` adds ``token_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, nth long"
              + ", token_ids array<int>" * with_ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = per_worker("packing", shared.value, text_encoder)
        chunk, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        parts = (batch.iloc[start:start + TEXTS_AT_ONCE] for batch in batches
                 for start in range(0, len(batch), TEXTS_AT_ONCE))
        for batch in parts:
            rows = []
            # A null would turn its neighbours' ids into rounded floats.
            doc_ids = batch.doc_id.astype("Int64").mask(batch.unnamed)
            for doc_id, text in zip(doc_ids, batch.text, strict=True):
                ids = encode(text or "")
                ids = np.append(ids, np.array([END_OF_DOCUMENT], ids.dtype))
                start, stop = 0, (len(ids) - 1) % capacity + 1
                for piece in range((len(ids) - 1) // capacity + 1):
                    part = ids[start:stop]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part), chunk, seen[len(part)])
                    rows.append((*row, part) if with_ids else row)
                    seen[len(part)] += 1
                    start, stop = stop, stop + capacity
            names = [field.split()[0] for field in schema.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("unnamed"),
                       "text").mapInPandas(cut, schema)


def full_patterns(capacity: int) -> np.ndarray:
    """Every way to fill a sequence with one, two or three pieces; zeros pad short rows."""
    longest, middle = np.meshgrid(np.arange(1, capacity + 1), np.arange(capacity + 1), indexing="ij")
    shortest = capacity - longest - middle
    keep = (longest >= middle) & (middle >= shortest) & (shortest >= 0)
    return np.stack([longest[keep], middle[keep], shortest[keep]], axis=1)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats whose piece lengths come closest to ``histogram`` (least squares),
    by accelerated projected gradient steps."""
    size = len(histogram)

    def lengths(repeats: np.ndarray) -> np.ndarray:
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
        used[0] = 0
        return used

    # The largest eigenvalue of the normal equations bounds the step.
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = lengths(probe)[patterns].sum(axis=1)
        step = 1 / np.linalg.norm(probe)
        probe *= step
    now = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        gradient = (lengths(ahead) - histogram)[patterns].sum(axis=1)
        then = np.maximum(ahead - 0.9 * step * gradient, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = then + (pace - 1) / faster * (then - now)
        now, pace = then, faster
    return now


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Piece lengths of a sequence and how many such sequences to make.

    ``histogram[n]`` counts the pieces of ``n`` tokens; the plan uses each exactly once.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[list[int], int]] = []
    patterns = full_patterns(capacity)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = fit_repeats(left.astype(float), patterns) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[i] + 0.5)
        if not wanted:
            break
        parts = [int(n) for n in patterns[i] if n]
        count = min(wanted, *(int(left[n]) // parts.count(n) for n in parts))
        if count:
            for n in parts:
                left[n] -= count
            plan.append((parts, count))
    # Sequences that still have room, by the number of free tokens.
    room: dict[int, list[tuple[list[int], int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            free = min((f for f in room if f >= length), default=None)
            parts, count = room[free].pop() if free else ([], int(left[length]))
            if free and not room[free]:
                del room[free]
            free = free or capacity
            fit = min(free // length, int(left[length]))
            filled = min(count, int(left[length]) // fit)
            if parts and filled < count:
                room.setdefault(free, []).append((parts, count - filled))
            left[length] -= filled * fit
            room.setdefault(free - fit * length, []).append((parts + [length] * fit, filled))
    return plan + list(chain.from_iterable(room.values()))


def places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each slot of the plan: its length, the ranks it takes, its sequences and offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for parts, count in plan:
        offset = 0
        for length in parts:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence - rank, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "shift", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they go to and their ``offset`` in it.

    Pieces of one length are interchangeable, so each takes the slot of its rank among
    them. Ranks come from counts per task and length, never from one global sort.
    """
    counts = pieces.groupBy("length", "chunk").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("first_rank", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect():
        histogram[row.length] = row.n
    slots = places(plan_sequences(histogram))
    ends = slots.length.to_numpy() * (1 << 44) + slots["rank"].to_numpy()
    shift, offset = slots["shift"].to_numpy(), slots["offset"].to_numpy()
    shared = pieces.sparkSession.sparkContext.broadcast((ends, shift, offset))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        ends, shift, offset = shared.value
        at = np.searchsorted(ends, length.to_numpy() * (1 << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": rank.to_numpy() + shift[at], "offset": offset[at]})

    ranked = pieces.join(counts.drop("pieces"), ["length", "chunk"])
    return (ranked.withColumn("place", place("length", F.col("nth") + F.col("first_rank")))
            .select(*(c for c in pieces.columns if c not in ("chunk", "nth")), "place.*"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``capacity`` tokens.

    No documents give no rows; repeated rows are packed each for itself.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_json, capacity, with_ids)), capacity)
