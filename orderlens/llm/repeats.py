"""Removing text that repeats earlier text, wherever it stands.

Every stretch of ``window`` bytes that also starts earlier in the corpus goes. To find
them, suffixes are ordered only through their first ``window`` bytes, by passes over ever
longer digits, most significant first. Whatever a pass leaves alone in its group is unique
and takes no further part:

1. The first digit is the stretch's ``DIGIT`` bytes with the smallest hash. Equal stretches
   have it at the same place, and neighbouring stretches mostly share it, so one
   record stands for a run of some 35 of them.
2. The second digit is the whole run. All but the first of equal runs are repeats.
3. Runs that share their first digit but not the second differ somewhere. Only their
   stretches are then ordered one by one.

Digits are compared as 64-bit hashes, two for each decision. Records are dealt to buckets
by their leading bits and sorted there. A bucket gets only the first of equal runs from
each batch that was read, so passages in very many documents don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import numbered, shuffle_buckets, stored

WINDOW = 100
DIGIT = 32
#: Positions hashed at a time.
SPAN = 1 << 18

_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_RECORDS = "bucket int, digit array<long>, rest array<long>, doc array<long>, at array<int>, run array<int>"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, which depends on their order."""
    found = a * np.uint64(0x9E3779B97F4A7C15)
    found += b
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return found


def span_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 64 bytes from each position."""
    hashes, size, short = _BYTE_HASHES[data], 1, None
    while size < 64:
        hashes = mixed(hashes[:len(hashes) - size], hashes[size:])
        size *= 2
        short = hashes if size == DIGIT else short
    return short, hashes


def window_hashes(long: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that equal windows share: hashes of their first and last 64 bytes."""
    return long[starts], long[starts + window - 64]


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:len(low) - size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def runs_of(data: np.ndarray, ends: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share their first digit, as (digit, whole run, start, windows - 1).

    ``data`` holds texts back to back that end at ``ends``. No window crosses an end.
    """
    for begin in range(0, len(data) - window + 1, SPAN):
        part = data[begin:begin + SPAN + window - 1]
        count = len(part) - window + 1
        short, long = span_hashes(part)
        places = np.arange(len(short), dtype=np.uint64)
        order = (short & np.uint64(0xFFFFFFFF00000000)) | places
        anchor = (smallest_within(order, window - DIGIT + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Windows that would reach into the next text belong to no run.
        near = ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + len(part))]
        crossing = np.zeros(count + window, np.int32)
        np.add.at(crossing, np.maximum(near - begin - window + 1, 0), 1)
        np.add.at(crossing, np.minimum(near - begin, count), -1)
        anchor[np.cumsum(crossing[:count]) > 0] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], count) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        run = last - first
        rest = mixed(mixed(long[first], long[first + (run + window - 64) // 2]), long[last + window - 64])
        rest = mixed(rest, (run * window + anchor[first] - first).astype(np.uint64))
        yield short[anchor[first]], rest, first + begin, run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column back to back, and where each text begins and ends."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def first_of_each(digit: np.ndarray, rest: np.ndarray, doc: np.ndarray,
                  at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by digits, then by place in the corpus; and whether each begins a group."""
    order = np.lexsort((at, doc, rest, digit))
    begins = np.ones(len(order), bool)
    begins[1:] = (np.diff(digit[order]) != 0) | (np.diff(rest[order]) != 0)
    return order, begins


def dealt(digit, rest, doc, at, run, buckets: int) -> pa.RecordBatch:
    """Records as one row of arrays for each bucket.

    Of records with equal digits only the first keeps its place in a group. The others are
    known repeats: they travel along under a digit pair of zeros.
    """
    order, begins = first_of_each(digit, rest, doc, at)
    digit, rest, doc, at, run = (x[order] for x in (digit, rest, doc, at, run))
    bucket = (digit >> np.uint64(32)).astype(np.int64) % buckets
    # Known repeats spread by document, not by what they repeat.
    bucket[~begins] = doc[~begins] % buckets
    digit[~begins] = rest[~begins] = 0
    order = np.argsort(bucket, kind="stable")
    filled, starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order], kind))

    return pa.record_batch({
        "bucket": pa.array(filled, pa.int32()), "digit": lists(digit.view(np.int64), pa.int64()),
        "rest": lists(rest.view(np.int64), pa.int64()), "doc": lists(doc, pa.int64()),
        "at": lists(at, pa.int32()), "run": lists(run, pa.int32())})


def resolve(records: DataFrame, last_pass: bool) -> DataFrame:
    """Order each bucket's records by their digits: ``row_id``, ``start``, ``run`` and ``open``.

    Repeats have ``open`` false. The first records of groups that share the first digit
    with another group are open; all others are unique and left out.
    """
    def order_bucket(group: pd.DataFrame) -> pd.DataFrame:
        digit, rest, doc, at, run = (np.concatenate(group[c].to_numpy())
                                     for c in ("digit", "rest", "doc", "at", "run"))
        known = (digit == 0) & (rest == 0)
        order, begins = first_of_each(digit, rest, doc, at)
        repeat = ~begins | known[order]
        if last_pass:
            undecided = np.zeros(len(order), bool)
        else:
            groups = digit[order[begins]]
            shared = np.zeros(len(groups) + 1, bool)
            shared[1:-1] = np.diff(groups) == 0
            undecided = np.zeros(len(order), bool)
            undecided[begins] = shared[1:] | shared[:-1]
            undecided &= ~repeat
        keep = repeat | undecided
        order = order[keep]
        return pd.DataFrame({"row_id": doc[order], "start": at[order], "run": run[order],
                             "open": undecided[keep]})

    return records.groupBy("bucket").applyInPandas(
        order_bucket, "row_id long, start int, run int, open boolean")


def repeated_runs(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row_id`` and ``runs``: starts of windows that also start earlier, each with how many follow.

    ``texts`` has a ``row_id`` of its own in each row. Its other columns take part in the join, so that
    a later join of the same rows can use the same shuffle.
    """
    buckets = shuffle_buckets(texts.sparkSession)

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            found = list(runs_of(data, offsets[1:], window))
            if not found or not sum(len(f[0]) for f in found):
                continue
            digit, rest, start, run = (np.concatenate(x) for x in zip(*found, strict=True))
            row = np.searchsorted(offsets, start, "right") - 1
            doc = batch["row_id"].to_numpy(zero_copy_only=False)[row]
            yield dealt(digit, rest, doc, start - offsets[row], run, buckets)

    marks = stored(resolve(texts.select("row_id", "text").mapInArrow(read_runs, _RECORDS), last_pass=False))
    undecided = marks.where("open").groupBy("row_id").agg(
        F.collect_list(F.struct("start", "run")).alias("runs"))

    def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            runs = batch["runs"]
            found = []
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                starts, more = (runs[int(i)].values.field(k).to_numpy() for k in (0, 1))
                at = np.repeat(starts - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
                _, long = span_hashes(data[offsets[i]:offsets[i + 1]])
                doc = np.full(len(at), batch["row_id"][int(i)].as_py())
                found.append((*window_hashes(long, at, window), doc, at))
            if found:
                digit, rest, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
                yield dealt(digit, rest, doc, at, np.zeros(len(at), np.int64), buckets)

    windows = texts.join(undecided, "row_id", "left").mapInArrow(read_windows, _RECORDS)
    repeats = marks.where("not open").drop("open").union(resolve(windows, last_pass=True).drop("open"))
    return repeats.groupBy("row_id").agg(F.collect_list(F.struct("start", "run")).alias("runs"))


def spans_of(starts: np.ndarray, more: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal removed spans (start, stop), given runs of repeated windows."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate((starts + more + window)[order])
    begins = np.append(True, starts[1:] > stops[:-1])
    ends = np.append(begins[1:], True)
    return list(zip(starts[begins].tolist(), stops[ends].tolist(), strict=True))


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """``doc_id``, its UTF-8 bytes ``kept`` (binary) and the ``removed`` spans of byte offsets.

    A byte goes if some ``window`` bytes that cover it also start earlier: in a document
    with a smaller id, or earlier in the same one. Windows are judged on the input and
    never cross documents. Rows that share an id are documents of their own, so the first of
    repeated rows keeps its text. Rows with a null id come last. Null texts are
    empty; no documents give no rows. ``window`` is from 64 to 168 bytes. ``with_text`` gives all columns of ``docs``, with the whole
    characters left as ``text``, in place of ``doc_id`` and ``kept``.
    """
    texts = numbered(docs if with_text else docs.select("doc_id", "text"))
    others = [field for field in texts.schema if field.name not in ("text", "row_id")]
    left = T.StructField("text", T.StringType()) if with_text else T.StructField("kept", T.BinaryType())
    span = T.StructType().add("start", "integer").add("stop", "integer")
    schema = T.StructType([*others, left]).add("removed", T.ArrayType(span))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            runs, rows = batch["runs"], []
            held = runs.is_valid().to_numpy(zero_copy_only=False)
            for i in range(len(batch)):
                text = memoryview(data[offsets[i]:offsets[i + 1]])
                spans = []
                if held[i]:
                    spans = spans_of(*(runs[i].values.field(k).to_numpy() for k in (0, 1)), window)
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, [{"start": a, "stop": b} for a, b in spans]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            if with_text:
                kept = pa.array([r[0].decode("utf-8", "ignore") for r in rows], pa.string())
            else:
                kept = pa.array([r[0] for r in rows], pa.binary())
            yield pa.record_batch({**{field.name: batch[field.name] for field in others}, left.name: kept,
                                   "removed": pa.array([r[1] for r in rows], kind)})

    return texts.join(repeated_runs(texts, window), "row_id", "left").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars``, if there, brought up to date.

    A character goes if any of its bytes does. Documents stay, if need be with an empty text.
    """
    found = remove_repeats(docs, window, with_text=True)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
