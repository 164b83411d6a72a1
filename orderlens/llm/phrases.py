"""Collocations: phrases whose words stand together more often than apart.

Every position of a text begins a suffix, of which only the first three words matter. The
suffixes of a corpus form a tree whose nodes are phrases. It is partitioned vertically: words
are counted first, and a prefix with too many suffixes for a group is extended by its next
word. The prefixes are dealt to groups that fit in memory. Each group builds its subtrees on
its own and reads a phrase's count from the totals of the leaves below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Suffixes that a group holds, and the most groups. A corpus with more gets larger groups, as
#: all tasks are sent the prefixes that had to be extended, a few for each group.
GROUP_SUFFIXES, MOST_GROUPS = 1 << 20, 1 << 20
#: A prefix with more suffixes than this share of a group is extended.
PREFIX_SHARE = 1 / 4
#: Bytes of text whose words are counted at a time.
SPAN_BYTES = 4 << 20
UNKNOWN = "und"
#: Marks that end a piece become line feeds, tabs blanks.
_MARKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
_END = b"\n"
#: A span's counts travel as little-endian 32-bit integers.
COUNT_TYPE = np.dtype("<i4")

Span = tuple[str, list[bytes], np.ndarray]


def word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Span]:
    """Texts of one language in spans: the language, the distinct words, and each word's number among them.

    Number 0 is the end of a piece. A span's last two words come again as the first of the
    next, so every word but those is followed by two others.
    """
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            texts[lang].append(text)
        for lang, whole in texts.items():
            marked = b"\n".join(whole).lower().translate(_MARKS).replace(_END, b" \n ")
            start, words = 0, []
            while start < len(marked):
                stop = marked.find(b" ", start + SPAN_BYTES)
                stop = len(marked) if stop < 0 else stop
                words = words[-2:] + list(filter(None, marked[start:stop].split(b" ")))
                start = stop
                if start == len(marked):
                    words += [_END, _END]
                number = {word: i for i, word in enumerate(dict.fromkeys([_END, *words]))}
                yield lang, list(number), np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in word_spans(batches):
            found = np.bincount(codes[:-2], minlength=len(words))
            found[0] = 0
            some = np.flatnonzero(found)
            yield pa.record_batch({"lang": pa.repeat(lang, len(some)), "phrase": _strings(words).take(pa.array(some)),
                                   "n": found[some]})

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())


def _suffixes(codes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The distinct suffixes of two or three words as their words' numbers, and how often each occurs."""
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    inside = (first > 0) & (second > 0)
    keys, counts = np.unique(((first * size + second) * size + third)[inside], return_counts=True)
    pairs, third = np.divmod(keys, size)
    return *np.divmod(pairs, size), third, counts


def long_pairs(texts: DataFrame, long_words: dict[str, list[bytes]]) -> DataFrame:
    """How often each pair of words that begins with one of ``long_words`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in word_spans(batches):
            first, second, _, counts = _suffixes(codes, len(words))
            some = _numbers(words, long_words.get(lang, []))[first]
            text = _strings(words)
            pairs = pc.binary_join_element_wise(text.take(pa.array(first[some])), text.take(pa.array(second[some])), " ")
            yield pa.record_batch({"lang": pa.repeat(lang, len(pairs)), "phrase": pairs, "n": counts[some]})

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _numbers(words: list[bytes], listed: list[bytes]) -> np.ndarray:
    """Which of ``words`` are ``listed``."""
    listed = set(listed)
    return np.fromiter((word in listed for word in words), bool, len(words))


def grouped_suffixes(texts: DataFrame, extended: dict[str, list[bytes]], groups: int) -> DataFrame:
    """The distinct suffixes of each span, with the group of their prefix.

    ``extended`` lists prefixes of one or two words that are too long for a group. Their
    suffixes are dealt by the next word too. Suffixes with the same ``first`` word and group share
    a row: ``rest`` has a line with the other two words of each, ``counts`` how often each occurs.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in word_spans(batches):
            size = len(words)
            first, second, third, counts = _suffixes(codes, size)
            listed = extended.get(lang, [])
            number = {word: i for i, word in enumerate(words)}
            pairs = [[number.get(word, -1) for word in pair.split(b" ")] for pair in listed if b" " in pair]
            by_pair = _numbers(words, listed)[first]
            by_all = np.isin(first * size + second, [a * size + b for a, b in pairs if min(a, b) > 0])
            seed, step = crc32(lang.encode()), np.uint64(0x9E3779B97F4A7C15)
            mixed = np.fromiter((crc32(word, seed) for word in words), np.uint64, size)
            group = mixed[first] * step
            group = np.where(by_pair, (group ^ mixed[second]) * step, group)
            group = np.where(by_all, (group ^ mixed[third]) * step, group)
            group = ((group >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)

            together = first * groups + group
            order = np.argsort(together, kind="stable")
            starts = np.flatnonzero(np.diff(together[order], prepend=-1))
            ends = np.append(starts, len(order)).astype(np.int32)
            text = _strings(words)
            rest = pc.binary_join_element_wise(*[text.take(pa.array(c[order])) for c in (second, third)], " ")
            bytes_of_counts = pa.py_buffer(counts[order].astype(COUNT_TYPE))
            yield pa.record_batch({
                "group": group[order][starts].astype(np.int32), "lang": pa.repeat(lang, len(starts)),
                "first": text.take(pa.array(first[order][starts])),
                "rest": pc.binary_join(pa.ListArray.from_arrays(ends, rest), "\n"),
                "counts": pa.Array.from_buffers(pa.binary(), len(starts), [
                    None, pa.py_buffer(ends * COUNT_TYPE.itemsize), bytes_of_counts])})

    return texts.mapInArrow(deal, "group int, lang string, first string, rest string, counts binary")


def subtree_phrases(group: pa.Table, least: int) -> pa.Table:
    """Phrases of two and three words that occur at least ``least`` times among a group's suffixes."""
    rests = pc.split_pattern(group["rest"].combine_chunks(), "\n")
    row = pc.list_parent_indices(rests)
    words = pc.split_pattern(rests.flatten(), " ").flatten()
    suffixes = {"lang": group["lang"].combine_chunks().take(row), "first": group["first"].combine_chunks().take(row),
                "second": words[::2], "third": words[1::2]}
    weights = np.frombuffer(b"".join(group["counts"].to_pylist()), COUNT_TYPE)
    numbers = {name: column.dictionary_encode() for name, column in suffixes.items()}
    pair = leaf = np.zeros(len(weights), np.int64)
    for name in ("lang", "first", "second"):
        pair = pair * len(numbers[name].dictionary) + numbers[name].indices.to_numpy()
    _, at_pair, pair = np.unique(pair, return_index=True, return_inverse=True)
    leaf = pair * len(numbers["third"].dictionary) + numbers["third"].indices.to_numpy()
    _, at_leaf, leaf = np.unique(leaf, return_index=True, return_inverse=True)
    leaf_totals = np.bincount(leaf, weights, len(at_leaf)).astype(np.int64)
    pair_totals = np.bincount(pair[at_leaf], leaf_totals, len(at_pair)).astype(np.int64)
    # A leaf without a third word is the end of a piece.
    complete = pc.not_equal(suffixes["third"], "").to_numpy(zero_copy_only=False)[at_leaf]
    found = []
    for names, at, totals in ((("first", "second"), at_pair, pair_totals),
                              (("first", "second", "third"), at_leaf[complete], leaf_totals[complete])):
        some = pa.array(at[totals >= least])
        phrases = pc.binary_join_element_wise(*[suffixes[name].take(some) for name in names], " ")
        found.append(pa.table({"lang": suffixes["lang"].take(some), "phrase": phrases, "n": totals[totals >= least]}))
    return pa.concat_tables(found)


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, group_suffixes: int) -> DataFrame:
    """Phrases of two and three words that occur at least ``least`` times, and how often."""
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parallel = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = min(max(parallel, total // group_suffixes), MOST_GROUPS)
    limit = max(least, int(PREFIX_SHARE * total / groups))

    def too_long(counts: DataFrame) -> dict[str, list[bytes]]:
        found = defaultdict(list)
        for row in counts.where(F.col("n") > limit).collect():
            found[row.lang].append(row.phrase.encode())
        return found

    extended = too_long(words)
    pairs = stored(long_pairs(texts, extended).where(F.col("n") > limit))
    for lang, found in too_long(pairs).items():
        extended[lang] += found
    subtrees = grouped_suffixes(texts, extended, groups).groupBy("group").applyInArrow(
        lambda group: subtree_phrases(group, least), "lang string, phrase string, n long")
    # The suffixes of an extended pair lie in several groups. Its whole count is the largest.
    return subtrees.unionByName(pairs).groupBy("lang", "phrase").agg(F.max("n").alias("n"))


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10^14."""
    a, left, right = (x.cast("decimal(14,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, per_language: int, least: int = 10, covered_percent: int = 50,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's first ``per_language`` phrases of two and three words by association.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line ends, pieces into
    words at blanks and tabs. ``n`` counts the language's words, ``a`` the phrase, which occurs at
    least ``least`` times, ``l`` and ``r`` the parts of its weakest cut. A pair is left out if at
    least ``covered_percent`` of its occurrences may lie in one longer phrase. Null languages count
    as ``und``; null texts hold no words; repeated documents count each.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(texts))
    phrases = stored(phrase_counts(texts, words, least, group_suffixes))
    counts = words.where(F.col("n") >= least).unionByName(phrases)

    parts = F.split("phrase", " ")
    size = F.size(parts)
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), parts.alias("parts"), cut)
    for side, start, length in (("l", F.lit(1), F.col("k")), ("r", F.col("k") + 1, F.size("parts") - F.col("k"))):
        part = counts.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side))
        cuts = cuts.withColumn(f"{side}_part", F.array_join(F.slice("parts", start, length), " "))
        cuts = cuts.join(part, ["lang", f"{side}_part"])
    score = association(F.col("a"), F.col("l"), F.col("r")).alias("score")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.explode(F.array(F.array_join(F.slice(parts, 1, 2), " "), F.array_join(F.slice(parts, 2, 2), " ")))
    longer = (phrases.where(size == 3).select("lang", inner.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    left = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.isnull("longer") | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
