"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import phrases


def brute_phrases(docs, least, most):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of every piece."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang, words] = score, a, left, right
    covered = {(lang, words[i:i + 2]) for (lang, words), (_, n, _, _) in found.items() if len(words) == 3
               for i in (0, 1) if 100 * n >= 50 * found[lang, words[i:i + 2]][1]}
    rows = []
    for lang in totals:
        ranked = sorted((-score, -a, " ".join(words).encode(), left, right)
                        for (own, words), (score, a, left, right) in found.items()
                        if own == lang and (own, words) not in covered)
        rows += [(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
                 for i, (score, a, phrase, left, right) in enumerate(ranked[:most])]
    return rows


@pytest.mark.parametrize(("span_bytes", "group_suffixes"), [(4 << 20, 1 << 20), (40, 50)])
def test_phrases_are_those_of_plain_counting(spark, monkeypatch, span_bytes, group_suffixes):
    # Invented texts; small spans and groups make words cross spans and prefixes grow.
    monkeypatch.setattr(phrases, "SPAN_BYTES", span_bytes)
    draw = random.Random(5)
    vocabulary = ["the", "The", "cat", "sat", "öl", "ÖL", "x\x1cy", "on", "the", "the", "a", "mat."]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", "\n", "; ", "!", " \x0b "]
    docs = [(draw.choice(["en", "en", "de", None]), "".join(
        draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.randint(0, 120)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", " , "), ("en", "the cat sat " * 300), ("en", "the the the the")]
    given = spark.createDataFrame([(*d, "mine") for d in docs], "lang string, text string, phrase string")
    found = phrases.collocations(given.repartition(5), 30, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, found)) == sorted(brute_phrases(docs, 10, 30))


def test_no_documents_give_no_phrases(spark):
    given = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(given, 10).count() == 0


def test_association_is_exact_for_large_counts(spark):
    rows = [(3, 3, 3), (9_999_999_999_999, 9_999_999_999_999, 10_000_000_000_001), (99_999_999, 10**13, 10**12 + 7)]
    given = spark.createDataFrame(rows, "a long, l long, r long")
    found = given.select("a", "l", "r", phrases.association(*map(F.col, "alr"))).collect()
    assert all(score == 1_000_000 * a * a // (left * right) for a, left, right, score in found)
