"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bounded_sample

NGRAMS = (1, 2, 3)
HASH_BITS = 16
#: Largest number of labelled documents the counts are learnt from.
TRAINING_DOCUMENTS = 20_000
SMOOTHING = 0.5
UNKNOWN = "und"
#: Texts are hashed in spans of this many characters, to bound memory.
SPAN = 1 << 20

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def plain_form(text: str) -> str:
    """The text in lower case, the same for all Unicode normal forms of it."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).lower())


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's n-grams in plain form; anything but letters reads as a blank."""
    is_letter = letters()
    text = f" {plain_form(text)} "
    for start in range(1, len(text) - 1, SPAN):
        stop = min(start + SPAN, len(text) - 1)
        # One more character on either side completes the n-grams around the span's own ones.
        points = np.frombuffer(text[start - 1:stop + 1].encode("utf-32-le", "replace"), np.uint32)
        known = is_letter[points]
        points = np.where(known, points, 32).astype(np.uint32)
        for size in NGRAMS:
            first, count = 1 - size // 2, stop - start
            hashed = np.full(count, size, np.uint32)
            for i in range(first, first + size):
                hashed = (hashed ^ points[i:i + count]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            yield (hashed * np.uint32(0x85EBCA6B) >> np.uint32(32 - HASH_BITS))[known[1:-1]]


@dataclass
class LanguageModel:
    """Log-probabilities by hash bucket and language, and the languages' log priors."""

    languages: list[str]
    log_probability: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior; ``und`` and 0 without a letter."""
        total, seen = self.prior.copy(), False
        for buckets in ngram_buckets(text or ""):
            seen = seen or len(buckets) > 0
            found = np.bincount(buckets, minlength=0)
            some = np.flatnonzero(found)
            total += found[some] @ self.log_probability[some]
        if not seen or not self.languages:
            return UNKNOWN, 0.0
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of at most ``most`` documents.

    What reaches the driver is one count per language and hash bucket.
    """
    labelled = docs.where("lang is not null and text is not null")
    chosen = bounded_sample(labelled.select("doc_id"), "doc_id", most).distinct()
    labelled = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                total = np.zeros(1 << HASH_BITS, np.int64)
                for text in texts:
                    for buckets in ngram_buckets(text):
                        total += np.bincount(buckets, minlength=len(total))
                some = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": some, "n": total[some], "docs": 0})
                yield pd.DataFrame({"lang": [lang], "bucket": [0], "n": [0], "docs": [len(texts)]})

    counts = (labelled.mapInPandas(count, "lang string, bucket long, n long, docs long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .toPandas())
    languages = sorted(counts.lang.unique())
    column = counts.lang.map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=int)
    found = np.full((1 << HASH_BITS, len(languages)), SMOOTHING)
    np.add.at(found, (counts.bucket.to_numpy(dtype=int), column), counts.n.to_numpy(dtype=float))
    share = np.bincount(column, counts.docs.to_numpy(dtype=float), len(languages))
    return LanguageModel(languages, np.log(found / found.sum(axis=0)),
                         np.log(share / max(share.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    Null texts and texts without a letter get ``und`` and 0. Everything but ``text``
    passes through unread; columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in text]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict("text")).select(*kept, "_found.*")
