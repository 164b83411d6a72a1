"""URL filtering by site rules and a classifier over host and path.

A rule allows or blocks a site with all its subdomains below a path. URLs without
a rule are judged by logistic regression over hashed character n-grams, trained on the
small labelled table in ``labelled_urls.csv``. Its hosts are invented.
"""

from __future__ import annotations

import csv
import zlib
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
NGRAMS = (3, 4, 5)
HASH_BITS = 14
RIDGE = 0.002
THRESHOLD = 0.5


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for a null or other text."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngram_buckets(host: str, path: str) -> np.ndarray:
    """Distinct hash buckets of the n-grams of each part, whose ends are marked."""
    found = {zlib.crc32(f"{kind}{part[i:i + n]}".encode("utf-8", "replace")) % (1 << HASH_BITS)
             for kind, part in (("h", f".{host}."), ("p", f"{path}/"))
             for n in NGRAMS for i in range(len(part) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


@dataclass
class UrlModel:
    weights: np.ndarray
    intercept: float

    def blocked(self, host: str, path: str) -> float:
        """Probability that a URL belongs to a site worth blocking."""
        buckets = ngram_buckets(host, path)
        score = self.intercept + self.weights[buckets].sum() / np.sqrt(max(len(buckets), 1))
        return float(1 / (1 + np.exp(-score)))


@lru_cache
def train(labelled: Path = LABELLED_URLS, rounds: int = 2000, pace: float = 1.0) -> UrlModel:
    """Fit by gradient descent on a CSV of ``host,path,blocked`` rows."""
    with open(labelled, newline="", encoding="utf-8") as lines:
        rows = list(csv.DictReader(lines))
    features = np.zeros((len(rows), 1 << HASH_BITS))
    for i, row in enumerate(rows):
        buckets = ngram_buckets(row["host"], row["path"])
        features[i, buckets] = 1 / np.sqrt(max(len(buckets), 1))
    features = features[:, used := np.flatnonzero(features.any(axis=0))]
    target = np.array([float(row["blocked"]) for row in rows])
    weights, intercept = np.zeros(len(used)), 0.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(features @ weights + intercept))) - target
        weights -= pace * (features.T @ error / len(rows) * 10 + RIDGE * weights)
        intercept -= pace * error.mean()
    full = np.zeros(1 << HASH_BITS)
    full[used] = weights
    return UrlModel(full, intercept)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``site/path``) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, below = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{below}")
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel,
               url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``rules`` maps ``site/path`` to ``allow`` or ``block``. Without a fitting rule ``rule``
    is null and the classifier decides; ``blocked_probability`` is its estimate for every
    row. A null URL has an empty host and path. Columns of these names are replaced.
    """
    @F.pandas_udf("double")
    def blocked(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([model.blocked(h, p) for h, p in zip(host, path, strict=True)], dtype=float)

    made = ("host", "path", "rule", "verdict", "blocked_probability")
    kept = [F.col(c) for c in pages.columns if c not in made]
    parts = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return (parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("blocked_probability", blocked("host", "path"))
            .withColumn("verdict", F.coalesce(
                verdict, F.when(F.col("blocked_probability") >= THRESHOLD, "block").otherwise("allow"))))
