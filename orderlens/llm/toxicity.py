"""Toxicity by a chain of classifiers.

Categories are predicted one after the other by logistic regressions over the
words of a text. Each model also sees the probabilities of the categories before it.
While training, those come from models that have not seen the row, as they will
be when the chain meets new text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bounded_sample

#: Largest number of labelled documents the chain is fitted on.
TRAINING_DOCUMENTS = 8_000
VOCABULARY = 300
#: A word must occur in this many labelled documents to enter the vocabulary.
LEAST_DOCUMENTS = 3
FOLDS = 5
RIDGE = 0.1
THRESHOLD = 0.5

#: English seed words that split documents labelled toxic into kinds.
SEEDS = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown", "fool", "dumb"),
    "contempt": ("trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "vermin"),
}
_WORD = re.compile(r"[^\W\d_]+")


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps; the last is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """Vocabulary, category names in chain order, and each category's weights."""

    words: dict[str, int]
    categories: list[str]
    weights: list[np.ndarray]

    def features(self, texts) -> np.ndarray:
        """Which words of the vocabulary each whole text holds."""
        found = np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            for word in self.words.keys() & set(_WORD.findall((text or "").lower())):
                found[row, self.words[word]] = 1
        return found

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One column of probabilities for each category."""
        for weights in self.weights:
            features = np.hstack([features, probability(features, weights)[:, None]])
        return features[:, len(self.words):]


def fit_chain(words: list[str], features: np.ndarray, targets: dict[str, np.ndarray]) -> ToxicityChain:
    """Fit the categories of ``targets`` in order, passing on out-of-fold probabilities."""
    fold, weights = np.arange(len(features)) % FOLDS, []
    for target in targets.values():
        unseen = np.zeros(len(features))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = probability(
                    features[fold == k], fit_logistic(features[fold != k], target[fold != k]))
        weights.append(fit_logistic(features, target))
        features = np.hstack([features, unseen[:, None]])
    return ToxicityChain({w: i for i, w in enumerate(words)}, list(targets), weights)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityChain:
    """Learn from the texts of at most ``most`` documents with a non-null ``toxic`` label.

    The vocabulary is the words that tell labelled documents apart best (chi-squared).
    Only it and one short word list per labelled document reach the driver.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = bounded_sample(labels, "doc_id", most)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", words.alias("words"))).cache()
    toxic, total = rows.agg(F.sum("toxic"), F.count("*")).first()
    toxic = toxic or 0
    # Documents with and without the word, toxic and not.
    a, b = F.sum("toxic"), F.count("*")
    strength = F.pow(a * F.lit(total) - b * F.lit(toxic), 2) / (b * (F.lit(total) - b) + 1.0)
    known = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(b.alias("n"), strength.alias("strength")).where(F.col("n") >= LEAST_DOCUMENTS)
             .orderBy(F.desc("strength"), "word").limit(VOCABULARY))
    vocabulary = sorted(row.word for row in known.collect())
    seeds = sorted({w for group in SEEDS.values() for w in group})
    wanted = F.array(*map(F.lit, sorted({*vocabulary, *seeds})))
    sample = (rows.select("doc_id", "toxic", F.array_intersect("words", wanted).alias("words"))
              .toPandas().sort_values("doc_id", ignore_index=True))
    rows.unpersist()
    index = {w: i for i, w in enumerate(vocabulary)}
    features, truth = np.zeros((len(sample), len(index))), sample.toxic.to_numpy(dtype=float)
    kinds = {name: np.zeros(len(sample)) for name in SEEDS}
    for row, held in enumerate(sample.words):
        features[row, [index[w] for w in held if w in index]] = 1
        for name, group in SEEDS.items():
            kinds[name][row] = truth[row] and any(w in group for w in held)
    return fit_chain(vocabulary, features, {**kinds, "toxic": truth})


def classify(docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``<category>_probability`` for each category and the verdict ``toxic``.

    Every whole text is read. A null or empty text holds no words and so gets the
    base rate. Columns of the same names are replaced; repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"{c}_probability" for c in chain.categories]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(shared.value.features(text)), columns=names)

    kept = [c for c in docs.columns if c not in (*names, "toxic")]
    return (docs.withColumn("_found", predict("text")).select(*kept, "_found.*")
            .withColumn("toxic", F.col(names[-1]) >= threshold))
