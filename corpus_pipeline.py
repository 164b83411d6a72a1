"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. Between stages the documents are
written to the folder all executors share, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language, packing, repeats, simhash, toxicity
from orderlens.llm.common import numbered, send_few_texts, stored, table
from orderlens.llm.queries import tokenizer_file


def _kept(docs: DataFrame, judge, keep: str) -> DataFrame:
    """The rows of ``docs`` that fulfil ``keep`` once ``judge`` has added its columns to their texts."""
    send_few_texts(docs.sparkSession)
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return judge(whole).where(keep).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    chain = toxicity.train(docs, table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return _kept(docs, lambda texts: toxicity.classify(texts, chain), "not toxic")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letter go."""
    model = language.train(docs)
    return _kept(docs, lambda texts: language.identify(texts, model), f"lang_pred != '{language.UNKNOWN}'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the first of those with the smallest id.

    A null id counts as the largest.
    """
    send_few_texts(spark)
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat earlier ones."""
    send_few_texts(spark)
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and their places in sequences."""
    send_few_texts(spark)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        return packing.pack_documents(docs, text.read(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
