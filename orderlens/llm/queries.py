"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    exact_search,
    forest_search,
    html_text,
    language,
    packing,
    page_language,
    phrases,
    repeats,
    simhash,
    toxicity,
    url_filter,
    word_bpe,
)
from orderlens.llm.common import send_few_texts, table
from orderlens.llm.vectors import usable

#: Site rules of the URL filter.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
#: Phrases that are reported for each language.
PHRASES = 2000
#: One vector in this many is a query.
QUERY_EVERY, NEIGHBOURS = 20, 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities and the verdict for every document."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    chain = toxicity.train(docs, table(spark, folder, "labels", "doc_id", "toxic"))
    return toxicity.classify(docs, chain).drop("text")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    send_few_texts(spark)
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    decoded = bpe.encode_texts(table(spark, folder, "documents", "doc_id", "text"), ranks, with_decoded=True)
    listed = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def word_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document as lower-cased words, decode the ids, and return digests of both."""
    send_few_texts(spark)
    with open(tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as text:
        encoded = word_bpe.encode_texts(table(spark, folder, "documents", "doc_id", "text"), text.read(), spelled=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / word_bpe.ID_TYPE.itemsize).cast("long")
                          .alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each language that most belong together."""
    send_few_texts(spark)
    return phrases.collocations(table(spark, folder, "documents", "text", "lang"), PHRASES)


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    spans = F.col("removed")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return (repeats.remove_repeats(table(spark, folder, "documents", "doc_id", "text"))
            .select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                    F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.extract_text(table(spark, folder, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure predictions on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the model could have seen it."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~is_held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page's main text, learnt from all documents."""
    return page_language.page_languages(table(spark, folder, "pages", "page_id", "html"),
                                        table(spark, folder, "documents", "doc_id", "text", "lang"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(table(spark, folder, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as text:
        return packing.pack_documents(table(spark, folder, "documents", "doc_id", "text"), text.read())


def _queries(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_EVERY == 0)


def closest_quantized(spark: SparkSession, folder: str) -> DataFrame:
    """The exact best neighbours by integer inner product of the quantized vectors."""
    vectors = usable(table(spark, folder, "embeddings", "vec_id", "embedding")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = exact_search.nearest_by_product(vectors, _queries(vectors), NEIGHBOURS)
    return found.withColumn("score", F.col("score").cast("long"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    judged = url_filter.judge_urls(table(spark, folder, "pages", "page_id", "url"), URL_RULES, url_filter.train())
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_probability")


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate best neighbours by inner product, with exact scores."""
    vectors = usable(table(spark, folder, "embeddings", "vec_id", "embedding"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors = vectors.where(length > 0)
    return forest_search.nearest_approximately(vectors, _queries(vectors), NEIGHBOURS)
