"""Languages of web pages, and n-grams of long texts."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import language, queries
from orderlens.llm.page_language import page_languages


def counts(text):
    return Counter(np.concatenate([np.zeros(0, int), *language.ngram_buckets(text)]).tolist())


@pytest.mark.parametrize("span", [1, 2, 7])
def test_long_texts_have_the_same_ngrams_as_short_ones(monkeypatch, span):
    texts = ["", "é", "Où est-ce que l'İstanbul ΟΔΟΣ?", "a b  cd"]
    whole = [counts(text) for text in texts]
    monkeypatch.setattr(language, "SPAN", span)
    assert [counts(text) for text in texts] == whole


def test_only_the_main_text_decides(spark):
    # Invented sentences of two made-up languages.
    one, two = "Thé önk wolar dü minta. ", "Ras kelo vip zuno exa. "
    docs = spark.createDataFrame([(i, text * 5, lang) for i, (text, lang) in enumerate([(one, "aa"), (two, "bb")] * 10)]
                                 + [(90, None, "aa"), (91, one, None)], "doc_id long, text string, lang string")
    around = "<html lang='bb'><title>{0}</title><nav>{0}</nav><article><h1>{1}</h1></article><footer>{0}</footer>"
    pages = [around.format(two * 20, text) for text in (
        one, one.upper(), unicodedata.normalize("NFD", one), one.replace(" ", " \n\t "))]
    pages += [around.format(one * 20, two), f"<p>{two}", around.format(one, "1 + 1"), "", None]
    rows = page_languages(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), docs).collect()
    assert [r.language for r in sorted(rows)] == ["aa"] * 4 + ["bb"] * 2 + [None] * 3


def test_declared_languages_of_the_tables(spark, sf001):
    declared = spark.read.parquet(f"{sf001}/pages.parquet").selectExpr(
        "page_id", "regexp_extract(html, '<html lang=\"([a-z]+)\"', 1) AS declared")
    found = queries.page_languages(spark, sf001).join(declared, "page_id").where("declared != ''")
    assert found.where("language = declared").count() >= 0.95 * found.count() > 0
