"""The language of web pages, judged by their main text alone."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import language
from orderlens.llm.html_text import page_blocks


def main_text(page: str | None) -> str:
    """The text of the page's article or main element; without one, all text outside site furniture."""
    blocks = page_blocks(page)
    return "\n\n".join([text for text, in_main in blocks if in_main] or [text for text, _ in blocks])


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id`` and ``language`` for every row of ``pages``.

    The languages are the ``lang`` values of ``docs``. A page without html, or without a letter in its main
    text, has none. The declared language, the URL and everything around the main text play no part.
    """
    @F.pandas_udf("string")
    def read(page: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in page], dtype=object)

    found = language.identify(pages.select("page_id", read("html").alias("text")), language.train(docs))
    return found.select("page_id", F.nullif("lang_pred", F.lit(language.UNKNOWN)).alias("language"))
