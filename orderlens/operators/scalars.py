"""Attaching a one-row aggregate to every row without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row frame ``row`` added to each row.

    ``row`` is a global aggregate (no grouping). It becomes one scalar
    subquery: Spark computes it once and inlines the value as a constant, so
    ``df`` is neither joined nor shuffled. A ``row`` with no rows gives NULLs;
    more than one row fails the query at run time.
    """
    packed = row.select(F.struct(*row.columns).alias("_row")).scalar()
    # Referenced once, so the subquery stays one expression instead of a copy per field.
    return df.select("*", packed.alias("_row")).select(*[F.col(f"`{c}`") for c in df.columns], "_row.*")
