"""Keeping the latest version of each key, and counting exact repeats once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows that tie on (key, version) must be copies of each other, so any one of
    them is kept. The filter on ``row_number() == 1`` lets Spark insert a partial
    per-partition group limit before the shuffle, so each map task ships at most
    one row per key. Columns the caller never reads are pruned below the window.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order`` (ascending, NULLs last).

    A deterministic choice among rows that share a key but differ elsewhere,
    so reruns and different partitionings keep the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1)
            .drop("_first_rank"))


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The current version of every order: per ``order_id`` the latest ``ingested_at``."""
    return latest_per_key(shop_orders, ["order_id"], "ingested_at")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()


# An order line is identified by its order and line number; rows equal in both are copies.
LINE_KEY = ("order_id", "order_item_id")


def distinct_lines(order_items: DataFrame, *columns: str, by_order: bool = False) -> DataFrame:
    """One row per order line, carrying only ``columns`` besides the line key.

    Rows equal in the line key are copies of each other, so keeping one per key
    gives the same lines as whole-row de-duplication, while the scan and the
    shuffle carry only the columns the caller uses. ``by_order`` hash-partitions
    the lines on ``order_id`` first: a caller that then groups by order reuses
    that one shuffle instead of shuffling again.
    """
    lines = order_items.select(*LINE_KEY, *columns)
    if by_order:
        lines = lines.repartition("order_id")
    return lines.dropDuplicates(list(LINE_KEY))
