"""Relational building blocks the analyses share."""

from orderlens.operators.dedupe import current_orders, distinct_lines, distinct_rows, latest_per_key
from orderlens.operators.ranking import (
    SortKey,
    bucket_of_rank,
    exact_median,
    global_rank,
    truncate_to_cents,
)
from orderlens.operators.scalars import with_row

__all__ = [
    "SortKey",
    "bucket_of_rank",
    "current_orders",
    "distinct_lines",
    "distinct_rows",
    "exact_median",
    "global_rank",
    "latest_per_key",
    "truncate_to_cents",
    "with_row",
]
