"""Column-level functions: money, calendar and text normalisation."""

from orderlens.functions.dates import (
    as_date,
    day_offset,
    month_ends,
    month_offset,
    month_start,
    months_before,
    week_start,
)
from orderlens.functions.money import EXACT, MONEY, exact, exact_sum, money_sum, percent, to_cents
from orderlens.functions.text import (
    KNOWN_PAYMENT_TYPES,
    KNOWN_STATUSES,
    is_known_status,
    normalize_city,
    normalize_status,
)

__all__ = [
    "EXACT",
    "KNOWN_PAYMENT_TYPES",
    "KNOWN_STATUSES",
    "MONEY",
    "as_date",
    "day_offset",
    "exact",
    "exact_sum",
    "is_known_status",
    "money_sum",
    "month_ends",
    "month_offset",
    "month_start",
    "months_before",
    "normalize_city",
    "normalize_status",
    "percent",
    "to_cents",
    "week_start",
]
