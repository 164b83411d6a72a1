"""Exact money arithmetic and percentages.

Amounts arrive as doubles. Each value is cast to a wide decimal (the double's
shortest decimal form) before summing, so sums are exact and do not depend on
partitioning or the order in which partial sums meet. Rounding is half away
from zero, which is what Spark's ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-value exact form: 20 integer digits, 10 decimals.
EXACT = T.DecimalType(30, 10)
# Reported money: cents.
MONEY = T.DecimalType(28, 2)
# Integer-valued decimal used for exact ratios of counts or cents.
_WHOLE = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double amount as an exact decimal."""
    return _col(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of amounts; NULLs skipped, NULL when all are NULL."""
    return F.sum(exact(c))


def to_cents(c: Column | str, via_thousandths: bool = False) -> Column:
    """Round an exact amount to cents (half away from zero) as ``DECIMAL(28,2)``.

    ``via_thousandths`` rounds to three places first and then to two, the
    two-step rounding the revenue reports use (1.0046 becomes 1.005, then 1.01).
    """
    value = _col(c)
    if via_thousandths:
        value = F.round(value, 3)
    return F.round(value, 2).cast(MONEY)


def money_sum(c: Column | str, via_thousandths: bool = False) -> Column:
    """Aggregate: exact sum rounded to cents, NULL when every value is NULL."""
    return to_cents(exact_sum(c), via_thousandths)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to 2 places, half away from zero, as a double.

    Works on counts and on cents-valued decimals. The quotient is computed as a
    decimal with 18 fractional digits, far finer than any tie between two
    integer-valued operands, so the rounding is exact. NULL when ``whole`` is
    0 or NULL, or ``part`` is NULL.
    """
    scaled_part = (_col(part).cast(MONEY) * 10000).cast(_WHOLE)
    scaled_whole = (_col(whole).cast(MONEY) * 100).cast(_WHOLE)
    return F.round(F.try_divide(scaled_part, scaled_whole), 2).cast("double")
