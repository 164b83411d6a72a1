"""Normalising hand-typed values: order status and city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The order statuses the shop emits, in lower case.
KNOWN_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

# Payment types that count as a real payment.
KNOWN_PAYMENT_TYPES = ("credit_card", "bank_slip", "voucher", "debit_card")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c: Column | str) -> Column:
    """Status with surrounding blanks trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(F.trim(_col(c)))


def is_known_status(c: Column | str) -> Column:
    """True when the normalised status is one the shop emits; false for NULL."""
    return F.coalesce(normalize_status(c).isin(*KNOWN_STATUSES), F.lit(False))


def _strip_accents(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Unicode decomposition without combining marks ('São' -> 'Sao').

    Spark has no built-in Unicode normaliser, so this runs as an Arrow-batched
    pandas UDF; everything around it stays in the JVM.
    """
    return values.map(_strip_accents, na_action="ignore")


def normalize_city(c: Column | str) -> Column:
    """Trim, collapse inner white space, lower-case and drop accents."""
    squashed = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return strip_accents(squashed)
