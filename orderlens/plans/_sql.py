"""Pieces shared by the reference SQL texts (DuckDB dialect) the tests compare with."""

from __future__ import annotations

CURRENT_ORDERS_CTE = """WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)"""


def pct_sql(part: str, whole: str, scale: int = 1) -> str:
    """SQL for 100 * part / whole rounded half away from zero to 2 places, as DOUBLE.

    Integer arithmetic on ``value * scale`` (scale 100 for cents) keeps ties exact.
    NULL when whole is 0 or NULL.
    """
    a = f"(({part}) * {scale})::HUGEINT"
    b = f"(({whole}) * {scale})::HUGEINT"
    return (f"(CASE WHEN ({whole}) IS NULL OR ({whole}) = 0 OR ({part}) IS NULL THEN NULL ELSE "
            f"sign({a}) * sign({b}) * ((abs({a}) * 20000 + abs({b})) // (2 * abs({b})))::DOUBLE / 100 END)")
