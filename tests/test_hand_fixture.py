"""A small hand-built shop that reaches every segment label and both date cutoffs.

All rows are made up for the test. as_of is 2020-05-31, so the 3- and 6-month
cutoffs clamp to 2020-02-29 and 2019-11-30.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import funnel, retention, revenue, segments
from orderlens.sources.schemas import CUSTOMERS, PAYMENTS, SHOP_ORDERS

AS_OF = dt.date(2020, 5, 31)

ORDERS = [  # order, customer, status, purchase time, payments
    ("o1", "c1", "delivered", "2019-11-15 10:00:00", [100.25, 49.75]),
    ("o2", "c1", "delivered", "2020-01-31 23:59:59", [200.00]),
    ("o3", "c1", "delivered", "2020-02-29 00:00:00", [250.40]),
    ("o4", "c2", "delivered", "2019-11-01 00:00:00", [70.00]),
    ("o5", "c2", "shipped", "2019-11-30 23:59:59", [80.20]),
    ("o6", "c3", "delivered", "2020-05-10 12:00:00", [20.00, 20.00]),
    ("o7", "c4", "canceled", "2019-11-29 23:59:59", [500.00]),
    ("o8", "c5", "delivered", "2020-02-28 23:59:59", [20.00]),
    ("o9", "c6", "delivered", "2019-06-01 08:00:00", [40.00]),
    ("o10", "c6", "delivered", "2020-05-01 08:00:00", []),
    ("o11", "c7", "processing", "2020-01-05 09:00:00", []),
    ("o12", "c9", None, "2020-04-01 09:00:00", [None]),
]


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(c, f"u{c}", "01234", "city", "SP") for c in ["c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9", "c1"]]
        + [(None, "unull", None, None, None)], CUSTOMERS)
    ts = dt.datetime.fromisoformat
    orders = spark.createDataFrame(
        [(o, c, s, ts(t), None, None, None, ts(t), ts(t)) for o, c, s, t, _ in ORDERS], SHOP_ORDERS)
    pays = [(o, i + 1, "credit_card", 1, v) for o, _, _, _, vs in ORDERS for i, v in enumerate(vs)]
    payments = spark.createDataFrame(pays + [("o99", 1, "voucher", 1, 999.0)], PAYMENTS)
    return customers, orders, payments


def test_funnel(shop):
    customers, orders, _ = shop
    rows = [tuple(r) for r in funnel.funnel_summary(customers, orders).collect()]
    assert rows == [("Delivered order", 5, 55.56), ("Placed any order", 8, 88.89),
                    ("Registered customers", 9, 100.0), ("Repeat purchasers (>1 order)", 3, 33.33)]


def test_pivot_keeps_sparse_offsets(shop):
    _, orders, _ = shop
    counts = retention.retention_cohort_counts(orders)
    rows = retention.retention_cohort_pivot(counts, offsets=[0, 2, 3, 11]).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2019, 6, 1), 1, 0, 0, 1), (dt.date(2019, 11, 1), 3, 1, 1, 0), (dt.date(2020, 1, 1), 1, 0, 0, 0),
        (dt.date(2020, 2, 1), 1, 0, 0, 0), (dt.date(2020, 4, 1), 1, 0, 0, 0), (dt.date(2020, 5, 1), 1, 0, 0, 0)]
    heat = retention.retention_heatmap_table(counts).collect()
    assert sorted({r["month_number"] for r in heat}) == [0, 2, 3, 11]


def test_concentration(shop):
    _, orders, payments = shop
    rev = revenue.customer_revenue(orders, payments)
    rows = [tuple(r) for r in revenue.revenue_concentration(rev).collect()]
    assert rows == [(1, 2, Decimal("1100.40"), 81.47), (2, 2, Decimal("190.20"), 14.08),
                    (3, 1, Decimal("40.00"), 2.96), (4, 1, Decimal("20.00"), 1.48), (5, 1, None, None)]


def test_benchmarks(shop):
    _, orders, payments = shop
    row = segments.revenue_benchmarks(segments.customer_metrics(orders, payments), AS_OF).first()
    assert row["median_revenue"] == Decimal("95.10")
    assert abs(row["avg_revenue"] - 225.10) < 1e-9
    assert row["active_threshold"] == dt.date(2020, 2, 29)


def test_segments_and_counts(shop):
    _, orders, payments = shop
    table = segments.customer_segments(orders, payments, AS_OF)
    rows = [tuple(r) for r in table.collect()]
    d = dt.date
    assert rows == [
        ("c1", 3, Decimal("600.40"), d(2020, 2, 29), "Loyal Repeat", "High Value", "Active", "VIP - Retain & Grow"),
        ("c4", 1, Decimal("500.00"), d(2019, 11, 29), "New Customer", "High Value", "Inactive",
         "Churned VIP - Win Back"),
        ("c2", 2, Decimal("150.20"), d(2019, 11, 30), "Occasional Repeat", "Medium Value", "At Risk",
         "Core - Nurture"),
        ("c3", 1, Decimal("40.00"), d(2020, 5, 10), "New Customer", "Low Value", "Active", "New - Convert to Repeat"),
        ("c6", 1, Decimal("40.00"), d(2019, 6, 1), "New Customer", "Low Value", "Inactive", "Standard - Engage"),
        ("c5", 1, Decimal("20.00"), d(2020, 2, 28), "New Customer", "Low Value", "At Risk", "Standard - Engage"),
        ("c9", 1, None, d(2020, 4, 1), "New Customer", "Low Value", "Active", "New - Convert to Repeat"),
    ]
    counts = dict(tuple(r) for r in segments.action_segment_counts(table).collect())
    assert counts == {"New - Convert to Repeat": 2, "Standard - Engage": 2, "VIP - Retain & Grow": 1,
                      "Churned VIP - Win Back": 1, "Core - Nurture": 1}


def test_empty_tables_keep_four_funnel_rows(spark):
    customers = spark.createDataFrame([], CUSTOMERS)
    orders = spark.createDataFrame([], SHOP_ORDERS)
    rows = [tuple(r) for r in funnel.funnel_summary(customers, orders).collect()]
    assert rows == [("Delivered order", 0, None), ("Placed any order", 0, None),
                    ("Registered customers", 0, 100.0), ("Repeat purchasers (>1 order)", 0, None)]


def test_unregistered_buyers_push_share_over_100(spark):
    customers = spark.createDataFrame([("a", "ua", None, None, None)], CUSTOMERS)
    t = dt.datetime(2021, 1, 1)
    orders = spark.createDataFrame([("o1", "a", "delivered", t, None, None, None, t, t),
                                    ("o2", "b", "delivered", t, None, None, None, t, t)], SHOP_ORDERS)
    row = funnel.funnel_summary(customers, orders).where(F.col("stage") == "Placed any order").first()
    assert row["pct_of_total"] == 200.0
