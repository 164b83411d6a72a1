"""Hand-worked results of the journey analyses and the CSV import; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlens.operators.ranking import group_medians
from orderlens.plans import funnel, retention, revenue, segments
from orderlens.plans.delivery import delivery_reports
from orderlens.plans.journeys import experiment_order_readout
from orderlens.sources.csv_import import import_csv_tables, store_csv_tables, stored_table
from orderlens.sources.schemas import CUSTOMERS, EXPERIMENT_ASSIGNMENTS, RAW_TABLES, SHOP_ORDERS
from orderlens.sources.tables import MissingInputError, read_table

START = dt.datetime(2023, 1, 1)


def _orders(spark, purchases):
    rows = [(f"o{i}", customer, "created", at, None, None, None, START, START) for i, (customer, at) in
            enumerate(purchases)]
    return spark.createDataFrame(rows, SHOP_ORDERS)


def test_experiment_readout_by_hand(spark):
    people = [("e", f"c{i}", "control", START) for i in range(4)] + [("e", f"v{i}", "new", START) for i in range(4)]
    odd = [("e", "both", "control", START), ("e", "both", "new", START), ("e", "v0", None, START), ("f", "x", "new", START)]
    month = dt.timedelta(days=30)
    orders = _orders(spark, [("c0", START), ("v0", START), ("v1", START + month - dt.timedelta(microseconds=1)),
                             ("v2", START + month), ("v3", START - month), ("v1", START), (None, START), ("both", START)])
    got = {(r.experiment_id, r.variant): r for r in experiment_order_readout(
        spark.createDataFrame(people + odd, EXPERIMENT_ASSIGNMENTS), orders).collect()}
    assert set(got) == {("e", "control"), ("e", "new"), ("f", "new")}
    assert got["e", "control"][2:] == (4, 1, 25.0, None, None)
    assert got["f", "new"][2:] == (1, 0, 0.0, None, None)
    new = got["e", "new"]
    assert new[2:5] == (4, 2, 50.0)
    # Pooled share 3/8: 0.25 / sqrt(15/64 * 1/2).
    assert new.z == pytest.approx(0.7302967, abs=1e-6)
    assert new.p_value == pytest.approx(0.4652088, abs=1e-6)


def test_group_medians(spark):
    values = {"odd": [5, 1, 1, 9, 30], "even": [1, 2, 40, 41], "one": [7], "same": [3] * 6, "apart": [0, 1000], None: [4, 8]}
    rows = [(group, value) for group, some in values.items() for value in some] + [("none", None)]
    got = dict(group_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v", 10).collect())
    assert got == {"odd": 5.0, "even": 21.0, "one": 7.0, "same": 3.0, "apart": 500.0, None: 6.0}


def _write_delivery(folder: str, **contents: str) -> None:
    for name, schema in RAW_TABLES.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(contents.get(name, ",".join(schema.names) + "\n"))


def test_csv_values_survive_and_misfits_are_set_aside(spark, scratch):
    _write_delivery(scratch, payments=(
        "payment_value,extra,order_id,payment_sequential,payment_type,payment_installments\n"
        '0.1,x," 01 ""a"", \né",1,"",2\n'
        "12.345678901234567,x,b,2,,\n"
        "ten,x,c,1,voucher,1\n"))
    facts = {(r.table_name, r.column_name): tuple(r[2:]) for r in
             import_csv_tables(spark, scratch, f"{scratch}/out").collect()}
    assert facts["payments", "payment_type"] == (2, 1, 1)
    assert facts["customers", "customer_id"] == (0, 0, 0)
    assert len(facts) == sum(len(schema) for schema in RAW_TABLES.values())
    rows = {tuple(r) for r in stored_table(spark, f"{scratch}/out", "payments").collect()}
    assert rows == {(' 01 "a", \né', 1, "", 2, 0.1), ("b", 2, None, None, 12.345678901234567)}
    rejected = stored_table(spark, f"{scratch}/out", "payments", "quarantine").collect()
    assert len(rejected) == 1 and '"ten"' in rejected[0].rejected_row


def test_csv_files_keep_their_own_column_order(spark, scratch):
    _write_delivery(scratch)
    os.rename(f"{scratch}/customers.csv", f"{scratch}/first")
    os.mkdir(f"{scratch}/customers.csv")
    names = CUSTOMERS.names
    for file, columns in (("1.csv", names), ("2.csv", names[::-1]), ("3.csv", ["extra", *names])):
        with open(f"{scratch}/customers.csv/{file}", "w", encoding="utf-8") as text:
            text.write(",".join(columns) + "\n" + ",".join(f"{c} {file}" for c in columns) + "\n")
    store_csv_tables(spark, scratch, f"{scratch}/out", ["customers"])
    rows = read_table(spark, f"{scratch}/out", "customers").collect()
    assert sorted(map(tuple, rows)) == [tuple(f"{c} {file}" for c in names) for file in ("1.csv", "2.csv", "3.csv")]


def test_csv_import_names_what_is_missing(spark, scratch):
    _write_delivery(scratch, products="product_id\np\n")
    with pytest.raises(MissingInputError, match="products.*product_category_name"):
        import_csv_tables(spark, scratch, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


@pytest.mark.parametrize("orders", ["", (
    "o1,ann,created,2023-01-05 10:00:00,2023-01-05 11:00:00\n"
    "o1,bob,delivered,2023-02-05 10:00:00,2023-01-09 11:00:00\n"
    "o1,bob,delivered,2023-02-05 10:00:00,2023-01-09 11:00:00\n"
    "o2,bob,delivered,2023-03-01 00:00:00,2023-03-01 00:00:00\n"
    "o3,,delivered,2023-03-01 00:00:00,2023-03-01 00:00:00\n"
    "o4,,created,,2023-03-01 00:00:00\n"
    "o5,cy,,,2023-03-01 00:00:00\n"
    ",dee,delivered,2023-03-01 00:00:00,2023-03-01 00:00:00\n")])
def test_delivery_reports_agree_and_share_the_current_orders(spark, scratch, orders):
    header = "order_id,customer_id,order_status,order_purchase_timestamp,ingested_at"
    others = [name for name in SHOP_ORDERS.names if name not in header]
    _write_delivery(
        scratch, shop_orders=",".join([header, *others]) + "\n" + orders.replace("\n", "," * len(others) + "\n"),
        payments="order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                 + ("o1,1,voucher,1,5.5\no1,2,voucher,1,\no3,1,voucher,1,2\no5,1,voucher,1,\no9,1,voucher,1,7\n" if orders else ""))
    as_of = dt.date(2023, 4, 1)
    found = delivery_reports(spark, scratch, f"{scratch}/out", as_of)
    feed, payments, customers = (read_table(spark, f"{scratch}/out", name) for name in ("shop_orders", "payments", "customers"))
    expected = [("funnel_summary", r.stage, None, r.customers, None) for r in funnel.funnel_summary(customers, feed).collect()]
    expected += [("retention_cohort_counts", r.cohort_month and str(r.cohort_month), r.month_number, r.active_customers, None)
                 for r in retention.retention_cohort_counts(feed).collect()]
    expected += [("revenue_quintiles", str(r.revenue_quintile), None, r.customers, r.total_revenue)
                 for r in revenue.revenue_quintiles(revenue.customer_revenue(feed, payments)).collect()]
    expected += [("action_segment_counts", r.action_segment, None, r["count"], None) for r in segments.action_segment_counts(
        segments.customer_segments(feed, payments, as_of)).collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert not [file for file in found.inputFiles() if "shop_orders" in file]  # read once, before the reports
