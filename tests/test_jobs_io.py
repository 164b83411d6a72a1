"""Jobs that read and write tables: loading, reports, SQL runner, merges, history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import history, jobs, merge, reports
from orderlens.sources.tables import MissingInputError, load_raw_tables, read_csv, read_table
from tests.oracle import assert_same


def test_load_raw_tables_counts_rows(spark, sf001):
    got = {r["table_name"]: r["row_count"] for r in load_raw_tables(spark, sf001).collect()}
    assert got["shop_orders"] == spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")).count()
    assert set(got) == {"customers", "shop_orders", "payments", "order_items", "products", "category_translation"}
    assert spark.table("payments").count() == got["payments"]


def test_missing_table_and_column_are_named(spark, sf001, scratch):
    with pytest.raises(MissingInputError, match="payments"):
        read_table(spark, scratch, "payments")
    spark.read.parquet(os.path.join(sf001, "customers.parquet")).drop("customer_state") \
        .write.parquet(os.path.join(scratch, "customers.parquet"))
    with pytest.raises(MissingInputError, match="customer_state"):
        read_table(spark, scratch, "customers")


def test_csv_source_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w", encoding="utf-8") as handle:
        # Made-up registration rows; the header starts with a byte-order mark.
        handle.write("﻿customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        handle.write("01234,u1,01001,sao paulo,SP\n")
    row = read_table(spark, scratch, "customers", fmt="csv").first()
    assert row["customer_id"] == "01234" and row["customer_zip_code_prefix"] == "01001"


def test_csv_source_infers_types_only_when_asked(spark, scratch):
    path = os.path.join(scratch, "amounts.csv")
    with open(path, "w", encoding="utf-8") as handle:
        # Made-up payment-like rows with a quoted comma and an empty value.
        handle.write('order_id,n,amount,note\n"a1",3,10.5,"x, y"\n"a2",,2.25,\n')
    text = read_csv(spark, path, None)
    assert [f.dataType.simpleString() for f in text.schema.fields] == ["string"] * 4
    typed = read_csv(spark, path, None, infer=True)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "int", "double", "string"]
    rows = sorted(map(tuple, typed.collect()))
    assert rows == [("a1", 3, 10.5, "x, y"), ("a2", None, 2.25, None)]


def test_report_export_round_trip(spark, sf001, scratch):
    t = {n: read_table(spark, sf001, n) for n in ("customers", "shop_orders", "payments")}
    out = os.path.join(scratch, "reports")
    manifest = {r["report"]: r["row_count"] for r in
                reports.report_export(t["customers"], t["shop_orders"], t["payments"], out, jobs.DEFAULT_AS_OF)
                .collect()}
    assert manifest["funnel_summary"] == 4
    assert set(manifest) == set(reports.REPORTS)
    again = reports.report_export(t["customers"], t["shop_orders"], t["payments"], out, jobs.DEFAULT_AS_OF)
    assert {r["report"]: r["row_count"] for r in again.collect()} == manifest
    segs = spark.read.option("header", True).csv(os.path.join(out, "customer_segments"))
    assert segs.count() == manifest["customer_segments"]
    assert segs.columns[-1] == "action_segment"
    pivot = spark.read.option("header", True).csv(os.path.join(out, "retention_cohort_pivot"))
    assert pivot.columns[:3] == ["cohort_month", "0", "1"]


def test_sql_runner_reports_each_analysis(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in reports.SQL_TABLES}
    rows = reports.run_sql_analyses(spark, tables, jobs.DEFAULT_AS_OF, show=False).collect()
    assert [r["analysis"] for r in rows] == list(reports.SQL_ANALYSES)
    assert all(r["error"] is None for r in rows)
    expected = {"funnel_summary": jobs.funnel_summary, "retention_cohort_counts": jobs.retention_cohort_counts,
                "revenue_concentration": jobs.revenue_concentration, "customer_segments": jobs.customer_segments}
    for r in rows:
        assert r["rows_returned"] == expected[r["analysis"]](spark, sf001).count()


def test_sql_runner_keeps_going_after_an_error(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in reports.SQL_TABLES}
    tables["payments"] = tables["payments"].drop("payment_value")
    rows = {r["analysis"]: r for r in reports.run_sql_analyses(spark, tables, jobs.DEFAULT_AS_OF, show=False)
            .collect()}
    assert rows["funnel_summary"]["error"] is None
    assert rows["revenue_concentration"]["rows_returned"] is None and rows["revenue_concentration"]["error"]
    with pytest.raises(MissingInputError, match="order_items"):
        reports.run_sql_analyses(spark, {**tables, "order_items": None}, jobs.DEFAULT_AS_OF)


def test_sql_runner_matches_dataframe_jobs(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in reports.SQL_TABLES}
    reports.run_sql_analyses(spark, tables, jobs.DEFAULT_AS_OF, show=False)
    for name in reports.SQL_ANALYSES:
        sql_df = spark.sql(reports.analysis_sql(name))
        job_df = getattr(jobs, name)(spark, odd)
        assert sorted(map(tuple, sql_df.collect()), key=str) == sorted(map(tuple, job_df.collect()), key=str), name


def test_upsert_is_idempotent_and_ignores_older_rows(spark, odd, scratch):
    feed = read_table(spark, odd, "shop_orders")
    root = os.path.join(scratch, "current")
    first = merge.upsert_current_orders(feed, root)
    second = merge.upsert_current_orders(feed, root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    stale = feed.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 400 DAYS")) \
        .withColumn("order_status", F.lit("stale"))
    third = merge.upsert_current_orders(stale, root)
    assert third.where(F.col("order_status") == "stale").count() == 0
    assert_same(third, odd, merge.ORDERS_CURRENT_UPSERT_SQL)


def test_daily_merge_resumes_without_repeating_days(spark, odd, scratch):
    feed = read_table(spark, odd, "shop_orders")
    root = os.path.join(scratch, "by_day")
    early = feed.where(F.col("ingested_at") < F.lit("2022-06-01").cast("timestamp_ntz"))
    merge.apply_feed_by_day(early, root)
    log = merge.apply_feed_by_day(feed, root)
    assert log.count() == log.select("ingest_date").distinct().count()
    assert_same(log, odd, merge.ORDERS_DAILY_MERGE_SQL)
    assert_same(merge.current_from_days(spark, root), odd, merge.ORDERS_CURRENT_UPSERT_SQL)
    again = merge.apply_feed_by_day(feed, root)
    assert again.count() == log.count()


def test_history_resumes_and_replaces(spark, sf001, scratch):
    orders, payments = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "payments")
    target = os.path.join(scratch, "history")
    history.append_monthly_segments(orders, payments, target, dt.date(2023, 10, 1), dt.date(2023, 11, 1))
    marker = os.path.join(target, "as_of=2023-10-31")
    before = os.listdir(marker)
    full = history.append_monthly_segments(orders, payments, target, dt.date(2023, 10, 1), dt.date(2023, 12, 1))
    assert os.listdir(marker) == before  # month already written is not recomputed
    assert full.select("as_of").distinct().count() == 3
    rows = full.count()
    again = history.append_monthly_segments(orders, payments, target, dt.date(2023, 10, 1), dt.date(2023, 12, 1),
                                            rewrite=[dt.date(2023, 10, 31)])
    assert os.listdir(marker) != before  # a month asked for again is replaced
    assert again.count() == rows
