"""Order rows that arrive weeks late, and merges fed one day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.plans import jobs, merge
from orderlens.sources.schemas import SHOP_ORDERS
from orderlens.streaming import ingest, monitors


def feed(spark, rows):
    """Made-up feed rows of (order, purchase day, arrival day) in January 2023."""
    def day(n):
        return dt.datetime(2023, 1, n, 12)

    made = [(order, "c", "delivered", day(bought), None, None, None, day(bought), day(arrived))
            for order, bought, arrived in rows]
    return spark.createDataFrame(made, SHOP_ORDERS)


def test_rows_weeks_behind_the_stream_are_kept_and_counted(spark, scratch):
    batches = [[("a", 1, 2)], [("b", 27, 28)], [("late", 1, 5), ("b", 27, 28)]]
    for rows in batches:
        feed(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SHOP_ORDERS).parquet(f"{scratch}/in")
        ingest.start_order_ingest(stream, f"{scratch}/out", f"{scratch}/c1").awaitTermination()
        monitors.start_late_arrivals(stream, f"{scratch}/days", f"{scratch}/c2").awaitTermination()
    kept = ingest.read_outcome(spark, f"{scratch}/out")
    assert sorted(r.order_id for r in kept.collect()) == ["a", "b", "late"]
    days = {r.ingest_date.day: (r.rows, r.late_rows) for r in monitors.late_arrivals_result(
        spark, f"{scratch}/days").collect()}
    assert days == {2: (1, 0), 5: (1, 1), 28: (1, 0)}


def test_daily_merge_counts_alike_when_fed_only_new_rows(spark, scratch):
    whole = feed(spark, [("a", 1, 2), ("b", 1, 2), ("a", 1, 3), ("c", 2, 3), ("b", 1, 4)])
    for day in (2, 3, 4):
        log = merge.apply_feed_by_day(whole.where(F.dayofmonth("ingested_at") == day), scratch)
    found = {r.ingest_date.day: (r.rows_read, r.orders_inserted, r.orders_updated) for r in log.collect()}
    assert found == {2: (2, 2, 0), 3: (2, 1, 1), 4: (1, 0, 1)}
    assert merge.current_from_days(spark, scratch).count() == 3


def test_days_written_but_not_logged_are_not_read(spark, scratch):
    merge.apply_feed_by_day(feed(spark, [("a", 1, 2)]), scratch)
    stopped = feed(spark, [("b", 2, 3)]).withColumn("ingest_date", F.col("ingested_at").cast("date"))
    stopped.write.mode("append").partitionBy("ingest_date").parquet(f"{scratch}/days")
    assert [r.order_id for r in merge.current_from_days(spark, scratch).collect()] == ["a"]


def test_a_merge_job_resumes_in_its_folder(spark, sf001, scratch):
    first = jobs.orders_daily_merge(spark, sf001, folder=scratch).count()
    assert jobs.orders_daily_merge(spark, sf001, folder=scratch).count() == first


def test_a_day_fed_in_two_parts_is_applied_whole(spark, scratch):
    morning = feed(spark, [("a", 1, 2), ("b", 1, 3)])
    evening = morning.union(feed(spark, [("c", 2, 3), ("a", 1, 3)]))
    log = merge.apply_feed_by_day(morning, scratch, today=dt.date(2023, 1, 3))
    assert [r.ingest_date.day for r in log.collect()] == [2]
    log = merge.apply_feed_by_day(evening, scratch, today=dt.date(2023, 1, 4))
    assert {r.ingest_date.day: r.rows_read for r in log.collect()} == {2: 1, 3: 3}
    current = merge.current_from_days(spark, scratch)
    expected = merge.upsert_current_orders(evening, f"{scratch}/whole")
    assert sorted(map(tuple, current.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_nothing_is_applied_before_a_day_has_ended(spark, scratch):
    assert merge.apply_feed_by_day(feed(spark, [("a", 1, 2)]), scratch, today=dt.date(2023, 1, 2)).count() == 0
    assert merge.apply_feed_by_day(feed(spark, [("a", 1, 2)]), scratch).count() == 1
