"""Tables kept by streams: small writes, whole tables now and then, restarts, and hours counted once."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderlens.plans import merge, revenue
from orderlens.sources.schemas import PAYMENTS, SHOP_ORDERS
from orderlens.streaming import current, ingest, monitors
from orderlens.streaming.state import VersionedTables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def shuffled_rows(df):
    """Rows written by the shuffles of a query, once it has run."""
    def of(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return of(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return of(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        return own + sum(of(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return of(df._jdf.queryExecution().executedPlan())


def made_up_feed(n=120):
    """Made-up order versions, some of which move an order to another customer, in the order of arrival."""
    draw = random.Random(5)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        arrived = start + dt.timedelta(hours=3 * i)
        bought = arrived - dt.timedelta(hours=draw.choice([1, 30, 47, 49, 200]))
        rows.append((f"o{draw.randrange(40)}", draw.choice(["a", "b", "c", None]), "delivered",
                     draw.choice([bought, bought, None]), None, None, None, bought, arrived))
    return rows + rows[-3:]


@pytest.mark.parametrize("merge_every", [2, 100])
def test_changes_add_up_to_the_batch_result(spark, scratch, merge_every):
    rows = made_up_feed()
    payments = spark.createDataFrame([(f"o{i}", 1, "voucher", 1, None if i % 7 == 0 else i / 3) for i in range(0, 40, 2)], PAYMENTS)
    tables = VersionedTables(spark, f"{scratch}/tables")
    summary = current.customer_revenue_summary(payments)
    batches = [rows[40:80], rows[:40], rows[80:], rows[100:]]
    for i, batch in enumerate(batches):
        for _ in range(2):  # a batch repeated after a stop changes nothing
            current.advance(spark.createDataFrame(batch, SHOP_ORDERS), i, tables, [summary], merge_every)
    feed = spark.createDataFrame(rows, SHOP_ORDERS)
    expected = merge.upsert_current_orders(feed, f"{scratch}/expected")
    found = current.current_orders_result(spark, f"{scratch}/tables")
    assert rows_of(found.select(expected.columns)) == rows_of(expected)
    assert rows_of(current.customer_revenue_result(spark, f"{scratch}/tables")) == rows_of(revenue.customer_revenue(feed, payments))
    if merge_every == 100:
        assert tables.read(4, "orders").isEmpty()
    else:
        assert tables.parts() == [3, 4]


def test_a_batch_compares_only_stored_rows_of_its_own_orders(spark):
    held = spark.range(20_000).selectExpr("concat('o', id) AS order_id", "id AS row")
    batch = spark.range(0, 20_000, 400).selectExpr("concat('o', id) AS order_id")
    found = [r.row for r in current.rows_of_orders(held, batch).collect()]
    assert set(range(0, 20_000, 400)) <= set(found)
    assert len(found) == len(set(found)) < 60


def test_a_batch_is_compared_with_stored_orders_in_one_shuffle(spark):
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)

    def orders(rows):
        return spark.createDataFrame([(i, c, "created", None, None, None, None, early, at) for i, c, at in rows], SHOP_ORDERS)

    new = [(f"n{i}", "a", late) for i in range(1000)]
    batch = orders([*new, ("newer", "b", late), ("newer", "b", late), ("newer", "x", early), ("same", "a", late), ("older", "a", early), (None, "a", late)])
    held = orders([("newer", "a", early), ("same", "a", late), ("older", "b", late), ("other", "a", early), (None, "b", early)])
    changes = current.order_changes(batch, held.selectExpr("*", "1 AS sign"))
    assert shuffled_rows(changes) < 2500  # the batch's rows once, and at most as many marks
    found = [(r.order_id, r.customer_id, r.ingested_at, r.sign) for r in changes.collect()]
    expected = [(*row, 1) for row in new] + [("newer", "b", late, 1), ("newer", "a", early, -1), (None, "a", late, 1)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_arriving_payments_are_checked_without_shuffling_the_whole_feed(spark):
    feed_ids = spark.range(20_000).selectExpr("concat('o', id) AS order_id", "true AS _in_feed")
    feed_ids = feed_ids.unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS order_id, true AS _in_feed"))
    rows = [("o1", 1, "voucher", 1, 2.0), ("o1", 2, "voucher", 1, None), ("o19999", 1, "credit_card", 1, -1.0),
            ("o20000", 1, "voucher", 1, 0.0), ("o7", 1, "cheque", 1, 0.0), ("O7", 1, "cheque", 1, 0.0), (None, 1, "voucher", 1, 1.0)]
    tagged = ingest.tag_payments(spark.createDataFrame(rows, PAYMENTS), feed_ids)
    assert shuffled_rows(tagged) < 100
    reasons = [None, "missing_value", "negative_value", "orphan_order", "undefined_type", "orphan_order", "orphan_order"]
    assert rows_of(tagged) == sorted([(*row, reason) for row, reason in zip(rows, reasons, strict=True)], key=str)
    assert ingest.tag_payments(spark.createDataFrame([], PAYMENTS), feed_ids).isEmpty()


def test_payments_repeated_in_later_batches_are_stored_once(spark, scratch):
    feed = spark.createDataFrame(made_up_feed(), SHOP_ORDERS)
    known = feed.first().order_id
    batches = [[(known, 1, "voucher", 1, 5.0), ("unknown", 1, "voucher", 1, 5.0)], [(known, 1, "voucher", 1, 5.0), (known, 2, "voucher", 1, 1.0)]]
    for batch in batches:
        spark.createDataFrame(batch, PAYMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(PAYMENTS).parquet(f"{scratch}/in")
        ingest.start_payments_ingest(stream, feed, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert rows_of(ingest.read_outcome(spark, f"{scratch}/out").select(PAYMENTS.names)) == [(known, 1, "voucher", 1, 5.0), (known, 2, "voucher", 1, 1.0)]
    assert [r.reason for r in ingest.read_outcome(spark, f"{scratch}/out", "quarantine").collect()] == ["orphan_order"]


def test_an_empty_first_batch_settles_nothing(spark, scratch):
    monitors.settle_hours(spark.createDataFrame([], SHOP_ORDERS), 0, scratch, 2)
    assert monitors.hourly_counts_result(spark, scratch).isEmpty()
    monitors.settle_hours(spark.createDataFrame(made_up_feed()[:1], SHOP_ORDERS), 1, scratch, 2)
    assert monitors.hourly_counts_result(spark, scratch).count() <= 1


def test_each_hour_is_settled_once_and_survives_restarts(spark, scratch):
    rows = made_up_feed()
    for i in range(0, len(rows), 30):
        spark.createDataFrame(rows[i:i + 30], SHOP_ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SHOP_ORDERS).parquet(f"{scratch}/in")
        monitors.start_hourly_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    on_time, late = {}, {}
    for order, _, _, bought, *_, arrived in rows:
        if bought:
            hour = bought.replace(minute=0)
            if arrived - bought <= dt.timedelta(days=2):
                on_time.setdefault(hour, set()).add(order)
            else:
                late.setdefault(hour, set()).add((order, arrived))
    found = {r.hour_start: (r.orders, r.dropped_rows) for r in monitors.hourly_counts_result(spark, f"{scratch}/out").collect()}
    assert found == {h: (len(on_time.get(h, ())), len(late.get(h, ()))) for h in on_time | late}
    settled = [r.hour_start for r in monitors.settled_hours(spark, f"{scratch}/out").where("not late").collect()]
    last = rows[-1][-1]
    assert len(settled) == len(set(settled))
    assert set(settled) == {h for h in on_time if (h + dt.timedelta(days=2, hours=1)).date() < last.date()}
