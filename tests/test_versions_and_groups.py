"""Order versions over several runs, published tables and campaign groups."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs, journeys, refresh, sampling, versions
from orderlens.sources.schemas import SHOP_ORDERS
from orderlens.sources.tables import read_table


def test_a_late_version_takes_its_place_and_only_new_ones_are_stored(spark, scratch):
    def feed(*rows):
        """Made-up versions of one order: (status, day of arrival)."""
        bought = dt.datetime(2023, 1, 1)
        return spark.createDataFrame([("o", "c", status, bought, None, None, None, bought, dt.datetime(2023, 1, day))
                                      for status, day in rows], SHOP_ORDERS)

    folder = f"{scratch}/versions"
    versions.add_order_versions(feed(("created", 2), ("delivered", 9), ("delivered", 9)), folder)
    versions.add_order_versions(feed(("delivered", 9), (None, 5)), folder)
    versions.add_order_versions(feed(), folder)
    history = versions.order_versions(spark, folder)
    found = [(r.version, r.order_status, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_columns)
             for r in history.orderBy("version").collect()]
    assert found == [(1, "created", 2, 5, []), (2, None, 5, 9, ["order_status"]), (3, "delivered", 9, None, ["order_status"])]
    assert spark.read.parquet(folder).count() == 3
    assert [r.version for r in versions.order_at(history, dt.datetime(2023, 1, 5)).collect()] == [2]
    assert versions.order_at(history, dt.datetime(2023, 1, 1)).isEmpty()


def test_a_failed_refresh_leaves_the_published_tables(spark, odd, scratch, monkeypatch):
    first = sorted(map(tuple, jobs.nightly_refresh(spark, odd, folder=scratch).collect()))
    before = [t.inputFiles() for t in refresh.published(spark, scratch, *refresh.PUBLISHED)]

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "customer_segments", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.nightly_refresh(spark, odd, folder=scratch)
    assert [t.inputFiles() for t in refresh.published(spark, scratch, *refresh.PUBLISHED)] == before
    assert sorted(map(tuple, jobs.nightly_refresh(spark, odd, folder=scratch).collect())) == first
    [failed] = refresh.published(spark, scratch, "quarantine/payments")
    assert failed.where("reason is null").isEmpty() and not failed.isEmpty()


def test_campaign_groups_are_even_in_every_state(spark, odd, scratch):
    groups = jobs.campaign_groups(spark, odd, folder=scratch)
    expected = jobs.action_segment(spark, odd).where("customer_id is not null")
    assert sorted(map(tuple, groups.select("customer_id", "action_segment").collect())) == sorted(map(tuple, expected.collect()))
    sizes = groups.groupBy("action_segment", "customer_state").agg(
        F.count_if(F.col("variant") == "campaign").alias("a"), F.count_if(F.col("variant") == "control").alias("b"))
    assert sizes.where("abs(a - b) > 1").isEmpty()
    readout = journeys.experiment_order_readout(spark.read.parquet(f"{scratch}/assignments"),
                                                read_table(spark, odd, "shop_orders"))
    assert {r.variant for r in readout.collect()} == {"campaign", "control"}


def test_the_seed_decides_the_split_and_lone_customers_get_either_group(spark):
    segments = spark.createDataFrame([(f"c{i}", "s") for i in range(60)] + [(None, "s")], "customer_id string, action_segment string")
    customers = spark.createDataFrame([(f"c{i}", f"state {i}") for i in range(60)] + [("c1", None)],
                                      "customer_id string, customer_state string")

    def split(seed, rows=segments):
        return {r.customer_id: r.variant for r in sampling.campaign_groups(rows, customers, seed).collect()}

    one, other = split(1), split(2)
    assert one == split(1, segments.orderBy(F.desc("customer_id")).repartition(3)) and one != other
    assert all(15 <= n <= 45 for n in Counter(one.values()).values()) and len(Counter(one.values())) == 2
    assert 15 <= sum(one[c] == other[c] for c in one) <= 45
