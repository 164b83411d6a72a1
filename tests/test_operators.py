"""Exact global rank, equal-count buckets, exact median and money rounding."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum, percent
from orderlens.operators.ranking import SortKey, bucket_of_rank, exact_median, global_rank, truncate_to_cents


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    # Made-up amounts with heavy ties, NULL amounts and one NULL id.
    rows = [(f"id{i:05d}", None if i % 97 == 0 else Decimal(rng.choice([5, 10, 10, 10, 25, 99])) / 4)
            for i in range(3000)]
    rows.append((None, Decimal("10.00")))
    return spark.createDataFrame(rows, "cid string, v decimal(28,2)")


KEYS = (SortKey("v", descending=True), SortKey("cid"))


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_global_rank_equals_row_number(values, ranges):
    ranked, n = global_rank(values, KEYS, rank_col="r", ranges=ranges)
    reference = values.withColumn("ref", F.row_number().over(Window.orderBy(*[k.order() for k in KEYS])))
    joined = ranked.join(reference, ranked["cid"].eqNullSafe(reference["cid"]))
    assert n == values.count()
    assert joined.where(F.col("r") != F.col("ref")).count() == 0
    assert joined.count() == n


def test_running_sum_matches_window(values):
    ranked, _ = global_rank(values, KEYS, rank_col="r", running_sum=("v", "run"), ranges=9)
    w = Window.orderBy(*[k.order() for k in KEYS]).rowsBetween(Window.unboundedPreceding, 0)
    ref = values.withColumn("ref", F.coalesce(F.sum("v").over(w), F.lit(0)))
    joined = ranked.join(ref, ranked["cid"].eqNullSafe(ref["cid"]))
    assert joined.where(F.col("run") != F.col("ref")).count() == 0


@pytest.mark.parametrize("buckets", [1, 2, 5, 7])
def test_buckets_match_ntile(spark, buckets):
    for n in list(range(1, 30)) + [59, 60]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "r")
        got = df.select(bucket_of_rank(F.col("r"), n, buckets).alias("b"),
                        F.ntile(buckets).over(Window.orderBy("r")).alias("t"))
        assert got.where(F.col("b") != F.col("t")).count() == 0


def test_exact_median_and_cut_toward_zero(spark, values):
    median = exact_median(values, "v", tiebreak=["cid"]).first()["median"]
    plain = [r["v"] for r in values.collect() if r["v"] is not None]
    assert median == statistics.median(plain)
    pair = spark.createDataFrame([("a", Decimal("1.01")), ("b", Decimal("1.02"))], "cid string, v decimal(28,2)")
    cut = exact_median(pair, "v", ["cid"]).select(truncate_to_cents(F.col("median")).alias("m")).first()["m"]
    assert cut == Decimal("1.01")


@pytest.mark.parametrize("ranges", [3, 25])
@pytest.mark.parametrize("drop_one", [False, True])
def test_median_over_many_ranges(values, ranges, drop_one):
    # An odd and an even count, with the middle positions inside one range or across two.
    data = values.where(~F.col("cid").eqNullSafe("id00001")) if drop_one else values
    median = exact_median(data, "v", tiebreak=["cid"], ranges=ranges).first()["median"]
    plain = [r["v"] for r in data.collect() if r["v"] is not None]
    assert len(plain) % 2 == (1 if drop_one else 0)
    assert median == statistics.median(plain)


def test_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([("a", None)], "cid string, v decimal(28,2)")
    assert exact_median(df, "v").first()["median"] is None


def test_money_rounds_twice_and_percent_halves_up(spark):
    df = spark.createDataFrame([(1.0046,)], "x double")
    assert df.agg(money_sum("x", via_thousandths=True)).first()[0] == Decimal("1.01")
    assert df.agg(money_sum("x")).first()[0] == Decimal("1.00")
    pct = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (5, 0)], "a long, b long") \
        .select(percent("a", "b")).collect()
    assert [r[0] for r in pct] == [1.01, 33.33, 66.67, None]
