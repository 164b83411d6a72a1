"""Exact global ranking, equal-count buckets and exact medians without one big task.

``Window.orderBy`` with no partition moves every row into a single task, and the
exact ``percentile`` aggregate holds every distinct value in one buffer. Both are
fine for thousands of rows and fatal for billions. This module ranks rows
exactly with bounded per-task work:

1. Spark range-partitions the rows on the full sort key, including the
   tie-breaker, so one very common value is spread over several ranges instead of
   landing in one task. The number of ranges follows the shuffle width.
2. The rows are saved with their partition number as range id. Spark draws the
   bounds from a sample; they only affect balance, never the answer.
3. Rows per range are counted (a partial aggregate), and a running sum over that
   tiny table gives each range's offset. It is broadcast; its size is bounded by
   the number of ranges.
4. ``row_number()`` within the range plus the range offset is the global rank.

Medians only sort the one or two ranges that hold the middle positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import MONEY
from orderlens.session import cut_lineage


@dataclass(frozen=True)
class SortKey:
    """One component of a total order: column, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


@dataclass
class RangePlan:
    """Rows tagged with a range id and the broadcastable per-range offsets."""

    rows: DataFrame
    offsets: DataFrame
    total: int


def plan_ranges(df: DataFrame, keys: Sequence[SortKey], sum_col: str | None = None,
                ranges: int | None = None) -> RangePlan:
    """Tag rows with a range id consistent with the order ``keys``.

    Saves the tagged rows and counts them; everything else stays lazy. ``ranges``
    overrides the number of ranges.
    """
    order = [k.order() for k in keys]
    parted = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    rows = cut_lineage(parted.withColumn("_range", F.spark_partition_id()))
    n = rows.count()
    aggs = [F.count(F.lit(1)).alias("_range_rows")]
    if sum_col is not None:
        aggs.append(F.sum(sum_col).alias("_range_sum"))
    per_range = rows.groupBy("_range").agg(*aggs)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", "_range_rows",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_range_offset"),
        *([F.sum("_range_sum").over(before).alias("_range_sum_offset")] if sum_col else []),
    )
    return RangePlan(rows=rows, offsets=offsets, total=n)


def global_rank(df: DataFrame, keys: Sequence[SortKey], rank_col: str = "rank",
                running_sum: tuple[str, str] | None = None,
                ranges: int | None = None) -> tuple[DataFrame, int]:
    """Add an exact 1-based rank in the order ``keys`` (which should be total).

    ``running_sum=(source, target)`` also adds the sum of ``source`` over all rows
    ranked at or before each row. Returns the ranked frame and the row count.
    """
    sum_src = running_sum[0] if running_sum else None
    plan = plan_ranges(df, keys, sum_col=sum_src, ranges=ranges)
    within = Window.partitionBy("_range").orderBy(*[k.order() for k in keys])
    ranked = plan.rows.join(F.broadcast(plan.offsets), "_range")
    ranked = ranked.withColumn(rank_col, (F.col("_range_offset") + F.row_number().over(within)).cast("long"))
    if running_sum:
        source, target = running_sum
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn(
            target,
            F.coalesce(F.col("_range_sum_offset"), F.lit(0)) + F.coalesce(F.sum(source).over(upto), F.lit(0)))
    drop = ["_range", "_range_rows", "_range_offset"] + (["_range_sum_offset"] if running_sum else [])
    return ranked.drop(*drop), plan.total


def bucket_of_rank(rank: Column, total: int, buckets: int) -> Column:
    """Equal-count bucket of a 1-based rank among ``total`` rows, like ``NTILE``.

    With q = total div buckets and r = total mod buckets, the first r buckets
    hold q + 1 rows and the rest q.
    """
    q, r = divmod(total, buckets)
    big = r * (q + 1)
    if q == 0:
        return ((rank - 1) / (q + 1)).cast("long") + 1
    return (F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
            .otherwise(F.floor((rank - 1 - big) / q) + r + 1)).cast("long")


def truncate_to_cents(value: Column) -> Column:
    """Cut a decimal toward zero to two places."""
    scaled = value * 100
    cut = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    return (cut / 100).cast(MONEY)


def exact_median(df: DataFrame, value_col: str, tiebreak: Sequence[str] = (),
                 ranges: int | None = None) -> DataFrame:
    """One row, ``median``: the interpolated median of the non-NULL values.

    The two middle values are averaged exactly (decimals stay decimals). Only the
    ranges holding the middle positions are sorted. ``tiebreak`` columns make the
    sort key total so that a heavily repeated value is split across ranges.
    NULL when there is no value. ``ranges`` is as in ``plan_ranges``.
    """
    values = df.where(F.col(value_col).isNotNull()).select(value_col, *tiebreak)
    keys = [SortKey(value_col)] + [SortKey(c) for c in tiebreak]
    plan = plan_ranges(values, keys, ranges=ranges)
    n = plan.total
    spark = df.sparkSession
    if n == 0:
        dtype = df.schema[value_col].dataType
        return spark.createDataFrame([(None,)], T.StructType([T.StructField("median", dtype, True)]))
    targets = sorted({(n + 1) // 2, n // 2 + 1})
    lo, hi = targets[0], targets[-1]
    holding = plan.offsets.where(
        ((F.col("_range_offset") < lo) & (F.col("_range_offset") + F.col("_range_rows") >= lo))
        | ((F.col("_range_offset") < hi) & (F.col("_range_offset") + F.col("_range_rows") >= hi)))
    within = Window.partitionBy("_range").orderBy(*[k.order() for k in keys])
    middle = (plan.rows.join(F.broadcast(holding), "_range")
              .withColumn("_pos", F.col("_range_offset") + F.row_number().over(within))
              .where(F.col("_pos").isin(*targets)))
    return middle.agg((F.sum(value_col) / F.count(F.lit(1))).alias("median"))


def group_medians(df: DataFrame, group: str, value: str, bin_width: int) -> DataFrame:
    """``group, median``: the interpolated median of a whole-number column in each group.

    Values are counted in bins of ``bin_width`` first. Only the bins that hold a group's middle
    positions are then sorted, so no task ever holds a whole group. Groups without a
    value have no row.
    """
    start = F.col(value) - F.pmod(F.col(value), F.lit(bin_width))
    counted = cut_lineage(df.where(F.col(value).isNotNull()).groupBy(group, value)
                          .agg(F.count(F.lit(1)).alias("_n")).withColumn("_bin", start))
    bins = counted.groupBy(group, "_bin").agg(F.sum("_n").alias("_in_bin"))
    whole = Window.partitionBy(group)
    total, upto = F.sum("_in_bin").over(whole), F.sum("_in_bin").over(whole.orderBy("_bin"))
    # Positions from 1: the two middle ones are the same when the count is odd.
    middle = (bins.select(F.col(group).alias("_group"), F.col("_bin").alias("_middle_bin"), (upto - F.col("_in_bin")).alias("_before"),
                          upto.alias("_upto"), F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"))
              .where((F.col("_before") < F.col("_high")) & (F.col("_upto") >= F.col("_low"))))
    upto_value = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_bin").orderBy(value))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bin") == F.col("_middle_bin"))
    ranked = counted.join(middle, same).withColumn("_end", upto_value)

    def at(position: str) -> Column:
        return F.max(F.when((F.col("_end") >= F.col(position)) & (F.col("_end") - F.col("_n") < F.col(position)),
                            F.col(value)))

    return ranked.groupBy(group).agg(((at("_low") + at("_high")) / 2).alias("median"))
