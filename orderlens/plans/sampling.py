"""Campaign lists and campaign groups, drawn at random from the marketing segments.

``campaign_sample`` is a uniform random sample of up to k customers per segment.

Every customer gets a pseudo-random sort key from a hash of its id and the
seed, so the sample depends only on the seed and the data, not on how rows are
partitioned. Keeping the k smallest keys per segment is a uniform sample
without replacement. The ``row_number() <= k`` filter lets Spark keep at most k
rows per segment in every map task before the shuffle, so even a segment
holding a third of all customers ships only k rows per task.

``campaign_groups`` splits all customers into a campaign and a control group. Customers are put in
one random order within each segment and region, and every other one is in the campaign. The
order is a global rank over range partitions, so no region has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import SortKey, global_rank


def campaign_sample(segments: DataFrame, k: int = 1000, seed: int = 7) -> DataFrame:
    """``customer_id, action_segment, total_revenue`` with min(k, size) per segment."""
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("customer_id"), F.lit("")))
    w = Window.partitionBy("action_segment").orderBy(key, F.col("customer_id").asc_nulls_last())
    return (segments.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") <= k)
            .select("customer_id", "action_segment", "total_revenue"))


def campaign_groups(segments: DataFrame, customers: DataFrame, seed: int = 7) -> DataFrame:
    """``customer_id, action_segment, customer_state, variant`` (``campaign`` or ``control``).

    Within a segment and state the two groups differ by one customer at most. Whether the
    first in line is in the campaign is drawn for each of them, so a customer who is alone in a
    state gets either group with equal chance. The seed and the customers alone decide the split.
    """
    states = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min("customer_state").alias("customer_state")))
    placed = (segments.where(F.col("customer_id").isNotNull()).select("customer_id", "action_segment")
              .join(states, "customer_id", "left")
              .withColumn("_draw", F.xxhash64(F.lit(seed), F.lit("order"), "customer_id")))
    keys = [SortKey("action_segment"), SortKey("customer_state"), SortKey("_draw"), SortKey("customer_id")]
    ranked, _ = global_rank(placed, keys, rank_col="_rank")
    # Neighbours in the ranking alternate; the coin decides who begins.
    coin = F.xxhash64(F.lit(seed), F.lit("coin"), "action_segment", F.coalesce("customer_state", F.lit("")))
    even = F.pmod(F.col("_rank") + F.pmod(coin, F.lit(2)), F.lit(2)) == 0
    return ranked.select("customer_id", "action_segment", "customer_state",
                         F.when(even, "campaign").otherwise("control").alias("variant"))


def as_assignments(groups: DataFrame, experiment_id: str, assigned_at: dt.datetime) -> DataFrame:
    """The groups as rows of the experiment log, so that the campaign can be read out like any experiment."""
    return groups.select(F.lit(experiment_id).alias("experiment_id"), "customer_id", "variant",
                         F.lit(assigned_at).cast("timestamp_ntz").alias("assigned_at"))
