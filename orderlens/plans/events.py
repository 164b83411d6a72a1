"""Event-stream analytics: ordered clickstream funnel, sessions and A/B readout.

Events are deduplicated by ``event_id`` first. Per-user steps are found with
aggregations and joins on ``user_id`` rather than one window per user, so a
single very active user is spread by partial aggregation and adaptive skew-join
splitting instead of landing in one task. Sessions are cut within (user, day)
pieces in parallel and the pieces are then stitched across midnight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import percent
from orderlens.operators.dedupe import first_per_key
from orderlens.operators.scalars import with_row
from orderlens.session import cut_lineage

STEPS = ("view", "click", "purchase")


def clean_events(events: DataFrame, need_type: bool = True) -> DataFrame:
    """Rows with a user and a time (and a type), one per ``event_id``.

    When rows share an ``event_id`` the earliest one (then lowest user, type,
    value) is kept, so the choice is the same on every run.
    """
    cond = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    if need_type:
        cond = cond & F.col("event_type").isNotNull()
    return first_per_key(events.where(cond), ["event_id"], ["ts", "user_id", "event_type", "value"])


def clickstream_funnel(events: DataFrame) -> DataFrame:
    """``step, users, pct_of_previous`` for the ordered view, click, purchase funnel."""
    ev = clean_events(events).select("user_id", "ts", "event_type")
    # Saved, so that the joins can split a very active user.
    views = cut_lineage(ev.where(F.col("event_type") == "view").groupBy("user_id").agg(F.min("ts").alias("t_view")))
    clicks = cut_lineage(ev.where(F.col("event_type") == "click").join(views, "user_id")
                         .where(F.col("ts") >= F.col("t_view"))
                         .groupBy("user_id").agg(F.min("ts").alias("t_click")))
    purchases = (ev.where(F.col("event_type") == "purchase").join(clicks, "user_id")
                 .where(F.col("ts") >= F.col("t_click"))
                 .select("user_id").distinct())
    counts = views.agg(F.count(F.lit(1)).alias("view")).select(
        "view",
        clicks.agg(F.count(F.lit(1))).scalar().alias("click"),
        purchases.agg(F.count(F.lit(1))).scalar().alias("purchase"))

    def step(i: int, name: str, users: Column, prev: Column) -> Column:
        return F.struct(F.lit(i).alias("i"), F.lit(name).alias("step"), users.cast("long").alias("users"),
                        prev.cast("long").alias("prev"))

    rows = counts.select(F.explode(F.array(
        step(1, "view", F.col("view"), F.lit(None)),
        step(2, "click", F.col("click"), F.col("view")),
        step(3, "purchase", F.col("purchase"), F.col("click")))).alias("s"))
    return (rows.select(F.col("s.i").alias("i"), F.col("s.step").alias("step"),
                        F.col("s.users").cast("long").alias("users"),
                        F.when(F.col("s.i") == 1, F.lit(100.0))
                        .otherwise(percent(F.col("s.users"), F.col("s.prev"))).alias("pct_of_previous"))
            .orderBy("i").drop("i"))


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, events, purchases, purchase_value``.

    A new session starts when an event comes more than ``gap_minutes`` after the
    previous one. Pieces are first cut per (user, day) in parallel; a piece
    then joins the previous piece of the same user when it starts within the
    gap of that piece's end. The second step sees one row per piece.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = clean_events(events, need_type=False).select(
        "user_id", "ts", "event_type", "value", F.col("ts").cast("date").alias("_day"))
    step = F.timestamp_diff("MICROSECOND", F.lag("ts").over(Window.partitionBy("user_id", "_day").orderBy("ts")),
                            F.col("ts"))
    by_day = Window.partitionBy("user_id", "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    cut = ev.withColumn("_new", F.when(step.isNull() | (step > gap_us), 1).otherwise(0))
    cut = cut.withColumn("_piece", F.sum("_new").over(by_day))
    is_purchase = F.col("event_type") == "purchase"
    pieces = cut.groupBy("user_id", "_day", "_piece").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(is_purchase, F.lit(False))).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("value"))).alias("purchase_value"))
    per_user = Window.partitionBy("user_id").orderBy("start", "_day", "_piece")
    joins_prev = F.timestamp_diff("MICROSECOND", F.lag("end").over(per_user), F.col("start")) <= gap_us
    stitched = pieces.withColumn("_new", F.when(F.coalesce(joins_prev, F.lit(False)), 0).otherwise(1))
    stitched = stitched.withColumn("_session", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("user_id", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("events").cast("long").alias("events"), F.sum("purchases").cast("long").alias("purchases"),
        F.sum("purchase_value").cast("double").alias("purchase_value")).drop("_session")


def assign_variant(user_id: Column, experiment: str = "checkout", variants: int = 2) -> Column:
    """Deterministic variant from a hash of the user and the experiment name."""
    bucket = F.pmod(F.xxhash64(F.lit(experiment), user_id), F.lit(variants))
    return F.concat(F.lit("variant_"), F.char(F.lit(ord("A")) + bucket))


def _normal_cdf(z: Column) -> Column:
    """Standard normal CDF via the Abramowitz-Stegun erf approximation (|error| < 1.5e-7)."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf = 1.0 - poly * F.exp(-x * x)
    return F.when(z >= 0, 0.5 * (1.0 + erf)).otherwise(0.5 * (1.0 - erf))


def ab_test_readout(events: DataFrame, experiment: str = "checkout", conversion_event: str = "purchase",
                    exposure_event: str = "view") -> DataFrame:
    """Conversion per variant and a two-proportion z-test against the first variant.

    Users are exposed when they have an ``exposure_event``; they convert when
    they also have a ``conversion_event`` at or after their first exposure.
    Variants come from a hash of the user id, since the events carry no
    assignment. Output per variant: users, converters, rate, difference to the
    control, z and two-sided p-value (NULL for the control).
    """
    ev = clean_events(events).select("user_id", "ts", "event_type")
    exposed = cut_lineage(ev.where(F.col("event_type") == exposure_event)
                          .groupBy("user_id").agg(F.min("ts").alias("t0")))
    converted = (ev.where(F.col("event_type") == conversion_event).join(exposed, "user_id")
                 .where(F.col("ts") >= F.col("t0")).select("user_id").distinct()
                 .withColumn("_conv", F.lit(1)))
    users = exposed.join(converted, "user_id", "left").withColumn("variant", assign_variant(F.col("user_id"),
                                                                                            experiment))
    per = users.groupBy("variant").agg(F.count(F.lit(1)).alias("users"),
                                       F.count("_conv").alias("converters"))
    control = per.agg(F.min_by(F.struct(F.col("variant").alias("control"), F.col("users").alias("n0"),
                                        F.col("converters").alias("x0")), F.col("variant")).alias("c"))
    both = with_row(per, control.select("c.*"))
    p1 = F.col("converters") / F.col("users")
    p0 = F.col("x0") / F.col("n0")
    pooled = (F.col("converters") + F.col("x0")) / (F.col("users") + F.col("n0"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("users") + 1 / F.col("n0")))
    z = F.when(F.col("variant") != F.col("control"), F.try_divide(p1 - p0, se))
    return both.select(
        "variant", F.col("users").cast("long").alias("users"), F.col("converters").cast("long").alias("converters"),
        p1.alias("conversion_rate"),
        F.when(F.col("variant") != F.col("control"), p1 - p0).alias("diff_vs_control"),
        z.alias("z_score"),
        F.when(z.isNotNull(), 2 * (1 - _normal_cdf(F.abs(z)))).alias("p_value")).orderBy("variant")


CLICKSTREAM_FUNNEL_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, event_type, value) AS rn FROM events
                 WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL) WHERE rn = 1
), v AS (SELECT user_id, min(ts) AS tv FROM e WHERE event_type = 'view' GROUP BY 1),
c AS (SELECT e.user_id, min(e.ts) AS tc FROM e JOIN v USING (user_id)
      WHERE e.event_type = 'click' AND e.ts >= v.tv GROUP BY 1),
p AS (SELECT DISTINCT e.user_id FROM e JOIN c USING (user_id) WHERE e.event_type = 'purchase' AND e.ts >= c.tc),
n AS (SELECT (SELECT count(*) FROM v) AS nv, (SELECT count(*) FROM c) AS nc, (SELECT count(*) FROM p) AS np)
SELECT 'view' AS step, nv::BIGINT AS users, 100.0 AS pct_of_previous FROM n
UNION ALL SELECT 'click', nc::BIGINT, {pct_click} FROM n
UNION ALL SELECT 'purchase', np::BIGINT, {pct_purchase} FROM n
"""


def _pct(part: str, whole: str) -> str:
    from orderlens.plans._sql import pct_sql

    return pct_sql(part, whole)


CLICKSTREAM_FUNNEL_SQL = CLICKSTREAM_FUNNEL_SQL.replace("{pct_click}", _pct("nc", "nv")) \
    .replace("{pct_purchase}", _pct("np", "nc"))

EVENT_SESSIONS_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, event_type, value) AS rn FROM events
                 WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM e
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM s GROUP BY user_id, sid
"""
