"""Approximate, sampled and learned outputs checked against exact brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderlens.plans import events, jobs
from orderlens.plans.models import settle_clusters
from tests.oracle import assert_same, duck_rows


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    got = {r["purchase_month"]: r["approx_buyers"] for r in jobs.approx_distinct_buyers_monthly(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT date_trunc('month', order_purchase_timestamp)::DATE, count(DISTINCT customer_id)
        FROM shop_orders WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_deciles_rank_error(spark, sf001):
    rows = jobs.approx_revenue_deciles(spark, sf001).collect()
    values = sorted(float(r["total_revenue"]) for r in jobs.customer_revenue(spark, sf001).collect()
                    if r["total_revenue"] is not None)
    n = len(values)
    assert [r["quantile"] for r in rows] == [i / 10 for i in range(1, 10)]
    for r in rows:
        q = r["quantile"]
        lo = min(n, max(1, math.ceil((q - 0.01) * n)))
        hi = min(n, max(1, math.ceil((q + 0.01) * n)))
        assert values[lo - 1] <= r["revenue"] <= values[hi - 1]


def test_approx_top_sellers_bounds(spark, odd):
    got = {r["seller_id"]: r["approx_lines"] for r in jobs.approx_top_sellers(spark, odd).collect()}
    _, exact = duck_rows(odd, "SELECT seller_id, count(*) FROM order_items GROUP BY 1")
    n = sum(c for _, c in exact)
    for seller, c in exact:
        if c > 0.01 * n:
            assert seller in got and abs(got[seller] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert seller not in got


def test_campaign_sample_sizes_and_repeatability(spark, odd):
    first = jobs.segment_campaign_sample(spark, odd)
    rows = first.collect()
    again = {r["customer_id"] for r in jobs.segment_campaign_sample(spark, odd).collect()}
    assert {r["customer_id"] for r in rows} == again
    sizes = {r["action_segment"]: r["count"] for r in jobs.action_segment_counts(spark, odd).collect()}
    picked = {}
    for r in rows:
        picked[r["action_segment"]] = picked.get(r["action_segment"], 0) + 1
    assert picked == {seg: min(1000, n) for seg, n in sizes.items()}
    assert len({r["customer_id"] for r in rows}) == len(rows)


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for t in range(i, j + 1):
            ranks[t] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_labels_and_auc(spark, sf001):
    scored = jobs.churn_propensity_model(spark, sf001).collect()
    cutoff = jobs.CHURN_CUTOFF.isoformat()
    _, truth = duck_rows(sf001, f"""
        WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                                    FROM shop_orders) WHERE rn = 1 AND customer_id IS NOT NULL),
        paid AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM cur JOIN payments USING (order_id)
                 WHERE order_purchase_timestamp::DATE <= DATE '{cutoff}' GROUP BY 1),
        later AS (SELECT DISTINCT customer_id FROM cur WHERE order_purchase_timestamp::DATE > DATE '{cutoff}'
                  AND order_purchase_timestamp::DATE <= DATE '{cutoff}' + 90)
        SELECT paid.customer_id, CASE WHEN later.customer_id IS NULL THEN 1 ELSE 0 END, paid.n
        FROM paid LEFT JOIN later USING (customer_id)""")
    expected = {c: (y, n) for c, y, n in truth}
    got = {r["customer_id"]: (r["label"], r["churn_probability"]) for r in scored}
    assert set(got) == set(expected)
    assert all(got[c][0] == expected[c][0] for c in got)
    assert all(0.0 <= p <= 1.0 for _, p in got.values())
    ids = sorted(got)
    labels = [got[c][0] for c in ids]
    auc = _auc([got[c][1] for c in ids], labels)
    baseline = _auc([-expected[c][1] for c in ids], labels)
    assert auc >= min(0.55, baseline)


def test_kmeans_is_a_fixed_point(spark, sf001):
    df = jobs.rfm_kmeans_segments(spark, sf001)
    rows = df.collect()
    feats = ["recency_days", "frequency", "monetary_log"]
    cols = list(zip(*[[float(r[f]) for r in rows] for f in feats]))
    means = [sum(c[i] for c in cols) / len(cols) for i in range(3)]
    stds = [math.sqrt(sum((c[i] - means[i]) ** 2 for c in cols) / len(cols)) or 1.0 for i in range(3)]
    pts = [tuple((c[i] - means[i]) / stds[i] for i in range(3)) for c in cols]
    clusters = [r["cluster"] for r in rows]
    ks = sorted(set(clusters))
    assert ks == list(range(5))
    centre = {k: tuple(sum(p[i] for p, c in zip(pts, clusters) if c == k) / clusters.count(k) for i in range(3))
              for k in ks}
    for p, c in zip(pts, clusters):
        own = sum((a - b) ** 2 for a, b in zip(p, centre[c]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(p, centre[k])) + 1e-9 for k in ks)


def test_empty_clusters_start_again(spark):
    """Two of the three centres lie so far off that no point is nearest to them."""
    points = spark.createDataFrame([(0.0,), (0.1,), (5.0,), (5.1,), (9.0,)], "x double")
    rows = settle_clusters(points, ["x"], [[4.0], [500.0], [900.0]], 3).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.cluster, set()).add(row.x)
    assert sorted(map(sorted, groups.values())) == [[0.0, 0.1], [5.0, 5.1], [9.0]]


def test_fewer_points_than_clusters_and_too_few_rounds(spark):
    same = spark.createDataFrame([(1.0,)] * 4, "x double")
    assert {r.cluster for r in settle_clusters(same, ["x"], [[0.0], [7.0]], 2).collect()} == {0}
    with pytest.raises(RuntimeError, match="still change"):
        settle_clusters(same, ["x"], [[0.0]], 1, max_rounds=1)


def test_clv_forecast_is_non_negative_and_complete(spark, sf001):
    rows = jobs.clv_forecast(spark, sf001).collect()
    assert rows and all(r["predicted_revenue_12m"] >= 0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)


def test_clickstream_funnel_matches_sql(spark, odd):
    assert_same(jobs.clickstream_funnel(spark, odd), odd, events.CLICKSTREAM_FUNNEL_SQL)


def test_event_sessions_match_sql(spark, odd):
    assert_same(jobs.event_sessions(spark, odd), odd, events.EVENT_SESSIONS_SQL)


def test_event_sessions_stitch_across_midnight(spark):
    # Made-up events: one session spanning midnight, then a gap of 31 minutes.
    rows = [(1, "2024-01-01 23:50:00", 9, "view", 1.0), (2, "2024-01-02 00:10:00", 9, "purchase", 5.0),
            (3, "2024-01-02 00:41:00", 9, "purchase", None), (3, "2024-01-02 00:41:00", 9, "purchase", None)]
    df = spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string, value double") \
        .withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("props", F.lit(None).cast("string"))
    got = sorted((r["events"], r["purchases"], r["purchase_value"]) for r in events.sessionize(df).collect())
    assert got == [(1, 1, None), (2, 1, 5.0)]


def test_ab_readout_shape(spark, odd):
    rows = jobs.ab_test_readout(spark, odd).collect()
    assert [r["variant"] for r in rows] == ["variant_A", "variant_B"]
    assert rows[0]["p_value"] is None
    treated = rows[1]
    if treated["conversion_rate"] == rows[0]["conversion_rate"] and treated["conversion_rate"] in (0.0, 1.0):
        assert treated["p_value"] is None  # no variance: the test is undefined
    else:
        assert 0.0 <= treated["p_value"] <= 1.0
    assert all(r["converters"] <= r["users"] for r in rows)
