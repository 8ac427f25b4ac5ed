"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.plans.catalog import JOBS
from cadence.sources import Sources


@pytest.fixture(params=["sf", "odd"])
def root(request, sf001, odd_dir):
    return sf001 if request.param == "sf" else odd_dir


def test_daily_listeners_within_bound(spark, root):
    exact = {r.play_date: (r.active_listeners, r.plays) for r in JOBS["daily_active_listeners"](spark, root).collect()}
    approx = {r.play_date: (r.approx_listeners, r.plays) for r in JOBS["daily_active_listeners_approx"](spark, root).collect()}
    assert exact.keys() == approx.keys()
    for day, (n, plays) in exact.items():
        est, approx_plays = approx[day]
        assert approx_plays == plays
        assert abs(est - n) <= max(0.05 * n, 2), (day, est, n)


def test_track_listeners_within_bound(spark, root):
    exact = {
        r.track_id: (r.listeners, r.plays) for r in JOBS["track_play_summary"](spark, root).collect()
    }
    approx = JOBS["track_listeners_approx"](spark, root).collect()
    assert {r.track_id for r in approx} == exact.keys()
    for r in approx:
        n, plays = exact[r.track_id]
        assert r.plays == plays
        assert abs(r.approx_listeners - n) <= max(0.05 * n, 2)


def test_quantiles_rank_within_one_percent(spark, root):
    plays = Sources(spark, root).stream_events.where(F.col("ms_played").isNotNull())
    plays = plays.withColumn("streaming_platform", F.trim("streaming_platform"))
    groups: dict = {}
    for r in plays.select("streaming_platform", "ms_played").collect():
        groups.setdefault(r.streaming_platform, []).append(r.ms_played)
    for r in JOBS["ms_played_quantiles_approx"](spark, root).collect():
        values = sorted(groups[r.streaming_platform])
        n = len(values)
        assert r.plays == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.streaming_platform, q, got)


def test_heavy_hitters_guarantee(spark, root):
    counts = {
        r.track_id: r.plays
        for r in Sources(spark, root).stream_events.where(F.col("track_id").isNotNull())
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("plays")).collect()
    }
    n = sum(counts.values())
    got = {r.track_id: r.estimated_plays for r in JOBS["top_tracks_approx"](spark, root).collect()}
    for track, plays in counts.items():
        if plays >= 0.01 * n:
            assert track in got
    for track, est in got.items():
        assert counts[track] >= 0.005 * n
        assert abs(est - counts[track]) <= 0.005 * n


def test_heavy_hitters_many_partitions(spark):
    from cadence.operators.sketches import heavy_hitters

    # made up for the test: one item with a third of all rows, the rest spread thin
    rows = [("hot",)] * 3000 + [(f"i{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(16)
    got = {r.item: r.estimated_plays for r in heavy_hitters(df, "item", 0.01).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.005 * 9000


def test_heavy_hitters_bound_holds_with_summaries_reduced_per_batch(spark):
    from collections import Counter

    from cadence.operators.sketches import heavy_hitters

    # made up for the test: a long-tailed item distribution over many small Arrow batches
    rows = [(f"z{int(1000 / (1 + (i % 97)))}",) for i in range(20000)] + [(f"u{i}",) for i in range(5000)]
    truth = Counter(r[0] for r in rows)
    n = len(rows)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        df = spark.createDataFrame(rows, "item string").repartition(3)
        got = {r.item: r.estimated_plays for r in heavy_hitters(df, "item", 0.05, counters=49).collect()}
    finally:
        spark.conf.set(key, old)
    bound = n / 50
    for item, count in truth.items():
        if count >= 0.05 * n:
            assert item in got
    for item, est in got.items():
        assert truth[item] >= 0.05 * n - bound
        assert abs(est - truth[item]) <= bound / 2 + 1
