"""Laws the jobs must obey on real-shaped and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.plans.catalog import JOBS
from cadence.plans.staging import stage_stream_events
from cadence.sources import Sources


@pytest.fixture(params=["sf", "odd"])
def root(request, sf001, odd_dir):
    return sf001 if request.param == "sf" else odd_dir


def test_staging_keeps_rows_and_is_idempotent(spark, root):
    plays = Sources(spark, root).stream_events
    once = stage_stream_events(plays)
    twice = stage_stream_events(once)
    assert once.count() == plays.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize(
    "name,table",
    [
        ("artists_by_status", "artists"),
        ("artists_by_genre", "artists"),
        ("streams_by_platform", "stream_events"),
        ("streams_by_source", "stream_events"),
        ("streams_by_device", "stream_events"),
        ("engagements_by_type", "engagement_events"),
        ("campaigns_by_channel", "marketing_campaigns"),
    ],
)
def test_frequencies_sum_to_rows(spark, root, name, table):
    df = JOBS[name](spark, root)
    assert df.agg(F.sum(df.columns[1])).first()[0] == Sources(spark, root).get(table).count()


def test_overage_counts_never_rise(spark, root):
    r = JOBS["streams_overage_profile"](spark, root).first()
    assert r[0] >= r[1] >= r[2] >= r[3]


def test_clusters_never_share_a_day(spark, root):
    rows = JOBS["campaign_overlap_clusters"](spark, root).collect()
    by_key: dict = {}
    for r in rows:
        by_key.setdefault((r.artist_id, r.channel), []).append((r.cluster_start, r.cluster_end))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 < s2


def test_clusters_cover_every_valid_row(spark, root):
    c = Sources(spark, root).marketing_campaigns
    valid = c.where(
        F.col("artist_id").isNotNull() & F.col("channel").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).count()
    assert JOBS["campaign_overlap_clusters"](spark, root).agg(F.sum("campaign_rows")).first()[0] == valid


def test_cube_levels_sum_to_rows(spark, root):
    n = Sources(spark, root).stream_events.count()
    levels = JOBS["streams_dimension_cube"](spark, root).groupBy("grouping_level").agg(F.sum("plays").alias("p"))
    assert {r.grouping_level: r.p for r in levels.collect()} == {k: n for k in range(8)}


def test_detail_matches_summary(spark, root):
    detail = JOBS["engagements_without_prior_stream_detail"](spark, root).count()
    assert JOBS["engagements_without_prior_stream"](spark, root).first()[0] == detail


def test_dedup_row_counts_sum_to_input(spark, root):
    total = JOBS["engagements_dedup"](spark, root).agg(F.sum("row_count")).first()[0]
    assert total == Sources(spark, root).engagement_events.count()


def test_retention_month_zero_is_whole_cohort(spark, root):
    df = JOBS["artist_listener_retention"](spark, root).where(F.col("months_since") == 0)
    assert df.where(F.col("retention_rate") != 1.0).count() == 0


def test_growth_mart_runs(spark, root):
    df = JOBS["growth_quality_mart"](spark, root)
    drivers = {r.growth_driver for r in df.select("growth_driver").distinct().collect()}
    assert drivers <= {"new_audience", "not_growing", "fan_relationship", "exposure"}
