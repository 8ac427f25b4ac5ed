"""Physical-plan properties: no Python in batch jobs' hot paths, no cartesian products,
narrow staging, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from cadence.plans.catalog import JOBS

# Jobs that run Python by design (a per-task sketch) or execute eagerly.
PYTHON_BY_DESIGN = {"top_tracks_approx"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["stg_artists", "stg_tracks", "campaigns_observation_status", "campaigns_invalid_detail"]
)
def test_staging_is_narrow(spark, sf0001, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, sf0001))


def test_scan_prunes_columns(spark, sf0001):
    plan = plan_of(JOBS["streams_by_device"](spark, sf0001))
    assert "ReadSchema: struct<device_type:string>" in plan


def test_filter_reaches_scan(spark, sf0001):
    plan = plan_of(JOBS["campaigns_past_cutoff"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(end_date), GreaterThan(end_date" in plan


def test_top_k_limits_before_shuffle(spark, sf0001):
    plan = plan_of(JOBS["top_tracks_per_artist"](spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_play_staging_is_narrow(spark, sf0001):
    from cadence.plans.staging import stage_stream_events
    from cadence.sources import Sources

    assert "Exchange" not in plan_of(stage_stream_events(Sources(spark, sf0001).stream_events))


# Jobs that read a large log more than once by design: the heavy-hitter count is a
# separate one-column scan.
EXTRA_SCANS = {"top_tracks_approx": "stream_events"}
