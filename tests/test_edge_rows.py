"""Expected results on the hand-made edge rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cadence.plans.catalog import JOBS
from edge_rows import write_tables

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def edge(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="edge-"))


def one(spark, edge, name):
    rows = JOBS[name](spark, edge).collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_stg_artists_names_and_groups(spark, edge):
    rows = JOBS["stg_artists"](spark, edge).collect()
    assert [r.artist_name for r in rows] == ["Mary-Jane O'neil", "Dj K.O.", "Echo", "", "Nova", None]
    assert [r.genre_group for r in rows] == ["Pop", "Rock", "Other", "Other", "R&B", "Rock"]
    assert [r.artist_id for r in rows] == ["A1", "A2", "A2", "A3", "", None]
    assert [r.artist_status for r in rows] == ["active", "inactive", "paused", None, "active", "active"]


def test_title_case_delimiters(spark):
    from pyspark.sql import functions as F

    from cadence.functions import title_case

    df = spark.createDataFrame(
        [("r&b",), ("o'neil",), ("a=b",), ("x`y",), ("tab\there",), ("nbsp word",), ("2pac",), ("ßa",)], "s string"
    )
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["R&B", "O'neil", "A=b", "X`y", "Tab\tHere", "Nbsp word", "2pac", "ẞa"]


def test_trim_keeps_tabs_and_nbsp(spark):
    from pyspark.sql import functions as F

    from cadence.functions import trim_spaces

    df = spark.createDataFrame([("  a  ",), ("\ta\t",), (" a ",)], "s string")
    assert [r[0] for r in df.select(trim_spaces(F.col("s"))).collect()] == ["a", "\ta\t", " a "]


def test_key_profiles(spark, edge):
    assert one(spark, edge, "artists_key_profile") == (6, 5, 1, 1)
    assert one(spark, edge, "tracks_orphan_artists") == (2,)
    assert one(spark, edge, "streams_orphan_tracks") == (1,)


def test_duration_range_rounds_half_away(spark, edge):
    assert one(spark, edge, "tracks_duration_range") == (-600, 240300, Decimal("-0.01"), Decimal("4.01"))


def test_play_ranges_and_overage(spark, edge):
    assert one(spark, edge, "streams_range_audit") == (
        T(2026, 1, 9, 23, 59, 59),
        T(2026, 2, 2, 8, 0, 0),
        70301,
        205000,
        10001,
        1,
    )
    assert one(spark, edge, "streams_overage_profile") == (3, 2, 1, 1, 1000, 10001, Decimal("5333.67"))


def test_engagement_audits(spark, edge):
    assert one(spark, edge, "engagements_release_audit") == (T(2026, 1, 9, 23, 59, 59), T(2026, 2, 3, 0, 0, 0), 1)
    assert one(spark, edge, "engagements_without_prior_stream") == (3,)
    ids = sorted(r.engagement_id for r in JOBS["engagements_without_prior_stream_detail"](spark, edge).collect())
    assert ids == ["E2", "E5", "E6"]
    assert sorted(r.duplicate_count for r in JOBS["engagements_duplicates"](spark, edge).collect()) == [2, 2]


def test_campaign_audits(spark, edge):
    assert one(spark, edge, "campaigns_spend_audit") == (
        1,
        1,
        Decimal("140.02"),
        Decimal("-10.00"),
        Decimal("100.00"),
        Decimal("35.01"),
        D(2026, 6, 10),
        D(2026, 9, 1),
    )
    assert [r.campaign_id for r in JOBS["campaigns_past_cutoff"](spark, edge).collect()] == ["C3", "C4"]
    pairs = [(r.campaign_a_id, r.campaign_b_id) for r in JOBS["campaigns_overlaps"](spark, edge).collect()]
    assert pairs == [("C10", "C9")]
    status = {r.campaign_id: r.observation_status for r in JOBS["campaigns_observation_status"](spark, edge).collect()}
    assert status == {"C9": "full", "C10": "full", "C5": "full", "C3": "partial", "C4": "unobserved"}


def test_data_tests(spark, edge):
    uniq = [tuple(r) for r in JOBS["check_unique"](spark, edge).collect()]
    assert uniq == [("stg_artists", "artist_id", "A2", 2)]
    acc = [tuple(r) for r in JOBS["check_accepted_values"](spark, edge).collect()]
    assert acc == [("stg_artists", "artist_status", "paused", 1)]
    assert sorted(r.track_id for r in JOBS["check_relationships"](spark, edge).collect()) == ["T4", "T5"]
    assert sorted(r.track_id for r in JOBS["check_positive_duration"](spark, edge).collect()) == ["T3", "T5"]
    report = JOBS["check_suite"](spark, edge).collect()
    assert len(report) == 17
    by = {(r.model, r.column_name, r.check_name): r.failures for r in report}
    assert by[("stg_artists", "artist_id", "unique")] == 1
    assert by[("stg_tracks", "artist_id", "relationships")] == 2
    assert by[("stg_tracks", "duration_ms", "assert_positive_track_duration")] == 2
    assert by[("stg_artists", "genre_group", "accepted_values")] == 0


def test_suite_signals_failure(spark, edge):
    from cadence.operators.checks import DataTestFailure, raise_on_failure

    with pytest.raises(DataTestFailure):
        raise_on_failure(JOBS["check_suite"](spark, edge))


def test_overage_handling_keeps_every_play(spark, edge):
    rows = {r.stream_id + str(r.listener_id): r for r in JOBS["streams_overage_handling"](spark, edge).collect()}
    assert len(rows) == 6
    s3 = rows["S3L2"]
    assert (s3.is_overage, s3.overage_ms, s3.ms_played_capped) == (True, 5000, 200000)
    s5 = rows["S5L3"]
    assert (s5.is_overage, s5.overage_ms, s5.ms_played_capped) == (False, None, 999999)


def test_empty_tables_give_zero_counts(spark):
    from edge_rows import TABLES

    root = write_tables(spark, tempfile.mkdtemp(prefix="empty-"), {k: [] for k in TABLES})
    assert one(spark, root, "artists_key_profile") == (0, 0, 0, 0)
    assert one(spark, root, "streams_overage_profile") == (0, 0, 0, 0, None, None, None)
    assert one(spark, root, "campaigns_spend_audit")[:2] == (0, 0)
    assert len(JOBS["check_suite"](spark, root).collect()) == 17
