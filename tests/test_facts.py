"""The stored play facts account for every delivery; attribution and concurrency on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.plans.facts import FACTS, QUARANTINE, concurrent_plays_audit, engagement_play_attribution, play_facts_build
from cadence.sources import SOURCE_SCHEMAS, Sources

T = dt.datetime


def test_facts_and_quarantine_account_for_every_delivery_and_replace_on_rerun(spark, odd_dir):
    for _ in range(2):
        facts = play_facts_build(spark, odd_dir)
        plays = Sources(spark, odd_dir).stream_events
        stored, aside = spark.table(FACTS), spark.table(QUARANTINE)
        assert stored.agg({"deliveries": "sum"}).first()[0] + aside.count() == plays.count()
        assert facts.count() == stored.count() == stored.select("stream_id").distinct().count() > 0
        assert aside.where("size(reasons) = 0").count() == 0 < aside.count()
        assert aside.drop("reasons").exceptAll(plays.select(*aside.columns[:-1])).count() == 0


def write_plays(spark, folder, plays, engagements=()):
    """Plays are (id, listener, track, time, ms, source)."""
    rows = [(i, who, track, at, ms, "Alpha", "US", source, "web") for i, who, track, at, ms, source in plays]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["stream_events"]).write.parquet(f"{folder}/stream_events.parquet")
    spark.createDataFrame(list(engagements), SOURCE_SCHEMAS["engagement_events"]).write.parquet(f"{folder}/engagement_events.parquet")


def test_the_latest_earlier_play_gets_the_credit(spark, tmp_path):
    plays = [("1", "L", "T", T(2026, 1, 1), 1, " Radio"), ("2", "L", "T", T(2026, 1, 2), 1, "search"), ("3", "L", "T", T(2026, 1, 2), 1, "ALBUM ")]
    plays += [("4", "L", "T", T(2026, 1, 4), 1, "tv"), ("5", "L", "U", T(2026, 1, 3), 1, None), ("6", None, "T", T(2026, 1, 1), 1, "x")]
    engagements = [("a", "L", "T", T(2026, 1, 2), "save"), ("b", "L", "T", T(2026, 1, 3), "save"), ("b", "L", "T", T(2026, 1, 3), "save")]
    engagements += [("c", "L", "T", T(2025, 1, 1), "save"), ("d", "L", "U", T(2026, 1, 3, 0, 1), None), ("e", None, "T", T(2026, 1, 3), "save"), (None, "L", "T", None, "save")]
    write_plays(spark, tmp_path, plays, engagements)
    found = [(r[0], r["play_timestamp"], r["play_source"], r["seconds_since_play"]) for r in engagement_play_attribution(spark, str(tmp_path)).collect()]
    second = T(2026, 1, 2)
    expected = [("a", second, "album", 0), ("b", second, "album", 86400), ("b", second, "album", 86400), ("c", None, None, None)]
    expected += [("d", T(2026, 1, 3), None, 60), ("e", None, None, None), (None, None, None, None)]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_plays_at_the_same_time(spark, tmp_path):
    """A long play over two short ones, a play that starts when another ends, and a repeated delivery."""
    at = [T(2026, 1, 1, 12, 0, s) for s in range(60)]
    plays = [("1", "L", "T", at[0], 30_999, "x"), ("2", "L", "T", at[5], 2000, "x"), ("3", "L", "T", at[20], 5000, "x"), ("3", "L", "T", at[20], 5000, "x")]
    plays += [("4", "L", "T", at[30], 9000, "x"), ("5", "M", "T", at[0], 5000, "x"), ("6", "M", "T", at[5], 5000, "x"), (None, "N", "T", at[0], 5000, "x")]
    plays += [(None, "N", "T", at[0], 5000, "x"), ("7", "O", "T", at[0], 5000, "x"), ("8", "O", "T", at[0], 999, "x"), ("9", " ", "T", at[0], 5000, "x")]
    write_plays(spark, tmp_path, plays)
    assert [tuple(r) for r in concurrent_plays_audit(spark, str(tmp_path)).collect()] == [("L", 4, 3, 2)]
