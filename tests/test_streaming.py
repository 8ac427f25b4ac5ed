"""Streaming jobs: restarts neither lose nor repeat rows, late plays clear engagements."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from cadence.plans.profiling import engagements_without_prior_stream_rows
from cadence.plans.staging import stage_stream_events
from cadence.sources import Sources
from cadence.sources.schemas import ENGAGEMENT_EVENTS, STREAM_EVENTS
from cadence.streaming.jobs import run_engagement_audit, run_hourly_platform, run_play_dedup, run_staged_plays


def _drop_files(spark, df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` separate Parquet files into the watched folder."""
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_staged_plays_survive_restart(spark, sf0001):
    plays = Sources(spark, sf0001).stream_events
    work = tempfile.mkdtemp(prefix="stream-stage-")
    halves = plays.randomSplit([1.0, 1.0], seed=3)
    _drop_files(spark, halves[0], f"{work}/in", 2)
    run_staged_plays(spark, f"{work}/in/*", f"{work}/sink", f"{work}/ck")
    _drop_files(spark, halves[1], f"{work}/in", 2, start=10)
    out = run_staged_plays(spark, f"{work}/in/*", f"{work}/sink", f"{work}/ck")
    out = run_staged_plays(spark, f"{work}/in/*", f"{work}/sink", f"{work}/ck")
    assert _rows(out) == _rows(stage_stream_events(plays))


def test_dedup_stream_keeps_one_row_per_id(spark, sf0001):
    plays = Sources(spark, sf0001).stream_events
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    _drop_files(spark, plays, f"{work}/in", 2)
    run_play_dedup(spark, f"{work}/in/*", f"{work}/sink", f"{work}/ck")
    _drop_files(spark, plays, f"{work}/in", 2, start=10)
    out = run_play_dedup(spark, f"{work}/in/*", f"{work}/sink", f"{work}/ck")
    ids = out.where(F.col("stream_id").isNotNull())
    assert ids.count() == ids.select("stream_id").distinct().count()
    assert ids.select("stream_id").distinct().count() == plays.select("stream_id").where("stream_id is not null").distinct().count()
    assert out.where(F.col("stream_id").isNull()).count() == 2 * plays.where(F.col("stream_id").isNull()).count()
    assert ids.exceptAll(plays).count() == 0


def test_hourly_counts_include_late_rows(spark, sf0001):
    plays = Sources(spark, sf0001).stream_events
    work = tempfile.mkdtemp(prefix="stream-hourly-")
    recent, late = plays.randomSplit([3.0, 1.0], seed=11)
    _drop_files(spark, recent, f"{work}/in", 2)
    run_hourly_platform(spark, f"{work}/in/*", "hourly_check", f"{work}/ck")
    _drop_files(spark, late, f"{work}/in", 1, start=10)
    out = run_hourly_platform(spark, f"{work}/in/*", "hourly_check", f"{work}/ck")
    expected = (
        plays.where(F.col("stream_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "stream_timestamp").alias("h"), F.trim("streaming_platform").alias("p"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ms_played").alias("ms"))
    )
    got = out.select(F.col("window_start").alias("h"), F.col("streaming_platform").alias("p"), F.col("plays").alias("n"), F.col("total_ms_played").alias("ms"))
    assert _rows(got) == _rows(expected.select("h", "p", "n", "ms"))


def test_engagement_audit_with_late_plays(spark):
    # made up for the test: the clearing play of E1 arrives after its engagement
    t = dt.datetime
    plays = spark.createDataFrame(
        [("S1", "L1", "T1", t(2026, 1, 1, 10), 1000, "a", "US", "search", "mobile")], STREAM_EVENTS
    )
    late_play = spark.createDataFrame(
        [("S2", "L2", "T1", t(2026, 1, 1, 9), 1000, "a", "US", "search", "mobile")], STREAM_EVENTS
    )
    actions = spark.createDataFrame(
        [
            ("E1", "L2", "T1", t(2026, 1, 1, 9, 30), "save"),
            ("E2", "L1", "T1", t(2026, 1, 1, 10), "save"),
            ("E3", "L1", "T1", t(2026, 1, 1, 9), "share"),
            ("E4", None, "T1", t(2026, 1, 1, 9), "share"),
            ("E5", "L3", "T1", None, "share"),
        ],
        ENGAGEMENT_EVENTS,
    )
    work = tempfile.mkdtemp(prefix="stream-audit-")
    actions.coalesce(1).write.parquet(f"{work}/eng/p0")
    plays.coalesce(1).write.parquet(f"{work}/plays/p0")
    first = run_engagement_audit(spark, f"{work}/plays/*", f"{work}/eng/*", f"{work}/state")
    assert sorted(r.engagement_id for r in first.collect()) == ["E1", "E3", "E4", "E5"]
    late_play.coalesce(1).write.parquet(f"{work}/plays/p1")
    second = run_engagement_audit(spark, f"{work}/plays/*", f"{work}/eng/*", f"{work}/state")
    assert sorted(r.engagement_id for r in second.collect()) == ["E3", "E4", "E5"]
    # what has arrived is kept in the logs; no task holds it as the state of a stream
    assert not list(Path(work).glob("state/checkpoint-*/state"))


def test_engagement_audit_matches_batch(spark, sf0001):
    src = Sources(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-audit-")
    _drop_files(spark, src.engagement_events, f"{work}/eng", 2)
    _drop_files(spark, src.stream_events, f"{work}/plays", 3)
    out = run_engagement_audit(spark, f"{work}/plays/*", f"{work}/eng/*", f"{work}/state", max_files_per_trigger=1)
    assert _rows(out) == _rows(engagements_without_prior_stream_rows(src))
