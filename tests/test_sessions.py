"""Listening sessions don't depend on the order in which plays arrive, on restarts or on folding."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from cadence.sources import SOURCE_SCHEMAS, Sources
from cadence.streaming.sessions import fold_sessions, follow_sessions, listening_sessions, listening_sessions_stream

T = dt.datetime
GAP = dt.timedelta(minutes=30)


def plain_sessions(plays) -> list[tuple]:
    """The same by a loop over each listener's plays in order of time."""
    found = []
    usable = [p for p in plays if p["stream_timestamp"] is not None and (p["listener_id"] or "").strip(" ")]
    for play in sorted(usable, key=lambda p: (p["listener_id"], p["stream_timestamp"])):
        who, at = play["listener_id"], play["stream_timestamp"]
        if not found or found[-1][0] != who or at - found[-1][2] > GAP:
            found.append([who, at, at, []])
        found[-1][2] = at
        found[-1][3].append(play)
    rows = []
    for who, start, end, own in found:
        lengths = [p["ms_played"] for p in own if p["ms_played"] is not None]
        tracks = {p["track_id"] for p in own} - {None}
        rows.append((who, start, end, len(own), len(tracks), sum(lengths) if lengths else None))
    return rows


def made_up_plays() -> list[tuple]:
    """A listener who plays across two midnights, gaps of exactly half an hour, repeats, and missing values."""
    steady = [("steady", f"T{i % 7}", T(2026, 1, 1, 20) + i * dt.timedelta(minutes=29), 1000) for i in range(80)]
    exact = [("exact", "T1", T(2026, 1, 1, 23, 45) + i * GAP, None) for i in range(3)] + [("exact", None, T(2026, 1, 2, 1, 15, 0, 1), None)]
    odd = [("twice", "T1", T(2026, 1, 1), 5)] * 2 + [(" ", "T1", T(2026, 1, 1), 5), (None, "T1", T(2026, 1, 1), 5), ("twice", "T1", None, 5)]
    padded = [("twice ", "T2", T(2026, 1, 1), 5)]
    return [(str(i), who, track, at, ms, "a", "US", "search", "web") for i, (who, track, at, ms) in enumerate(steady + exact + odd + padded)]


def test_any_order_of_arrival_with_restarts_and_folding(spark):
    plays = made_up_plays()
    expected = plain_sessions(spark.createDataFrame(plays, SOURCE_SCHEMAS["stream_events"]).collect())
    assert [r[0] for r in expected].count("exact") == 2 and [r[0] for r in expected].count("steady") == 1
    random.Random(5).shuffle(plays)
    work = tempfile.mkdtemp(prefix="sessions-")
    for i in range(4):
        spark.createDataFrame(plays[i::4], SOURCE_SCHEMAS["stream_events"]).coalesce(1).write.parquet(f"{work}/in/part-{i}")
        follow_sessions(spark, f"{work}/in/*", f"{work}/state").awaitTermination()
        if i == 1:
            assert fold_sessions(spark, f"{work}/state") and not fold_sessions(spark, f"{work}/state")
    assert sorted(tuple(r) for r in listening_sessions(spark, f"{work}/state").collect()) == sorted(expected)
    fold_sessions(spark, f"{work}/state")
    assert sorted(tuple(r) for r in listening_sessions(spark, f"{work}/state").collect()) == sorted(expected)


def test_folded_pieces_are_not_merged_again(spark):
    plays = spark.createDataFrame(made_up_plays(), SOURCE_SCHEMAS["stream_events"])
    work = tempfile.mkdtemp(prefix="sessions-")
    found = []
    for part in range(2):
        plays.coalesce(1).write.parquet(f"{work}/in/part-{part}")
        follow_sessions(spark, f"{work}/in/*", f"{work}/state").awaitTermination()
        for folded in (False, True):
            assert not folded or fold_sessions(spark, f"{work}/state")
            sessions = listening_sessions(spark, f"{work}/state")
            # Merging collects the pieces' tracks.
            assert ("collect_list" in sessions._jdf.queryExecution().optimizedPlan().toString()) is not folded
            found.append(sorted(map(tuple, sessions.collect())))
    assert found[0] == found[1] == sorted(plain_sessions(plays.collect()))
    assert found[2] == found[3] == sorted(plain_sessions(plays.union(plays).collect()))


def test_runs_at_an_interval_until_stopped(spark):
    plays = spark.createDataFrame(made_up_plays(), SOURCE_SCHEMAS["stream_events"])
    work = tempfile.mkdtemp(prefix="sessions-")
    plays.coalesce(1).write.parquet(f"{work}/in/part-0")
    query = follow_sessions(spark, f"{work}/in/*", f"{work}/state", every="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert listening_sessions(spark, f"{work}/state").count() == len(plain_sessions(plays.collect()))


def test_sessions_of_odd_rows(spark, odd_dir):
    found = listening_sessions_stream(spark, odd_dir)
    key = str
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_sessions(Sources(spark, odd_dir).stream_events.collect()), key=key)
