"""Loading and storing: seed loading keeps every defect, stored tables replace, merges match brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cadence.operators.checks import DataTestFailure
from cadence.plans.quality import require_passing_suite
from cadence.sources import SOURCE_SCHEMAS

# Made up for the test: a hand-written artists seed with quotes, commas, a line
# break, tabs, no-break spaces, blank versus NULL, a NULL-marker look-alike and
# non-Latin text.
ARTISTS_SEED = (
    '"artist_id","artist_name","genre","signed_date","artist_status"\n'
    '"A1","  mary-jane o\'neil ","Indie Pop","2020-01-10","active"\n'
    '"A""7","a, ""quoted""\nname","\tpop\u00a0",\\N,""\n'
    '" ","","  ","2019-03-03","\\n"\n'
    '\\N,"Ærø ünïcode 東京",\\N,\\N,\\N\n'
)
ARTISTS_EXPECTED = [
    ("A1", "  mary-jane o'neil ", "Indie Pop", dt.date(2020, 1, 10), "active"),
    ('A"7', 'a, "quoted"\nname', "\tpop\u00a0", None, ""),
    (" ", "", "  ", dt.date(2019, 3, 3), "\\n"),
    (None, "Ærø ünïcode 東京", None, None, None),
]


# Made up for the test: keyed rows with repeats inside and across batches and NULL keys.
SCHEMA = "k string, v int, _order long"
ROWS = [("a", 1, 0), ("b", 2, 1), ("a", 3, 2), (None, 4, 3), ("c", 5, 4), ("b", 6, 5), (None, 7, 6), ("a", 8, 7)]


def brute_force_merge(rows):
    last, unkeyed = {}, []
    for k, v, _ in sorted(rows, key=lambda r: r[2]):
        if k is None:
            unkeyed.append((k, v))
        else:
            last[k] = (k, v)
    return sorted(map(repr, list(last.values()) + unkeyed))


def test_suite_signals_failure_only_when_a_test_fails(spark, tmp_path):
    """The tables are made up for the test: one clean set, and the same with an unknown status."""
    def write(folder, status):
        spark.createDataFrame([("A1", "Name", "Pop", dt.date(2020, 1, 1), status)], SOURCE_SCHEMAS["artists"]).write.parquet(f"{folder}/artists.parquet")
        spark.createDataFrame([("T1", "A1", "Song", 1000, dt.date(2020, 1, 1))], SOURCE_SCHEMAS["tracks"]).write.parquet(f"{folder}/tracks.parquet")

    write(tmp_path / "good", "active")
    write(tmp_path / "bad", "paused")
    assert require_passing_suite(spark, str(tmp_path / "good"), str(tmp_path / "report1")).count() == 17
    with pytest.raises(DataTestFailure, match="artist_status"):
        require_passing_suite(spark, str(tmp_path / "bad"), str(tmp_path / "report2"))
    assert spark.read.parquet(str(tmp_path / "report2")).where("NOT passed").count() == 1
