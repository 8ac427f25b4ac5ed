"""A tiny hand-made set of the five raw tables with the defects the jobs must handle.

All rows are made up for the tests. Spaces inside strings matter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cadence.sources.schemas import SOURCE_SCHEMAS

D = dt.date
T = dt.datetime

ARTISTS = [
    ("A1", "  mary-jane o'neil ", "Indie Pop", D(2020, 1, 10), "active"),
    ("A2", "DJ K.O.", " pop punk ", D(2021, 5, 1), " Inactive "),
    (" A2", "echo", "polka", D(2022, 2, 2), "paused"),
    ("A3", "  ", None, None, None),
    (" ", "nova", "Alternative R&B", D(2019, 3, 3), "active"),
    (None, None, "alternative", D(2023, 4, 4), "active"),
]

TRACKS = [
    ("T1", "A1", " Dawn ", 200000, D(2026, 1, 10)),
    ("T2", "A2", "Dusk", 60300, D(2026, 2, 1)),
    ("T3", " A1", "Dusk", 0, D(2026, 3, 1)),
    ("T4", "A9", "", None, None),
    ("T5", "A9", "Noon", -600, D(2026, 4, 1)),
    ("T6", None, None, 240300, D(2026, 5, 1)),
]

STREAM_EVENTS = [
    ("S1", "L1", "T1", T(2026, 1, 9, 23, 59, 59), 200000, "Alpha", "US", "search", "mobile"),
    ("S2", "L1", "T1", T(2026, 1, 10, 0, 0, 0), 201000, " Alpha", None, "SEARCH", "mobile"),
    ("S3", "L2", "T1", T(2026, 1, 11, 12, 0, 0), 205000, "Beta", "DE", "user_playlist", None),
    ("S4", "L2", "T2", T(2026, 2, 2, 8, 0, 0), 70301, "Beta", " ", " USER_PLAYLIST", "desktop"),
    ("S5", "L3", "T9", T(2026, 12, 1, 0, 0, 0), 999999, "Beta", "US", "search", "mobile"),
    ("S5", None, None, None, None, None, "US", None, "mobile"),
]

ENGAGEMENT_EVENTS = [
    ("E1", "L1", "T1", T(2026, 1, 9, 23, 59, 59), "save"),
    ("E2", "L2", "T1", T(2026, 1, 11, 11, 59, 59), "share"),
    ("E3", "L2", "T2", T(2026, 2, 3, 0, 0, 0), "playlist_add"),
    ("E4", "L2", "T2", T(2026, 2, 3, 0, 0, 0), "playlist_add"),
    ("E5", None, "T9", None, "save"),
    ("E6", None, "T9", None, "save"),
]

MARKETING_CAMPAIGNS = [
    ("C9", "A1", "one", "social", D(2026, 7, 1), D(2026, 7, 31), Decimal("100.00")),
    ("C10", "A1", "two", "social", D(2026, 7, 31), D(2026, 8, 15), Decimal("0.00")),
    ("C3", "A1", "three", "radio", D(2026, 8, 15), D(2026, 8, 20), Decimal("50.02")),
    ("C4", "A9", " ", "social", D(2026, 8, 16), D(2026, 9, 1), Decimal("-10.00")),
    ("C5", "A2", "five", None, D(2026, 6, 10), D(2026, 6, 1), None),
]

TABLES = {
    "artists": ARTISTS,
    "tracks": TRACKS,
    "stream_events": STREAM_EVENTS,
    "engagement_events": ENGAGEMENT_EVENTS,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
}


def write_tables(spark, root: str, tables: dict | None = None) -> str:
    """Write the tables as ``<root>/<name>.parquet`` folders and return ``root``."""
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
