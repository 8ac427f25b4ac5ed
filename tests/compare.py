"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCES = ("artists", "tracks", "stream_events", "engagement_events", "marketing_campaigns")


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, sql: str, root: str, check_order_by: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(sql, root)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = norm_rows(actual), norm_rows(expected)
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}; missing {missing}; extra {extra}")
    if check_order_by:
        idx = [cols.index(c) for c in check_order_by]
        assert [tuple(r[i] for i in idx) for r in a] == [tuple(r[i] for i in idx) for r in e]
