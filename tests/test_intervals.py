"""Date-interval operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from cadence.operators.intervals import interval_clusters, overlapping_pairs, sums_over_day_ranges

D = dt.date


def test_sums_over_day_ranges_matches_brute_force(spark):
    # made up for the test: two keys, overlapping, inverted, empty and NULL spans
    ranges = [
        ("a", D(2026, 1, 1), D(2026, 1, 3), D(2025, 12, 29), D(2025, 12, 31)),
        ("a", D(2026, 1, 1), D(2026, 1, 3), D(2025, 12, 29), D(2025, 12, 31)),
        ("a", D(2026, 1, 5), D(2026, 1, 2), D(2026, 1, 1), D(2026, 1, 1)),
        ("b", D(2026, 1, 2), D(2026, 1, 2), None, D(2026, 1, 1)),
        ("c", D(2026, 1, 1), D(2026, 1, 9), D(2025, 12, 1), D(2025, 12, 2)),
    ]
    daily = [("a", D(2025, 12, 30), 4), ("a", D(2026, 1, 1), 1), ("a", D(2026, 1, 3), 2), ("a", D(2026, 1, 4), 9),
             ("b", D(2026, 1, 2), 5), ("b", D(2026, 1, 1), 7)]
    r = spark.createDataFrame(ranges, "k string, s1 date, e1 date, s2 date, e2 date")
    d = spark.createDataFrame(daily, "k string, day date, v long")
    got = sums_over_day_ranges(r, ["k"], [("s1", "e1", "x"), ("s2", "e2", "y")], d, "day", "v").collect()

    def total(k, s, e):
        if s is None or e is None:
            return 0
        return sum(v for dk, day, v in daily if dk == k and s <= day <= e)

    expected = {(k, s1, e1, s2, e2, total(k, s1, e1), total(k, s2, e2)) for k, s1, e1, s2, e2 in ranges}
    assert Counter(map(tuple, got)) == Counter(expected)


def test_clusters_and_pairs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        start = D(2026, 1, 1) + dt.timedelta(days=rng.randrange(90))
        rows.append((rng.choice(["a", "b"]), f"c{i:02d}", start, start + dt.timedelta(days=rng.randrange(20))))
    df = spark.createDataFrame(rows, "k string, id string, s date, e date")

    pairs = overlapping_pairs(df, ["k"], "id", "s", "e").select("a_id", "b_id").collect()
    expected_pairs = {
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]
    }
    assert Counter(map(tuple, pairs)) == Counter(expected_pairs)

    got = {(r.k, r.cluster_start, r.cluster_end, r.row_count) for r in interval_clusters(df, ["k"], "s", "e").collect()}
    expected = set()
    for key in ("a", "b"):
        spans = sorted((s, e) for k, _, s, e in rows if k == key)
        cur_s, cur_e, n = None, None, 0
        for s, e in spans:
            if cur_s is not None and s <= cur_e:
                cur_e, n = max(cur_e, e), n + 1
            else:
                if cur_s is not None:
                    expected.add((key, cur_s, cur_e, n))
                cur_s, cur_e, n = s, e, 1
        expected.add((key, cur_s, cur_e, n))
    assert got == expected


def test_long_ranges_are_not_spelt_out(spark):
    """Ranges over thousands of years cost no more than short ones, and no expanded table is sent to every task."""
    first, last = dt.date(1, 1, 2), dt.date(9999, 12, 31)
    ranges = spark.createDataFrame([("a", first, last), ("a", first, dt.date(2026, 1, 1)), (None, first, last)], "k string, s date, e date")
    daily = spark.createDataFrame([("a", dt.date(2026, 1, d), d) for d in (1, 2, 3)] + [("a", None, 100), (None, first, 7)], "k string, day date, v bigint")
    sums = sums_over_day_ranges(ranges, ["k"], [("s", "e", "x")], daily, "day", "v")
    plan = sums._jdf.queryExecution().toString()
    assert "sequence(" not in plan and "BroadcastHashJoin" not in plan
    assert {tuple(r) for r in sums.collect()} == {("a", first, last, 6), ("a", first, dt.date(2026, 1, 1), 1), (None, first, last, 0)}
