"""Overlapping groups against a brute-force version on small made-up rows."""

from __future__ import annotations

import random

import pytest

from cadence.operators import overlap


@pytest.mark.parametrize("block_rows", [20, 100_000])
def test_most_overlapping_matches_brute_force(spark, block_rows):
    # made up for the test: many ties, one member of every group, groups of one member
    rng = random.Random(5)
    rows = {(f"g{rng.randrange(40)}", f"m{rng.randrange(60)}") for _ in range(400)}
    rows |= {(f"g{k}", "all") for k in range(50)} | {("alone", "one")}
    members: dict[str, set[str]] = {}
    for group, member in rows:
        members.setdefault(group, set()).add(member)
    expected = set()
    for group, own in members.items():
        others = [(len(own & m) / len(own | m), len(own & m), name) for name, m in members.items() if name != group and own & m]
        others.sort(key=lambda o: (-o[0], -o[1], o[2]))
        expected |= {(group, k, name, shared, similarity) for k, (similarity, shared, name) in enumerate(others[:4], 1)}

    df = spark.createDataFrame(sorted(rows), "g string, m string")
    got = [tuple(r) for r in overlap.most_overlapping(df, "g", "m", 4, block_rows).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_groups_that_all_tie_keep_the_first_by_name(spark):
    # made up for the test: one member of 3000 groups, so 4.5 million equal pairs
    df = spark.range(10_000, 13_000).selectExpr("cast(id as string) as g", "'all' as m")
    got = overlap.most_overlapping(df, "g", "m", 2).collect()
    assert len(got) == 6000
    assert {r["other"] for r in got} == {"10000", "10001", "10002"}


def test_rows_without_a_member_or_a_group(spark):
    # made up for the test: a missing member is one of its group's, and shared with no one
    rows = [("a", "x"), ("a", None), ("b", "x"), ("b", None), (None, "x"), ("c", "alone")]
    got = overlap.most_overlapping(spark.createDataFrame(rows, "g string, m string"), "g", "m", 3, block_rows=1)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "b", 1, 1 / 3), ("b", 1, "a", 1, 1 / 3)]
    assert overlap.most_overlapping(spark.createDataFrame([], "g string, m string"), "g", "m", 3).count() == 0


def test_lists_of_members_hold_only_numbers(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x")], "g string, m string")
    plan = overlap.most_overlapping(df, "g", "m", 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list(number#" in plan and "struct(number" not in plan
