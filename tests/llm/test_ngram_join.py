"""Groups of similar n-gram sets against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cadence.llm.ngram_join import least_common, ngram_duplicates, prefix_size, sample_size
from cadence.llm.prefix_tree import similar_links
from rows import SCHEMA, frame, made_documents
from test_duplicates import groups_of


def plain_set(text: str | None, length: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def near_copies(seed: int) -> list[tuple]:
    """Families of texts of 5 to 120 words with up to eight words changed, beside unrelated rows."""
    r = random.Random(seed)
    rows = made_documents(seed, 60)
    for family in range(8):
        stem = [f"w{r.randrange(500)}" for _ in range(r.choice([5, 12, 40, 80, 120]))]
        for i in range(30):
            words = list(stem)
            for _ in range(r.randrange(9)):
                words[r.randrange(len(words))] = r.choice(["changed", f"w{r.randrange(500)}"])
            rows.append((1000 * (family + 1) - i, " ".join(words), *rows[0][2:]))
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_groups_match_brute_force(spark, block):
    """With a small block, families are dealt out over many tasks."""
    rows = near_copies(block % 97)
    sets = {row[0]: plain_set(row[1], 4) for row in rows}
    expected = groups_of(sets, [(a, b) for a, b in combinations(sorted(sets), 2) if similar(sets[a], sets[b], 85)])
    found = ngram_duplicates(frame(spark, rows), length=4, percent=85, block=block).collect()
    assert len(found) == len(rows)
    assert {(d, n, c) for d, n, c in found} == {(d, len(s), expected[d]) for d, s in sets.items()}


def test_similar_sets_share_an_ngram_of_their_prefixes():
    r = random.Random(1)
    rarity = {g: r.random() for g in range(400)}
    for _ in range(3000):
        one = set(r.sample(range(400), r.randrange(1, 120)))
        two = (one - set(r.sample(sorted(one), r.randrange(len(one) // 6 + 1)))) | set(r.sample(range(400), r.randrange(len(one) // 8 + 1)))
        if similar(frozenset(one), frozenset(two), 85):
            listed = [sorted(s)[: sample_size(len(s), 85)] for s in (one, two)]
            rare = [set(sorted(x, key=rarity.get)[: prefix_size(len(s), 85)]) for x, s in zip(listed, (one, two))]
            assert rare[0] & rare[1] and min(len(one), len(two)) >= least_common(max(len(one), len(two)), 85)


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_prefix_tree_links_connect_what_is_similar(percent):
    r = random.Random(percent)
    for _ in range(60):
        stems = [r.sample(range(900), r.randrange(1, 60)) for _ in range(3)]
        sets = {frozenset(r.sample(s, len(s) - r.randrange(len(s) // 9 + 1)) + r.sample(range(900), r.randrange(4))) for s in stems * 15}
        sets = sorted(map(sorted, sets))
        pairs = {(a, b) for a, b in combinations(range(len(sets)), 2) if similar(frozenset(sets[a]), frozenset(sets[b]), percent)}
        links = similar_links([np.array(s) for s in sets], percent)
        assert {tuple(sorted(p)) for p in links} <= pairs and len(links) < len(sets)
        assert groups_of(range(len(sets)), links) == groups_of(range(len(sets)), pairs)


def test_many_sets_alike_but_under_the_threshold_are_left_early():
    """4,000 texts with half their n-grams in common would be eight million pairs."""
    numbers = np.random.default_rng(3)
    common = np.arange(200)
    assert similar_links([np.append(common, np.sort(numbers.integers(1000, 1 << 60, 200))) for _ in range(4000)], 85) == []


def test_odd_and_empty_tables(spark):
    template = made_documents()[0][2:]
    long = " ".join(str(i) for i in range(60_000))
    rows = [(None, "one two", *template), (None, "One\ttwo", *template), (3, None, *template), (4, " \n", *template), (None, "", *template)]
    rows += [(7, long, *template), (6, long + " end", *template), (8, "one two", *template), (8, "another text", *template)]
    found = ngram_duplicates(frame(spark, rows), length=4, percent=85).collect()
    expected = [(None, 1, 8), (None, 1, 8), (8, 1, 8), (8, 1, 8), (3, 0, 3), (4, 0, 4), (None, 0, None), (7, 59_997, 6), (6, 59_998, 6)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert ngram_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
