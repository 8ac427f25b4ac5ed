"""SimHash groups and repeated lines against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cadence.llm import simhash
from cadence.llm.components import components
from cadence.llm.lines import BANDS, ROWS, SHINGLE, _close_lines, _tree_of_close, line_bands, line_links, slot_marks, without_repeated_lines
from cadence.llm.simhash import block_masks, close_links, near_duplicates, without_near_duplicates
from rows import SCHEMA, frame, made_documents


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rows = made_documents(3, 120)
    r = random.Random(4)
    for i in range(1000, 1060):  # near copies: one word changed in a long text
        words = rows[68][1].split()
        words[r.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), *rows[0][2:]))
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows}
    close = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups_of(prints, close)
    found = near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(d, f, c) for d, f, c in found} == {(d, f"{prints[d]:016x}", expected[d]) for d in prints}


def test_links_are_joined_apart_from_the_step_that_finds_them(spark, monkeypatch):
    """Two Python steps in one task would take two workers, with the memory of both."""
    given = []
    monkeypatch.setattr(simhash, "components", lambda links: given.append(links) or components(links))
    assert near_duplicates(frame(spark, made_documents(3, 20))).count() == len(made_documents(3, 20))
    assert "MapInArrow" not in given[0]._jdf.queryExecution().toString()


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, ids shared by different texts, and missing ids."""
    r = random.Random(9)
    one, two, three, four = (" ".join(str(r.random()) for _ in range(30)) for _ in range(4))
    pairs = [(1, one), (1, one), (2, one), (1, two), (3, two), (None, three), (None, three), (None, four), (4, four), (None, one)]
    docs = frame(spark, [(i, t, *made_documents()[0][2:]) for i, t in pairs])
    found = without_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((x["text"], x["doc_id"]) for x in found.collect()) == sorted([(one, 1), (two, 1), (three, None), (four, 4)])


def test_blocks_meet_for_every_close_pair():
    r = random.Random(1)
    masks = [m & (1 << 64) - 1 for m in block_masks(4)]
    for _ in range(2000):
        flips = sum(1 << b for b in r.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)


def test_close_links_connect_what_is_close():
    r = random.Random(2)
    base = [r.getrandbits(64) for _ in range(4)]
    values = sorted({b ^ sum(1 << k for k in r.sample(range(64), r.randrange(7))) for b in base for _ in range(60)})
    links = close_links(np.array(values, np.uint64), 4)
    close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4]
    assert groups_of(values, links) == groups_of(values, close)
    assert len(links) < len(values)


def test_components_match_union_find(spark):
    r = random.Random(3)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1100)] + [(7, 7), (None, 3)]
    expected = groups_of({n for e in edges if None not in e and e[0] != e[1] for n in e}, [e for e in edges if None not in e])
    found = components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_components_across_many_tasks(spark):
    """A long chain and a hub, read by so many tasks that none sees a whole component."""
    r = random.Random(5)
    edges = [(i, i + 1) for i in range(1000)] + [(5000, 5000 + i) for i in range(1, 1000)] + [(7, 7), (None, 3), (8000, 8001)]
    r.shuffle(edges)
    split = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in split}
    try:
        for k, v in split.items():
            spark.conf.set(k, v)
        found = components(spark.createDataFrame(edges, "x long, y long").repartition(12)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1001)] + [(i, 5000) for i in range(5000, 6000)] + [(8000, 8000), (8001, 8000)]


def jaccard(a: str, b: str) -> float:
    """Similarity of the sets of character shingles of two lines."""
    one, two = ({t[i : i + SHINGLE] for i in range(max(1, len(t) - SHINGLE + 1))} for t in (a, b))
    return len(one & two) / len(one | two)


def test_repeated_lines_match_brute_force(spark):
    """One line of each component of similar lines stays; the rest of every text is untouched."""
    r = random.Random(6)
    stem = ["".join(r.choice("abcdefghij ") for _ in range(size)).strip() for size in [120] * 25 + [40, 50, 60, 70, 80] * 3]
    rows, template = [], made_documents()[0]
    for i in range(80):
        lines = []
        for _ in range(r.randrange(1, 6)):
            line = list(r.choice(stem))
            for _ in range(r.choice([0, 0, 1, 2])):
                line[r.randrange(len(line))] = r.choice("xyz")
            lines.append("".join(line) if r.random() < 0.8 else r.choice(["", " ", "short", f"only here {r.random()}"]))
        rows.append((i, "\n".join(lines), *template[2:]))
    rows += [(500, None, *template[2:]), (501, "", *template[2:])]

    places = [(i, k, x) for i, t, *_ in rows for k, x in enumerate((t or "").split("\n")) if x.strip()]
    texts = sorted({x for _, _, x in places})
    group = groups_of(texts, [(a, b) for a, b in combinations(texts, 2) if min(map(len, (a, b))) >= SHINGLE and jaccard(a, b) >= 0.8])
    first = {}
    for i, k, x in places:
        first.setdefault(group[x], (i, k))
    expected = {
        i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if not x.strip() or first[group[x]] == (i, k))
        for i, t, *_ in rows
    }
    docs = frame(spark, rows)
    found = without_repeated_lines(docs)
    assert found.columns == docs.columns and found.schema == docs.schema
    assert {row["doc_id"]: row["text"] for row in found.collect()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in found.collect() if row["text"] != dict((x[0], x[1]) for x in rows)[row["doc_id"]])


def test_short_lines_with_one_changed_character_are_similar(spark):
    """The notices are made up for this test."""
    notices = ["Copyright 2019 by the Example Press, all rights are reserved", "Read more about this topic in our weekly letter to subscribers of news"]
    changed = [x[:30] + "#" + x[31:] for x in notices]
    rows = [(i, x, *made_documents()[0][2:]) for i, x in enumerate(notices + changed)]
    found = {x["doc_id"]: x["text"] for x in without_repeated_lines(frame(spark, rows)).collect()}
    assert found == {0: notices[0], 1: notices[1], 2: "", 3: ""}


def test_variants_of_one_template_leave_one_line(spark):
    """Most variants are only similar to their template, not to each other."""
    r = random.Random(7)
    rows, template = [], made_documents()[0]
    for k in range(3):
        stem = "".join(r.choice("abcdefghij ") for _ in range(120)).strip()
        variants = [stem] + [stem[:i] + "XYZ"[k] + stem[i + 1 :] for i in range(len(stem))]
        r.shuffle(variants)
        rows += [(1000 * k + i, x, *template[2:]) for i, x in enumerate(variants)]
    found = without_repeated_lines(frame(spark, rows)).where("text != ''").select("doc_id").collect()
    assert sorted(x["doc_id"] for x in found) == [0, 1000, 2000]


def test_many_lines_alike_but_under_the_threshold(spark):
    """3,000 lines share half their text. None is similar to another, and no pair of them may cost a comparison of texts."""
    r = random.Random(8)
    common = "".join(r.choice("abcdefghij ") for _ in range(60)).strip()
    rows = [(i, common + "".join(r.choice("klmnopqrst") for _ in range(40)), *made_documents()[0][2:]) for i in range(3000)]
    found = without_repeated_lines(frame(spark, rows))
    assert found.where("text = ''").count() == 0


def test_small_families_are_compared_whole():
    r = random.Random(11)
    for _ in range(200):
        stem = r.sample(range(200), 40)
        sets = [np.array(sorted({*r.sample(stem, r.randrange(30, 41)), *r.sample(range(200), 3)})) for _ in range(r.randrange(2, 12))]
        pairs = [[i, j] for i, j in combinations(range(len(sets)), 2) if 100 * len({*sets[i]} & {*sets[j]}) >= 80 * len({*sets[i]} | {*sets[j]})]
        assert line_links(sets, 80) == pairs


def test_similar_lines_share_a_band():
    """At least 99 % of the pairs of similarity 0.8 to 0.87 meet."""
    r = random.Random(10)
    pairs = []
    while len(pairs) < 1500:
        line = "".join(r.choice("abcdefghijklmnop ") for _ in range(r.randrange(30, 300)))
        at = r.randrange(len(line) - 1)
        other = line[:at] + "#" * r.randrange(1, max(2, len(line) // 12)) + line[at + 1 :]
        if 0.8 <= jaccard(line, other) < 0.87:
            pairs.append((line, other))
    one, two = (line_bands([p[k] for p in pairs])[1] for k in (0, 1))
    assert (one == two).any(axis=1).mean() >= 0.99


@pytest.mark.parametrize("job", [near_duplicates, without_repeated_lines])
def test_odd_and_empty_tables(spark, job):
    rows = made_documents(8, 5) + [(None, "null id", *made_documents()[0][2:]), (None, None, *made_documents()[0][2:])]
    assert job(frame(spark, rows)).count() == len(rows)
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lines_that_meet_by_chance_are_not_compared():
    """Lines of one vocabulary often share a band. Only those with close marks get as far as their texts."""
    r = random.Random(12)
    stems = ["".join(r.choice("abcdefghijklmnop ") for _ in range(120)) for _ in range(300)]
    copies = [x[:60] + "#" + x[61:] for x in stems[:20]]
    size, marks, more = line_bands(stems + copies)[0]
    found = _close_lines(np.stack([np.full(320, 7), size, np.arange(320), marks, more]), None)
    groups = {}
    for name, line in zip(found[0].tolist(), found[2].tolist()):
        groups.setdefault(name, []).append(line)
    assert sorted(groups.values()) == [[i, 300 + i] for i in range(20)]
    links = _tree_of_close(np.stack([marks, more]))
    assert sorted(map(sorted, links.T.tolist())) == [[i, 300 + i] for i in range(20)]


def test_a_very_large_band_is_not_connected_by_chance():
    """Made-up signatures: 3,000 lines that share one band and a twelfth of the other slots, and near copies of 100 of them."""
    table = np.random.default_rng(6).integers(1, 13, (3000, BANDS * ROWS), np.uint64)
    table = table * np.uint64(977) + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(20))
    table[:, :ROWS] = 1
    copies = table[:100].copy()
    copies[:, -8:] += np.uint64(1000)  # a fifth of the slots differ
    marks = slot_marks(np.concatenate([table, copies]))
    number = np.arange(marks.shape[1])
    found = _close_lines(np.stack([np.full(len(number), 7), np.full(len(number), 200), number, *marks]), None)
    family = dict(zip(found[2].tolist(), found[0].tolist()))
    assert all(family[k] == family[3000 + k] for k in range(100))
    assert np.unique(found[0], return_counts=True)[1].max() < 100
