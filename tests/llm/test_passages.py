"""Repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm.decontamination import contaminated_words
from cadence.llm.jobs import table
from cadence.llm import passages
from cadence.llm.passages import without_repeated_passages
from rows import SCHEMA, frame, made_documents


def removed_words(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    found = []
    for words in split:
        cut = {k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(i, i + window)}
        found.append((len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)))
    return found


@pytest.mark.parametrize("window", [3, 12, 35])
def test_repeated_passages_match_brute_force(spark, window):
    rows = made_documents(window)
    expected = Counter((r[0], *f) for r, f in zip(rows, removed_words([r[1] for r in rows], window)))
    docs = frame(spark, rows).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert Counter(map(tuple, without_repeated_passages(docs, window).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_windows_around_a_common_phrase_are_dealt_out(spark, monkeypatch):
    """No task has to remember all the surroundings of a phrase that many documents share."""
    r = random.Random(3)
    phrase = " ".join(f"common{k}" for k in range(20))
    texts = [" ".join([*(str(r.random()) for _ in range(20)), phrase, *(str(r.random()) for _ in range(20))]) for _ in range(300)]
    texts += [texts[0] + " end", "start " + texts[1]]
    docs = frame(spark, [(i, t, *made_documents()[0][2:]) for i, t in enumerate(texts)]).repartition(3)

    def largest_group():
        windows = passages._anchored_windows(35, passages.crowded_anchors(docs, 35))
        dealt = docs.select("doc_id", "text", F.lit(0).alias("text_key")).mapInArrow(
            windows, "anchor long, doc_id long, text_key int, first int, n int, codes binary"
        )
        return dealt.groupBy("anchor").count().agg(F.max("count")).first()[0]

    assert largest_group() > 100
    monkeypatch.setattr(passages, "CROWDED", 20)
    assert largest_group() <= 20
    expected = {(i, *f) for i, f in enumerate(removed_words(texts, 35))}
    assert set(map(tuple, without_repeated_passages(docs).collect())) == expected


def test_repeated_passages_of_documents(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    rows = docs.select("doc_id", "text").collect()
    expected = {(r[0], *f) for r, f in zip(rows, removed_words([r[1] for r in rows], 35))}
    assert set(map(tuple, without_repeated_passages(docs).collect())) == expected


def hit_words(texts, items, window):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    passages = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            passages.setdefault(tuple(w[i : i + window]), set()).add(item)
    for t in texts:
        w, cut, found = words(t), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(w) - size + 1):
                if items_of := passages.get(tuple(w[i : i + size])):
                    cut |= set(range(i, i + size))
                    found |= items_of
        yield len(w), len(cut), sorted(str(x) for x in found if x is not None)


def test_benchmark_passages_match_brute_force(spark):
    rows = made_documents(5)
    items = [(i, rows[i][1]) for i in range(0, 12, 3)] + [(50, "B, a c!"), (51, "zz"), (52, None), (53, ""), (54, "日本"), (50, "B a c"), (None, rows[20][1])]
    expected = Counter((r[0], n, h, tuple(i)) for r, (n, h, i) in zip(rows, hit_words([r[1] for r in rows], items, 10)))
    found = contaminated_words(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((a, b, c, tuple(d)) for a, b, c, d in found.collect()) == expected


def test_benchmark_passages_of_documents(spark, sf0001):
    docs, items = table(spark, sf0001, "documents"), table(spark, sf0001, "benchmark")
    rows = docs.select("doc_id", "text").collect()
    wanted = hit_words([r[1] for r in rows], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    expected = {(r[0], n, h, tuple(i)) for r, (n, h, i) in zip(rows, wanted)}
    assert any(h for _, _, h, _ in expected)
    assert {(a, b, c, tuple(d)) for a, b, c, d in contaminated_words(docs, items).collect()} == expected


def test_empty_tables(spark):
    docs, items = frame(spark, made_documents(n=3)), spark.createDataFrame([], "item_id long, text string")
    none = spark.createDataFrame([], SCHEMA)
    assert {r["n_hit"] for r in contaminated_words(docs, items).collect()} == {0}
    assert contaminated_words(none, items).collect() == []
    assert without_repeated_passages(none).collect() == []
