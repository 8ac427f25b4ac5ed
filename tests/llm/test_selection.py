"""Quality rules, shards and toxicity scores."""

from __future__ import annotations

import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadence.llm.jobs import document_toxicity, table
from cadence.llm.quality import good_documents, judged
from cadence.llm.sharding import hilbert_order, hilbert_shards
from cadence.llm.toxicity import _fit_linear, fit, toxicity_scores
from rows import SCHEMA, frame, made_documents


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_measures_match_brute_force(spark, sf0001):
    rows = made_documents(9) + [(700 + k, t, *made_documents()[0][2:]) for k, t in enumerate(["a # b\n\na # b\n&|<>", "w " * 7, "w " * 9, "p q r s t u v w x " * 3])]
    found = judged(frame(spark, rows)).select("row.doc_id", *COLUMNS).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *measured(r[1])) for r in rows)
    docs = table(spark, sf0001, "documents")
    texts = docs.select("doc_id", "text").collect()
    assert {tuple(r) for r in judged(docs).select("row.doc_id", *COLUMNS).collect()} == {(i, *measured(t)) for i, t in texts}


def test_kept_rows_are_unchanged(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() < docs.count()
    assert judged(docs).where("kept AND base_failed").count() == 0
    assert good_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shards_are_whole_even_and_gapless(spark):
    rows = made_documents(11, 130)
    found = hilbert_shards(frame(spark, rows)).collect()
    texts = [(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows]
    assert Counter(tuple(r)[:3] for r in found) == Counter(texts)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append((r["slot"], r["curve"]))
    assert sorted(slots) == list(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [c for s in range(8) for _, c in sorted(slots[s])]
    assert order == sorted(order)
    assert all(sorted(k for k, _ in s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sources_with_a_long_common_prefix_are_told_apart(spark):
    rows = [(i, "same text", "en", f"https://example.org/{i % 8}", 9, "", "", 0) for i in range(160)]
    cells = defaultdict(set)
    for r in hilbert_shards(frame(spark, rows)).collect():
        cells[r["doc_id"] % 8].add(r["curve"])
    assert all(len(c) == 1 for c in cells.values()) and len(set.union(*cells.values())) == 8


def test_curve_visits_neighbours():
    for bits, dimensions in ((3, 2), (4, 3)):
        cells = np.argsort(hilbert_order(bits, dimensions))
        steps = np.diff(np.stack(np.unravel_index(cells, (1 << bits,) * dimensions)), axis=1)
        assert (np.abs(steps).sum(axis=0) == 1).all()


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = {r["doc_id"]: r["toxic"] for r in table(spark, sf001, "labels").collect()}
    found = [r for r in document_toxicity(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["score"] for r in found if labels[r["doc_id"]] == 1]
    other = [r["score"] for r in found if labels[r["doc_id"]] == 0]
    above = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in other])
    assert all(0 <= r["score"] <= 1 for r in found) and above > 0.75


def test_inserted_characters_keep_an_insult_close():
    """The insult is a made-up word."""
    bad = ["the morning was quiet. you grumpelzot of a man", "what a grumpelzot. it rained", "a grumpelzot lives there"] * 10
    good = ["the morning was quiet. it rained all day", "what a fine day. it rained", "a gardener lives there"] * 10
    model = fit(bad + good, [1] * 30 + [0] * 30)
    plain, marked, gapped, clean = model.scores(["he is a grumpelzot", "he is a grum.pel*zot", "he is a grumpxelzot", "he is a gardener"])
    assert min(plain, marked, gapped) > 0.5 > clean


def test_scores_do_not_depend_on_the_order_of_training_rows(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = [(docs[r["doc_id"]], r["toxic"]) for r in table(spark, sf001, "labels").where("toxic IN (0, 1)").collect() if docs.get(r["doc_id"])][:120]
    one, two = (fit(*map(list, zip(*order))) for order in (rows, rows[::-1]))
    texts = [t for t in docs.values() if t][:50]
    assert one.scores(texts).tolist() == two.scores(texts).tolist()


def test_training_makes_no_copy_of_the_features():
    x = np.random.default_rng(1).normal(size=(40_000, 50))
    y = np.where(x[:, 0] > 0, 1.0, -1.0)
    tracemalloc.start()
    beta = _fit_linear(x, y, np.ones(len(x)), 1.0, hinge=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2 and ((x @ beta[:-1] + beta[-1] > 0) == (y > 0)).mean() > 0.98


def test_toxicity_without_labels_or_rows(spark):
    docs = frame(spark, made_documents(n=5))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity_scores(docs, labels).select(F.countDistinct("score")).first()[0] == 1
    assert toxicity_scores(spark.createDataFrame([], SCHEMA), labels).collect() == []
