"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cadence.llm.decontamination import without_contaminated
from cadence.llm.jobs import table
from rows import SCHEMA, frame, made_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_clean_rows_stay_where_ids_are_missing_or_shared(spark):
    item, clean = " ".join(f"item{i}" for i in range(12)), " ".join(f"clean{i}" for i in range(12))
    template = made_documents()[0][2:]
    rows = [(None, item, *template), (None, clean, *template), (None, None, *template), (1, "so " + item, *template), (1, clean, *template), (2, "", *template)]
    benchmark = spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string")
    found = without_contaminated(frame(spark, rows), benchmark)
    assert found.columns == frame(spark, rows).columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in found.collect()))) == sorted(map(str, [(None, clean), (None, None), (1, clean), (2, "")]))
    assert without_contaminated(frame(spark, rows), benchmark.where("false")).count() == len(rows)


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    """Clean documents arrive, a contaminated one doesn't, and of copies only an emptied text is left."""
    r = random.Random(3)
    words = ["the", "and", "of", "to", "that", "with"] * 10 + ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randrange(3, 9))) for _ in range(300)]
    clean = {i: " ".join(r.choice(words) for _ in range(150)) + "." for i in range(1, 7)}
    item = "the answer to this made up question is forty two because nobody asked for any other number today"
    template = made_documents()[0][2:]
    rows = [(i, t, *template) for i, t in clean.items() if i < 6] + [(9, clean[1], *template), (10, clean.pop(6) + " " + item, *template), (None, None, *template)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {*clean, 9}
    empty = tmp_path / "empty"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
