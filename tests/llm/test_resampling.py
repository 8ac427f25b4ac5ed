"""Importance resampling favours documents like the target."""

from __future__ import annotations

import random

from cadence.llm.resampling import largest, resampled
from rows import SCHEMA, frame, made_documents


def test_target_like_documents_are_drawn(spark):
    r, rest = random.Random(1), made_documents()[0][2:]
    words = [[f"{kind}{k}" for k in range(200)] for kind in "ab"]
    rows = [(i, " ".join(r.choice(words[i % 2]) for _ in range(60)), *rest) for i in range(200)] + [(900, None, *rest), (901, "", *rest)]
    target = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    docs = frame(spark, rows)
    found = [x["doc_id"] for x in resampled(docs, target, share=0.25).collect()]
    assert len(found) == round(0.25 * len(rows)) and found == [x["doc_id"] for x in resampled(docs, target, share=0.25).collect()]
    assert sum(i % 2 == 0 for i in found) >= 0.95 * len(found)
    even = [x["log_weight"] for x in resampled(docs, target.limit(0), share=1.0).collect()]
    assert len(even) == len(rows) and set(even) == {0.0}
    assert resampled(spark.createDataFrame([], SCHEMA), target).collect() == []


def test_largest_rows_with_ties(spark):
    values = [5, -3, 5, 5, 0, 1 << 40, -(1 << 50), 5, 70_000, -3]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value long, row long")
    ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))
    for k in (0, 1, 3, 4, 6, 9, 10):
        assert sorted(r["row"] for r in largest(rows, "value", k).collect()) == sorted(ranked[:k])
