"""Small document tables for the corpus tests. All texts here are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, text_key string, place int"


def made_documents(seed: int = 1, n: int = 60, letters: str = "abcd") -> list[tuple]:
    """Random word sequences that share passages, with odd rows, repeats and clashing columns."""
    r = random.Random(seed)
    words = ["".join(r.choice(letters) for _ in range(r.randrange(1, 4))) for _ in range(40)] + ["é", "日本", "x-y", "A"]
    shared = [" ".join(r.choice(words) for _ in range(r.randrange(3, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [" ".join(r.choice(words) for _ in range(r.randrange(0, 50))) for _ in range(r.randrange(1, 4))]
        parts.insert(r.randrange(len(parts) + 1), r.choice(shared))
        texts.append(r.choice(["\n", " ", "  ", "\t"]).join(parts))
    texts += [None, "", " \n\t ", "a", texts[0], texts[1] + " end", "a " * 300, "  \x0b b\x1fc", " ".join(texts[:30])]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "clash", "clash", -1) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2]]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
