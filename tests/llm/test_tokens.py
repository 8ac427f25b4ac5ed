"""Token counts and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm.jobs import tokenizer_file
from cadence.llm.packing import WordIds, first_fit_decreasing, improve, packed_sequences
from cadence.llm.token_counts import PrefixCounter, token_counts
from rows import SCHEMA, frame, made_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
ODD = ["", "  a  b\n\n c ", " \n \n b", "it'll we've 'll !'ll 're x'", "<|endoftext|> a<|endoftext|>", "日本語 🎉🎉", "=" * 90, "\x01 a\x1fb \x85c"]


def test_every_prefix_has_its_exact_count():
    path = tokenizer_file("byte_bpe_50k.json")
    library, counter, r = Tokenizer.from_file(path), PrefixCounter(path), random.Random(1)
    texts = ODD + ["".join(r.choice(" \n'lrevsab1.é日=!") for _ in range(r.randrange(30))) for _ in range(200)]
    for text in texts:
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text) == expected
        assert counter.count(text) == expected[-1]
        for limit in (1, 4, 9):
            assert counter.fitting(text, limit) == max(i for i, n in enumerate(expected) if n <= limit)


def test_token_counts_of_a_table(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows, library = made_documents(2), Tokenizer.from_file(path)
    found = token_counts(frame(spark, rows), path, limit=20, prefixes=True).collect()
    sizes = {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    assert len(found) == len(rows)
    for row in found:
        assert row["n_tokens"] == sizes[row["doc_id"]] == row["prefix_tokens"][-1]
    assert token_counts(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_plain_words_go_to_the_model_and_get_the_ids_of_the_library():
    path, r = tokenizer_file("word_bpe_49k.json"), random.Random(3)
    library, encoder = Tokenizer.from_file(path), WordIds(path)
    words = ["".join(r.choices("etaoinshrdlu'.Zé", [9] * 12 + [1] * 4, k=r.randrange(1, 12))) for _ in range(2000)]
    whole = []
    ids = encoder._ids
    encoder._ids = lambda text: whole.append(text) or ids(text)
    assert encoder.encode([" ".join(words).encode()]) == [np.array(library.encode(" ".join(words), add_special_tokens=False).ids, "<u4").tobytes()]
    assert whole and not any(w.isalpha() and w.islower() for text in whole for w in text.split())


def test_capitals_accents_and_closing_signs_need_no_pass_of_their_own():
    path, r = tokenizer_file("word_bpe_49k.json"), random.Random(5)
    library, encoder = Tokenizer.from_file(path), WordIds(path)
    words = ["".join(r.choices("etaoinshÀÉßéüñÿØZQ", k=r.randrange(1, 9))) + "".join(r.choices(".,;:!?$#<|>_-", k=r.randrange(3))) for _ in range(3000)]
    whole = []
    ids = encoder._ids
    encoder._ids = lambda text: whole.append(text) or ids(text)
    text = " ".join(words)
    assert encoder.encode([text.encode()]) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert not any(c.isalpha() for t in whole for c in t.decode())
    odd = "a.. b,! ×. e÷, e\u0301. İ, ª: o'er. it's! x-y? ǅ. 日. ½; a1, \u0301. É"  # runs of signs, signs after other characters
    assert encoder.encode([odd.encode()]) == [np.array(library.encode(odd, add_special_tokens=False).ids, "<u4").tobytes()]


def test_sequences_hold_every_token_once(spark):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    rows, library = made_documents(4), Tokenizer.from_file(path)
    rows += [(900 + k, text, *rows[0][2:]) for k, text in enumerate(ODD)]
    found = packed_sequences(frame(spark, rows), path, capacity).collect()
    expected = []
    for doc, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            expected.append((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for content in sequences.values():
        at = 0
        for offset, length in sorted(content):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.05 * sum(r["length"] for r in found) / capacity + 1
    assert packed_sequences(spark.createDataFrame([], SCHEMA), path).collect() == []


@pytest.mark.parametrize("low, high", [(1, 100), (30, 60), (40, 100), (100, 100)])
def test_local_search_keeps_items_and_saves_bins(low, high):
    r = random.Random(low)
    lengths = [r.randint(low, high) for _ in range(3000)]
    first = first_fit_decreasing(lengths, 100)
    bins = improve(first, lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert -(-sum(lengths) // 100) <= len(bins) <= len(first)
    if (low, high) == (30, 60):
        assert len(bins) < len(first)
