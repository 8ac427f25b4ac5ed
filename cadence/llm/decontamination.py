"""Find benchmark passages in documents with a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item. Its tokens are short word shingles,
ordered by how often they occur in the corpus. A document can hold a whole window only if it
holds the window's rarest shingle, so for exact containment that one token is the necessary
prefix. Documents are scanned for the prefix tokens, the hits are joined with the windows, bounds
on length and position drop what can't fit, and the words around each hit are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import documents_of, numbered, stored, text_key, with_document
from cadence.llm.words import sequence_hashes, slices, spaced, word_hashes, words_left

#: Keeps a-z, digits and all non-ASCII letters; capitals become small, the rest separates words.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
SHINGLE = 3
#: Size of the token filter sent to every task: 2**22 bits, whatever the number of items.
FILTER_BITS = 22


def _item_windows(window: int):
    """Each distinct window of an item, with its shingles and their places in the window."""

    def run(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id"), batch.column("text").cast(pa.binary())):
                joined = spaced(text.as_py(), ALPHANUMERIC)
                words = joined.split()
                if not words:
                    continue
                hashes, length = word_hashes([joined])[0], min(window, len(words))
                size = min(SHINGLE, length)
                tokens = sequence_hashes(hashes, size).view(np.int64).tolist()
                seen = set()
                for at in range(len(words) - length + 1):
                    passage = b" ".join(words[at : at + length]).decode()
                    if passage not in seen:
                        seen.add(passage)
                        rows += [(item.as_py(), passage, length, size, t, k) for k, t in enumerate(tokens[at : at + length - size + 1])]
            names = ["item_id", "passage", "length", "size", "token", "place"]
            kinds = [batch.schema.field("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _token_filter(tokens: DataFrame) -> np.ndarray:
    """A bit for each token's low bits. Its size is fixed, so it can go to every task."""
    slot = F.expr(f"token & {(1 << FILTER_BITS) - 1}")
    words = tokens.select(F.shiftright(slot, 6).alias("w"), F.expr(f"shiftleft(1L, cast(token & 63 as int))").alias("b"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for w, b in words.groupBy("w").agg(F.bit_or("b")).collect():
        bits[w] = np.uint64(b & 0xFFFFFFFFFFFFFFFF)
    return bits


def _passes(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    slot = tokens & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def _filtered_tokens(texts: list[bytes], bits: np.ndarray, sizes: list[int]):
    """Tokens of some texts that pass the filter: their hashes, and the words they start at."""
    hashes, counts = word_hashes(texts)
    left = words_left(counts)
    found, places = [], []
    for size in sizes:
        tokens = sequence_hashes(hashes, size)
        at = np.flatnonzero(_passes(bits, tokens) & (left[: len(tokens)] >= size))
        found.append(tokens[at])
        places.append(at)
    return np.concatenate(found), np.concatenate(places), counts


def _token_counts(bits: np.ndarray, sizes: list[int]):
    def run(batches):
        for batch in batches:
            texts = [spaced(t.as_py(), ALPHANUMERIC) for t in batch.column("text").cast(pa.binary())]
            found = [_filtered_tokens(texts[a:b], bits, sizes)[0] for a, b in slices(texts)]
            tokens, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    return run


HIT = pa.struct([("token", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("context", pa.string())])


def _document_hits(bits: np.ndarray, sizes: list[int], window: int):
    """Word count of every document, and its prefix tokens with the words around them."""

    def run(batches):
        for batch in batches:
            texts = [spaced(t.as_py(), ALPHANUMERIC) for t in batch.column("text").cast(pa.binary())]
            n_words, hits = [], [[] for _ in texts]
            for a, b in slices(texts):
                tokens, places, counts = _filtered_tokens(texts[a:b], bits, sizes)
                n_words += counts.tolist()
                ends = np.cumsum(counts)
                owner = np.searchsorted(ends, places, "right")
                split_of, words = -1, []
                for k in np.argsort(owner, kind="stable").tolist():
                    doc = int(owner[k])
                    if doc != split_of:
                        split_of, words = doc, texts[a + doc].split(b" ")
                    at = int(places[k] - ends[doc] + counts[doc])
                    first = max(0, at - window + 1)
                    context = b" ".join(words[first : at + window]).decode()
                    hits[a + doc].append({"token": int(tokens[k].view(np.int64)), "at": at, "before": at - first, "context": context})
            arrays = [batch.column("doc_id"), batch.column("text_key"), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(HIT))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_key", "n_words", "hits"])

    return run


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which.

    docs has (doc_id, text), items (item_id, text); other columns are ignored. Words are runs of
    letters and digits, A-Z lower-cased. An item of fewer than ``window`` words is one window; an
    item without words has none. A NULL or empty text has no words. Items with a NULL item_id
    count for the words hit, but are not listed. Repeated rows each get their result; two
    rows with one doc_id but different texts are judged apart. Empty tables are allowed.

    Returns (doc_id, n_words, n_hit, item_ids as sorted strings), one row per row of docs.
    """
    items = items.select("item_id", "text")
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_kind}, passage string, length int, size int, token long, place int"
    windows = stored(items.mapInArrow(_item_windows(window), schema), "benchmark-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect()) or [SHINGLE]

    keyed = documents_of(docs).withColumn("text_key", text_key())
    counting = _token_counts(_token_filter(windows), sizes)
    counts = keyed.select("text").mapInArrow(counting, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has can't occur; the others keep their rarest one.
    prefixes = stored(
        windows.join(counts, "token", "left")
        .groupBy("item_id", "passage", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("rarest"))
        .where("rarest.n > 0")
        .select("item_id", "passage", "length", "rarest.token", "rarest.place"),
        "benchmark-prefixes",
    )

    doc_kind = keyed.schema["doc_id"].dataType.simpleString()
    scanned = stored(
        keyed.mapInArrow(
            _document_hits(_token_filter(prefixes), sizes, window),
            f"doc_id {doc_kind}, text_key long, n_words long, "
            "hits array<struct<token: long, at: int, before: int, context: string>>",
        ),
        "benchmark-hits",
    )
    hits = scanned.select("doc_id", "text_key", "n_words", F.explode("hits").alias("hit")).select("doc_id", "text_key", "n_words", "hit.*")
    fits = "place <= at AND at - place + length <= n_words"
    equal = "array_join(slice(split(context, ' '), before - place + 1, length), ' ') = passage"
    found = (
        hits.join(prefixes, "token")
        .where(f"CASE WHEN {fits} THEN {equal} ELSE false END")
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct((F.col("at") - F.col("place")).alias("first"), "length")).alias("spans"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
        .select(
            "doc_id",
            "text_key",
            F.expr(
                "cast(size(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.first + s.length - 1))))) as long)"
            ).alias("n_hit"),
            "item_ids",
        )
    )
    return with_document(scanned.drop("hits"), found).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item.

    Every row is judged by its own text, also where ids are missing or shared. NULL and empty texts
    stay; an empty benchmark removes nothing.
    """
    rows = numbered(docs, "decontamination-rows")
    found = contaminated_words(rows.select(F.col("number").alias("doc_id"), "row.text"), benchmark).where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias("number")), "number", "left_anti").select("row.*")
