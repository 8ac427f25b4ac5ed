"""Choose training documents that resemble a target set, by importance resampling.

Two generative models give the chance of hashed word n-grams: one fitted to target texts, one to all
raw texts. A document's weight is the ratio of the two. Adding Gumbel noise to the logarithm of the
weight and taking the top k draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import documents_of, stored
from cadence.llm.words import sequence_hashes, slices, spaced, word_hashes, words_left

#: Hash buckets of each model; the only corpus statistics that reach the driver.
BUCKETS = 1 << 16


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and word pair."""
    hashes, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = sequence_hashes(hashes, 2)
    inside = np.flatnonzero(words_left(counts)[: len(pairs)] >= 2)
    found = np.concatenate([hashes, pairs[inside]]) & np.uint64(BUCKETS - 1)
    return np.concatenate([owner, owner[inside]]), found.astype(np.int64)


def _bucket_counts(batches):
    """Counts of each batch's texts, for all of them and for the target ones."""
    for batch in batches:
        totals = np.zeros((2, BUCKETS), np.int64)
        texts = [spaced(t.as_py()) for t in batch.column("text").cast(pa.binary())]
        target = np.array(batch.column("target").to_pylist(), bool)
        for a, b in slices(texts):
            owner, bucket = _buckets(texts[a:b])
            totals[0] += np.bincount(bucket, minlength=BUCKETS)
            totals[1] += np.bincount(bucket[target[a:b][owner]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "raw", "target"])


def _cut(rows: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The k-th largest value of a long column, and how many of the rows with that value belong to the k.

    The value is found sixteen bits at a time, from counts of at most 65,536 groups, so no task
    ever holds or sorts all rows.
    """
    found = None
    for shift in (48, 32, 16, 0):
        inside = rows if found is None else rows.where(F.shiftright(column, shift + 16) == found)
        for found, n in sorted(inside.groupBy(F.shiftright(column, shift)).count().collect(), reverse=True):
            if n >= k:
                break
            k -= n
    return found, k


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The k rows with the largest values of a long column; among equal ones the smallest ``row`` numbers."""
    if k <= 0:
        return rows.where("false")
    value, left = _cut(rows, column, k)
    ties = rows.where(F.col(column) == value).select((-F.col("row")).alias("place"))
    last, _ = _cut(ties, "place", left)
    return rows.where((F.col(column) > value) | ((F.col(column) == value) & (F.col("row") <= -last)))


def resampled(docs: DataFrame, target_ids: DataFrame, share: float = 0.25, seed: int = 42, most_targets: int = 20_000) -> DataFrame:
    """Draw a ``share`` of the documents, in proportion to how much likelier the target makes them.

    target_ids has the doc_id of the target texts, of which at most ``most_targets``, picked by a hash
    of their id, train the target's model; all documents count for the other one. The draw depends on seed and doc_id alone, so
    it can be repeated. A NULL or empty text has weight one; repeated rows are drawn together, and
    one may be cut off at the end. Without target texts every weight is equal.

    Returns (doc_id, log_weight, noisy_weight) of the drawn documents, likeliest first.
    """
    source = documents_of(docs)
    targets = target_ids.select(F.col("doc_id").alias("target_id")).distinct().orderBy(F.xxhash64("target_id"), "target_id").limit(most_targets)
    marked = source.join(F.broadcast(targets), source["doc_id"] == targets["target_id"], "left").select("text", F.col("target_id").isNotNull().alias("target"))
    counts = marked.mapInArrow(_bucket_counts, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, m in counts.collect():
        raw[bucket] += n
        target[bucket] += m
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum()) if target.sum() > BUCKETS else np.zeros(BUCKETS)
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches):
        for batch in batches:
            texts = [spaced(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            weights = [np.empty(0)]
            for a, b in slices(texts):
                owner, bucket = _buckets(texts[a:b])
                weights.append(np.bincount(owner, model.value[bucket], b - a))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(weights))], ["doc_id", "log_weight"])

    kind = source.schema["doc_id"].dataType.simpleString()
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(even))
    weighed = source.mapInArrow(weigh, f"doc_id {kind}, log_weight double").withColumn("noisy_weight", noisy)
    # Ranks are whole millionths of the weight, which leaves room for the longest texts.
    rows = stored(
        weighed.withColumns({"rank": (F.col("noisy_weight") * 1_000_000).cast("long"), "row": F.monotonically_increasing_id()}),
        "document-weights",
    )
    drawn = largest(rows, "rank", round(share * rows.count()))
    return drawn.select("doc_id", "log_weight", "noisy_weight").orderBy(F.desc("noisy_weight"), "doc_id")
