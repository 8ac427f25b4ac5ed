"""Groups of documents with nearly equal sets of word n-grams, joined through prefix trees.

Two sets that are similar enough share one of their rarest n-grams. So each set lists only a hashed
sample of its n-grams, these are counted over the corpus, and the rarest of them decide which sets
may meet. Few documents are left then. Their whole sets go into prefix trees, in an order that all
sets of a tree follow: sets that begin alike share a path, so their overlap with a query is counted
once, and a branch is left as soon as the n-grams still to come can't make it similar enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.similar_sets import BLOCK_MEMBERS, similar_groups
from cadence.llm.tables import documents_of, stored, text_key
from cadence.llm.words import sequence_hashes, slices, spaced, word_hashes

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def least_common(size: int, percent: int) -> int:
    """The fewest n-grams that a set of this size shares with a similar one; also its smallest partner's size."""
    return (percent * size + 99) // 100


def sample_size(size: int, percent: int) -> int:
    """How many n-grams a set lists, those of the smallest hashes. Similar sets share several of them."""
    return min(size, 2 * (size - least_common(size, percent)) + 1)


def prefix_size(size: int, percent: int) -> int:
    """How many of the rarest listed n-grams are enough to hold one that a similar set has there too.

    Of s n-grams at most ``spare`` are missing in a similar set. So a pair shares ``spare + 1`` of the
    ``2 * spare + 1`` listed ones, going by the smaller set, and all but one of these may be left out.
    """
    low = least_common(size, percent)
    return sample_size(size, percent) - (low - least_common(low, percent))


def ngram_sets(texts: list[bytes | None], length: int):
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    texts = [spaced(t, LOWER) for t in texts]
    for a, b in slices(texts):
        hashes, counts = word_hashes(texts[a:b])
        for words in np.split(hashes, np.cumsum(counts)[:-1]):
            yield np.unique(sequence_hashes(words, min(length, len(words)))) if len(words) else words


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of arrays of 64-bit numbers."""
    flat = np.concatenate([np.empty(0, np.uint64), *values])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)], dtype=np.int32)), pa.array(flat.view(np.int64)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _listed(length: int, percent: int):
    """Each document with its set's size, hash and listed n-grams."""

    def run(batches):
        for batch in batches:
            sizes, prefixes, keys, samples = [], [], [], []
            for grams in ngram_sets(batch.column("text").cast(pa.binary()).to_pylist(), length):
                size = len(grams)
                sizes.append(size)
                prefixes.append(prefix_size(size, percent))
                keys.append(_signed(xxhash.xxh64_intdigest(grams.tobytes())) if size else None)
                samples.append(grams[: sample_size(size, percent)])
            numbers = [pa.array(x, pa.int64()) for x in (sizes, prefixes, keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *numbers, _lists(samples)],
                ["doc_id", "text_key", "n_shingles", "prefix", "set_key", "sample"],
            )

    return run


def _whole_sets(length: int):
    def run(batches):
        for batch in batches:
            sets = list(ngram_sets(batch.column("text").cast(pa.binary()).to_pylist(), length))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), _lists(sets)], ["set_key", "value"])

    return run


def _may_meet(sets: DataFrame) -> DataFrame:
    """Components (node, component) of the sets that have a rare n-gram in common."""
    listed = sets.select("set_key", "prefix", F.size("sample").alias("listed"), F.explode("sample").alias("gram"))
    listed = listed.repartition("gram").dropDuplicates(["gram", "set_key"])
    shared = stored(listed.withColumn("sets", F.count("*").over(Window.partitionBy("gram"))).where("sets > 1"), "ngrams-shared")
    own = Window.partitionBy("set_key")
    # N-grams that no other set lists are the rarest and come before all of these.
    place = F.col("listed") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "gram"))
    rare = shared.withColumn("place", place).where("place <= prefix")
    return components(rare.select("set_key", F.min("set_key").over(Window.partitionBy("gram")).alias("first")))


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])


def ngram_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Every document with the size of its n-gram set and the smallest doc_id of its group.

    Documents are linked when the Jaccard similarity of their sets of ``length``-word n-grams is at
    least ``percent`` / 100; groups are the connected components. ASCII letters are lower-cased. A
    text with fewer words is one n-gram. A text that is NULL, empty or without words has size 0 and
    is in no group: its component_id is its own doc_id. Repeated rows are kept. A group whose ids
    are all NULL has a NULL component_id. Other columns are ignored; an empty table gives an empty
    result.

    Returns (doc_id, n_shingles, component_id).
    """
    keyed = documents_of(docs).withColumn("text_key", text_key())
    kind = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_shingles long, prefix long, set_key long, sample array<long>"
    sets = stored(keyed.mapInArrow(_listed(length, percent), schema), "ngram-sets")

    # One document stands for all with the same set.
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    distinct = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(first, F.min("doc_id").alias("lowest_id"), F.first("n_shingles").alias("size"))
    distinct = stored(distinct, "ngram-distinct")
    families = _may_meet(sets.where("set_key IS NOT NULL"))
    wanted = families.join(distinct, families["node"] == distinct["set_key"]).select(
        "set_key", F.col("component").alias("family"), "size", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")
    )
    wanted = stored(wanted, "ngram-wanted")
    # The list of wanted texts grows with the corpus, so it is merged, not broadcast, at every size.
    texts = keyed.join(wanted.hint("merge"), keyed["doc_id"].eqNullSafe(wanted["first_id"]) & (keyed["text_key"] == wanted["first_key"]))
    whole = texts.select("set_key", "text").mapInArrow(_whole_sets(length), "set_key long, value array<long>").dropDuplicates(["set_key"])
    groups = similar_groups(wanted.select("family", "set_key", "size"), stored(whole, "ngram-whole-sets"), _arrays, percent, block)

    placed = distinct.join(groups, distinct["set_key"] == groups["node"], "left").select(
        "set_key", "lowest_id", F.coalesce("component", "set_key").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    lookup = stored(placed.join(lowest, "component").select("set_key", "component_id"), "ngram-groups")
    result = sets.select("doc_id", "n_shingles", "set_key").join(lookup, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
