"""Near-duplicate documents by SimHash fingerprints, linked through pigeonhole blocks.

Every word shingle votes on 64 bits with its hash; a bit of the fingerprint is set when more
than half the shingles set it. Two fingerprints that differ in at most ``distance`` bits agree
on at least two of ``distance + 2`` blocks, so joining on every pair of blocks finds each close
pair. Inside a group with equal blocks, distances are verified and only a spanning tree of the
close fingerprints is kept, so large groups of near copies never turn into all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.tables import documents_of, numbered, stored
from cadence.llm.words import spaced

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text's lower-cased word shingles; 0 without words."""
    joined = spaced(text, LOWER)
    if not joined:
        return 0
    ends = [i for i, c in enumerate(joined) if c == 32] if len(joined) < 64 else np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    ends.append(len(joined))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest, votes, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(ends) - shingle + 1)
    last = ends[min(shingle, len(ends)) - 1 :]
    for at in range(0, total, 1 << 15):
        hashes = [digest(joined[s:e], 42) for s, e in zip(starts[at : min(at + (1 << 15), total)], last[at:])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    source = documents_of(docs)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(distance: int) -> list[int]:
    """Bit masks of every pair of blocks, as signed 64-bit numbers."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest over distinct fingerprints whose edges differ in at most ``distance`` bits.

    Each reached value is compared with those not reached yet, so a dense group costs little
    more than one look at each member.
    """
    links, left = [], values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                links.extend((int(node), int(x)) for x in reached)
                queue.extend(reached)
    return links


def _linked_groups(distance: int):
    """Link the fingerprints of each (mask, block) group; rows arrive sorted by group."""

    def run(batches):
        held: list[np.ndarray] = []
        held_key = None

        def links_of(values):
            found = np.array(close_links(values, distance), np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            mask, block, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(mask):
                continue
            starts = np.append(0, np.flatnonzero((mask[1:] != mask[:-1]) | (block[1:] != block[:-1])) + 1)
            ends = np.append(starts[1:], len(mask))
            # Single rows have no partner, unless their group goes on in the batch before or after.
            busy = ends - starts > 1
            busy[0] = busy[-1] = True
            for start, end in zip(starts[busy].tolist(), ends[busy].tolist()):
                key = (mask[start], block[start])
                part = value[start:end].view(np.uint64)
                if key == held_key:
                    held.append(part)
                else:
                    if held_key is not None and sum(map(len, held)) > 1:
                        yield links_of(np.concatenate(held))
                    held, held_key = [part], key
        if sum(map(len, held)) > 1:
            yield links_of(np.concatenate(held))

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; groups
    are the connected components. Texts that are NULL, empty or without words have fingerprint
    zero and are linked like any other. Repeated rows are kept. A group whose ids are all NULL
    has a NULL component_id. An empty table gives an empty result.

    Returns (doc_id, fingerprint, component_id); fingerprint is 16 lowercase hex digits.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    masks = F.explode(F.array(*[F.lit(m) for m in block_masks(distance)])).alias("mask")
    grouped = (
        distinct.select(masks, "fingerprint")
        .select("mask", F.expr("fingerprint & mask").alias("block"), "fingerprint")
        .repartition("mask", "block")
        .sortWithinPartitions("mask", "block")
    )
    # Stored, so that no task needs a Python worker for the links and another one to join them.
    links = stored(grouped.mapInArrow(_linked_groups(distance), "a long, b long"), "simhash-links")
    groups = components(links)
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = stored(placed.join(lowest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(lookup, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of ``near_duplicates``: the one with the smallest id, a NULL id coming last.

    Repeated rows and rows that share an id are told apart, so exactly one row stays. An empty table
    stays empty.
    """
    rows = numbered(docs, "simhash-rows")
    key = F.struct(F.col("row.doc_id").isNull().alias("missing"), "row.doc_id", F.xxhash64("row.text").alias("text_hash"), "number")
    groups = near_duplicates(rows.select(key.alias("doc_id"), "row.text"), shingle, distance)
    first = groups.where("doc_id <=> component_id").select("doc_id.number")
    return rows.join(first, "number", "left_semi").select("row.*")
