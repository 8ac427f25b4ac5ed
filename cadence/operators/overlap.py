"""Groups that share the most members, compared block by block."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.sinks import written_once

#: The number of blocks is the root of the memberships over this, so a task's share grows with the root of the input.
BLOCK_ROWS = 200_000
#: Pairs that a task counts together.
PAIRS_AT_ONCE = 1 << 22
FOUND = pa.schema([("number", pa.int64()), ("other", pa.int64()), ("shared", pa.int64()), ("similarity", pa.float64())])


def _places(column: pa.ChunkedArray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry of a column of lists stands among the sorted ``names``, and the lists' lengths."""
    lists = pa.concat_arrays(column.chunks)
    return np.searchsorted(names, lists.flatten().to_numpy()), pc.list_value_length(lists).to_numpy().astype(np.int64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _best(group: np.ndarray, other: np.ndarray, shared: np.ndarray, similarity: np.ndarray, best: int) -> np.ndarray:
    """Positions of the ``best`` most similar others of each group.

    One sort of rounded similarities leaves few candidates for the exact order.
    """
    rounded = (group << 32) | ((1 << 31) - similarity.astype(np.float32).view(np.int32).astype(np.int64))
    ordered = np.sort(rounded)
    starts = _starts(ordered >> 32)
    limits = np.zeros(int(group.max()) + 1, np.int64)
    limits[ordered[starts] >> 32] = ordered[np.minimum(starts + best, np.append(starts[1:], len(ordered))) - 1]
    near = np.flatnonzero(rounded <= limits[group])
    near = near[np.lexsort((other[near], -shared[near], -similarity[near], group[near]))]
    starts = _starts(group[near])
    rank = np.arange(len(near)) - np.repeat(starts, np.diff(np.append(starts, len(near))))
    return near[rank < best]


def _block_pairs(best: int):
    """The most similar pairs between two blocks of groups, from each member's groups in both and the groups' sizes."""

    def run(key: tuple[pa.Scalar, ...], members: pa.Table, groups: pa.Table) -> pa.Table:
        if not members.num_rows:
            return FOUND.empty_table()
        same = key[0].as_py() == key[1].as_py()
        groups = groups.sort_by("number")
        names, sizes = groups["number"].to_numpy(), groups["size"].to_numpy()
        (a_place, a_lengths), (b_place, b_lengths) = (_places(members[c], names) for c in ("ones", "twos"))
        order = np.argsort(a_place, kind="stable")
        row, a_place = np.repeat(np.arange(len(a_lengths)), a_lengths)[order], a_place[order]
        counts, first = b_lengths[row], (np.cumsum(b_lengths) - b_lengths)[row]
        # All pairs of a group are counted in the same round.
        starts = _starts(a_place)
        cuts = starts[_starts((np.cumsum(counts) - counts)[starts] // PAIRS_AT_ONCE)]
        found = [FOUND.empty_table()]
        for low, high in zip(cuts, [*cuts[1:], len(row)]):
            n = counts[low:high]
            before = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat(first[low:high] - before, n)
            pairs, shared = np.unique(np.repeat(a_place[low:high], n) * len(names) + b_place[at], return_counts=True)
            a, b = np.divmod(pairs, len(names))
            if same:
                differ = a != b
                a, b, shared = a[differ], b[differ], shared[differ]
            if not len(a):
                continue
            similarity = shared / (sizes[a] + sizes[b] - shared)
            for group, other in [(a, b)] if same else [(a, b), (b, a)]:
                top = _best(group, other, shared, similarity, best)
                found.append(pa.table([names[group[top]], names[other[top]], shared[top], similarity[top]], schema=FOUND))
        return pa.concat_tables(found)

    return run


def most_overlapping(members: DataFrame, group: str, member: str, best: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each group, the ``best`` other groups by Jaccard similarity of their members.

    ``members`` has distinct (group, member) rows and is read several times. Ties go to more shared
    members, then to the smaller group. Groups are dealt into blocks, and a task gets the members' groups
    of two blocks and counts the pairs between them, so pairs are never shuffled, only each block's best.
    A member's lists hold only the groups' numbers; sizes reach a task once per group, not per membership.

    Returns (group, rank, other, shared, similarity).
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    # Numbers in the order of the groups' names.
    numbers = written_once(sizes.orderBy(group).withColumn("number", F.monotonically_increasing_id()), "group-numbers")
    blocks = math.ceil(math.sqrt(members.count() / block_rows)) or 1
    block = F.pmod(F.xxhash64("number"), F.lit(blocks))
    dealt = members.join(numbers.select(group, "number"), group).select(F.col(member).alias("member"), block.alias("block"), "number")
    lists = dealt.repartition("member").groupBy("member", "block").agg(F.collect_list("number").alias("numbers"))
    both = lists.toDF("member", "one", "ones").join(lists.toDF("member", "two", "twos").hint("merge"), "member")
    both = both.where("one < two OR (one = two AND size(ones) > 1)").select("one", "two", "ones", "twos")
    # A block's groups are needed wherever it is one of the two.
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sizes = numbers.select("number", "size", block.alias("block"), partner.alias("partner"))
    sizes = sizes.select(F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"), "number", "size")
    pairs = both.groupBy("one", "two").cogroup(sizes.groupBy("one", "two"))
    found = pairs.applyInArrow(_block_pairs(best), "number long, other long, shared long, similarity double")

    order = Window.partitionBy("number").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = numbers.select("number", group)
    return (
        ranked.join(names.toDF("number", "group"), "number")
        .join(names.toDF("other", "other_group"), "other")
        .select("group", "rank", F.col("other_group").alias("other"), "shared", "similarity")
    )
