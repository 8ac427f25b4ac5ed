"""Connected groups of similar sets, compared in families of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.prefix_tree import similar_links
from cadence.llm.tables import stored

#: Members of all sets in one block; a task holds two blocks at a time.
BLOCK_MEMBERS = 2_000_000
#: Links that a task gathers before it hands them on: most families have few.
LINKS_AT_ONCE = 10_000


SetsOf = Callable[[pa.Array], list[np.ndarray]]
LinksOf = Callable[[list[np.ndarray], int], list[tuple[int, int]]]


def _links(units: DataFrame, values: DataFrame, sets_of: SetsOf, percent: int, links_of: LinksOf) -> DataFrame:
    """Links (a, b) between the similar sets of each (family, unit)."""

    def run(batches):
        held, key, links, waiting = [], None, [], 0

        def found():
            pairs = np.array(links_of([s for _, s in held], percent), np.int64).reshape(-1, 2)
            return np.array([k for k, _ in held], np.int64)[pairs]

        def written():
            return pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(links).T], ["a", "b"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("family", "unit", "set_key"))
            for family, unit, name, members in zip(*columns, sets_of(batch.column("value"))):
                if (family, unit) != key:
                    if len(held) > 1:
                        links.append(found())
                        waiting += len(links[-1])
                    if waiting >= LINKS_AT_ONCE:
                        yield written()
                        links, waiting = [], 0
                    held, key = [], (family, unit)
                held.append((name, members))
        if len(held) > 1:
            links.append(found())
        if links:
            yield written()

    whole = units.select("family", "unit", "set_key").join(values.hint("merge"), "set_key").select("family", "unit", "set_key", "value")
    whole = whole.repartition("family", "unit").sortWithinPartitions("family", "unit")
    return stored(whole.mapInArrow(run, "a long, b long"), "set-links")


def similar_groups(
    members: DataFrame, values: DataFrame, sets_of: SetsOf, percent: int, block: int = BLOCK_MEMBERS, links_of: LinksOf = similar_links
) -> DataFrame:
    """Components (node, component) of the sets whose Jaccard similarity is at least ``percent`` / 100.

    members: (family, set_key, size); only sets of one family are compared, and a set may be in
    several. values: (set_key, value), from which ``sets_of`` makes arrays of distinct numbers.
    ``links_of`` finds links that connect the similar ones of some sets.

    A family of any size is dealt out in blocks. Every block meets the first one, which joins near
    copies of one set across all blocks. Sets that aren't in the family's largest group after that
    get blocks of their own, which meet all others; so each pair still apart is looked at.
    """
    blocks = members.groupBy("family").agg(F.greatest(F.ceil(F.sum("size") / block), F.lit(1)).alias("blocks"))
    dealt = stored(members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")), "set-blocks")
    zero = F.lit(0).cast("long")
    units = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(zero, F.col("blocks") - 1))
    links = _links(dealt.withColumn("unit", F.explode(units)), values, sets_of, percent, links_of)
    groups = components(links)

    large = dealt.where("blocks > 2")
    if large.isEmpty():
        return groups
    placed = large.join(groups, large["set_key"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set_key"))
    placed = stored(placed.drop("node", "component"), "sets-placed")
    sizes = placed.groupBy("family", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
    placed = placed.join(main, "family")
    apart = placed.where("group != main")
    extra = apart.groupBy("family").agg(F.ceil(F.sum("size") / block).alias("extra"))
    # A unit is one block of sets that are apart together with one block of all sets.
    apart = apart.join(extra, "family").withColumn("row", F.pmod(F.xxhash64("set_key", F.lit(1)), "extra"))
    rows = apart.select("family", "set_key", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("column"), "row")
    columns = placed.join(extra, "family").select(
        "family", "set_key", F.col("block").alias("column"), F.explode(F.sequence(zero, F.col("extra") - 1)).alias("row")
    )
    pairs = rows.unionByName(columns).distinct().withColumn("unit", F.xxhash64("row", "column"))
    return components(links.unionByName(_links(pairs, values, sets_of, percent, links_of)))
