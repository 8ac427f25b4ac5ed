"""Connected components of a graph given as edges: distributed union-find.

Every task first joins the edges it holds into stars, each node linked to the smallest one it
reaches there. What still hangs together across tasks is joined by alternating star steps: each
node's larger neighbours are linked to its smallest neighbour (large star), then its smaller
neighbours likewise (small star). Only whether work is left reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import stored

#: Edges joined at once in a task; bounds its memory.
EDGES_AT_ONCE = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node of some edges to the smallest node of its component; that one has no link."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _joined(batches):
    """Replace the edges of a task by stars, a bounded number of edges at a time."""

    def stars(held):
        a, b = smallest_reached(*np.concatenate(held, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        size += batch.num_rows
        if size >= EDGES_AT_ONCE:
            yield stars(held)
            held, size = [], 0
    if size:
        yield stars(held)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (a, b) with a > b; the result has the same form."""
    if large:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    lowest = stored(near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "component-lows")
    linked = near.join(lowest, "a")
    if large:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a > b").distinct()
    moved = linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.where("a > low").select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the smallest node of its component.

    edges: two long columns, in any direction; loops, repeats and NULLs are ignored. Returns
    (node, component), one row per node; no edges give an empty table.
    """
    one, two = edges.columns
    current = edges.where(F.col(one) != F.col(two)).select(F.col(one).alias("a"), F.col(two).alias("b"))
    current = stored(current.mapInArrow(_joined, "a long, b long"), "component-edges")
    while True:
        current = stored(current.mapInArrow(_joined, "a long, b long"), "component-edges")
        # A node with two different links, or one that is linked and has others linked to it, isn't done.
        links = current.select(F.col("a").alias("node"), "b").unionByName(current.select(F.col("b").alias("node"), "b"))
        placed = stored(links.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("other")), "component-nodes")
        if placed.where("component != other").isEmpty():
            return placed.select("node", "component")
        current = stored(_star(_star(current, large=True), large=False), "component-edges")
