"""Lay documents out along a Hilbert curve, so that each shard covers a small box of the metadata.

Language, source and size are quantised into sixteen steps each. The curve visits the resulting
cells so that neighbours on it are neighbours in all three dimensions. Cutting it into runs gives
shards whose column ranges are narrow in every dimension, which lets readers skip files.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.tables import stored

BITS = 4
#: Parts that a cell is split into, so that one crowded cell is ordered by many tasks.
PARTS = 256


def hilbert_order(bits: int, dimensions: int) -> np.ndarray:
    """Place on the curve of each cell, by its coordinates read as digits.

    Built by the curve's own rule: a cube is visited corner by corner in Gray-code order, and each
    smaller cube is turned so that its entry meets the exit of the one before.
    """
    corners, places = 1 << dimensions, np.zeros((1 << bits,) * dimensions, np.int64)

    def turn(value: int, by: int) -> int:
        by %= dimensions
        return ((value << by) | (value >> (dimensions - by))) & (corners - 1)

    def visit(level: int, entry: int, axis: int, at: tuple[int, ...], first: int) -> None:
        if level == 0:
            places[at] = first
            return
        size = corners ** (level - 1)
        for k in range(corners):
            corner = turn(k ^ (k >> 1), axis + 1) ^ entry
            low = 0 if k == 0 else 2 * ((k - 1) // 2)
            inner_entry = entry ^ turn(low ^ (low >> 1), axis + 1)
            ones = 0 if k == 0 else _trailing_ones(k - 1 if k % 2 == 0 else k)
            inner_axis = (axis + ones + 1) % dimensions
            cell = tuple(2 * c + (corner >> d & 1) for d, c in enumerate(at))
            visit(level - 1, inner_entry, inner_axis, cell, first + k * size)

    visit(bits, 0, 0, (0,) * dimensions, 0)
    return places.reshape(-1)


def _trailing_ones(value: int) -> int:
    return (~value & (value + 1)).bit_length() - 1


def _places(docs: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column as text, with a number of the same order."""
    values = docs.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull()).distinct().orderBy(column)
    return stored(values.select(column, F.monotonically_increasing_id().alias("place")), f"shard-{column}")


def hilbert_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` runs of the curve; counts differ by one at most.

    docs has doc_id, text, lang and source. A NULL text has no bytes, a NULL lang or source comes
    first in its dimension. Repeated rows are placed each. An empty table gives no rows.

    Returns (doc_id, size, text_crc32, curve, shard, slot): size is the text's UTF-8 bytes and
    one more, curve the cell's place on the curve, slot the row's place in its shard from 0.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )
    for name in ("lang", "source"):
        rows = rows.join(_places(docs, name), name, "left").withColumn(name, F.coalesce("place", F.lit(-1))).drop("place")
    rows = stored(rows, "shard-rows")
    steps, dimensions = 1 << BITS, ("lang", "source", "size")
    cuts = [k / steps for k in range(1, steps)]
    total, *bounds = rows.agg(F.count("*"), *(F.percentile_approx(d, cuts, 1000) for d in dimensions)).first()

    cell = F.lit(0)
    for name, found in zip(dimensions, bounds):
        digit = sum(((F.col(name) > b).cast("int") for b in found or []), F.lit(0))
        cell = cell * steps + digit
    curve = F.element_at(F.lit(hilbert_order(BITS, len(dimensions))), cell + 1).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", curve.alias("curve"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))

    # Rows before each part of a cell: those of earlier cells, and of earlier parts of the cell.
    parts = placed.groupBy("curve", "part").agg(F.count("*").alias("n"))
    cells = parts.groupBy("curve").agg(F.sum("n").alias("n"))
    upto = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    in_cell = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("curve", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("cells_before"))
    before = (
        parts.withColumn("parts_before", F.coalesce(F.sum("n").over(in_cell), F.lit(0)))
        .join(cells, "curve")
        .select("curve", "part", (F.col("cells_before") + F.col("parts_before")).alias("before"))
    )
    number = F.row_number().over(Window.partitionBy("curve", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    place = placed.withColumn("number", number).join(stored(before, "shard-offsets"), ["curve", "part"])
    return place.select(
        "doc_id", "size", "text_crc32", "curve", (F.col("before") + F.col("number")).alias("at")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "curve",
        F.expr(f"cast(at * {shards} div {max(total, 1)} as int)").alias("shard"),
        F.expr(f"at - (at * {shards} div {max(total, 1)} * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
