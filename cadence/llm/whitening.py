"""Whitened principal components of embeddings, from an exact covariance over distinct vectors.

Entries are first rounded down to whole steps. Their sums and products are then whole numbers, which
add up to the same covariance whatever the order of rows, tasks and retries. Its eigenvectors are
found in single precision and refined (``eigen.py``).
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.eigen import refined_eigenvectors
from cadence.llm.tables import stored

#: Below this share of the largest eigenvalue a direction has no spread that doubles can tell from none.
NO_SPREAD = 1e-13


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows without rounding, as Python integers."""
    largest = max(1, int(np.abs(rows).max())) ** 2
    if largest >= 1 << 53:
        return rows.astype(object).T @ rows.astype(object)
    at_once, total = (1 << 53) // largest, np.zeros((rows.shape[1], rows.shape[1]), object)
    for a in range(0, len(rows), at_once):
        part = rows[a : a + at_once].astype(float)  # doubles hold whole numbers up to 2**53
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _total(vectors: DataFrame, dimensions: int, of_batch) -> dict[int, int]:
    """The sum over all batches of ``of_batch(rows)``, an array of whole numbers of fixed size."""

    def run(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of_batch(_matrix(batch.column(0), dimensions))
        if not isinstance(total, int):
            numbers = pa.array(map(Decimal, total.reshape(-1).tolist()), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), numbers], ["place", "value"])

    parts = vectors.mapInArrow(run, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value"))
    return {place: int(value) for place, value in parts.collect()}


def covariance(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """(count, sum of each dimension, covariance matrix) of a column of whole-number arrays."""
    sums = _total(vectors, dimensions, lambda rows: np.append(rows.astype(object).sum(axis=0), len(rows)))
    if not sums:
        return 0, [], np.zeros((0, 0))
    n, sums = sums[dimensions], [sums[i] for i in range(dimensions)]
    # Centred on the nearest whole numbers; the remaining fraction is taken off exactly at the end.
    middle = [(2 * s + n) // (2 * n) for s in sums]
    found = _total(vectors, dimensions, lambda rows: _products(rows - np.array(middle, np.int64)))
    rest = [s - n * m for s, m in zip(sums, middle)]
    exact = [[n * found[i * dimensions + j] - rest[i] * rest[j] for j in range(dimensions)] for i in range(dimensions)]
    return n, sums, np.array([[value / n**2 for value in row] for row in exact])


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - S) ** 2 for each row; None beyond 64 bits."""
    largest = n * int(np.abs(rows).max()) + max(map(abs, sums))
    exact = rows if largest**2 * len(sums) < 1 << 63 else rows.astype(object)
    found = ((n * exact - np.array(sums, exact.dtype)) ** 2).sum(axis=1).tolist()
    return [value if value < 1 << 63 else None for value in found]


def whitened_components(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Coordinates of every vector along the strongest principal components, each of unit variance.

    Entries are rounded down to multiples of 1 / ``steps``. The mean and the covariance are those of
    the distinct vectors, so copies carry no weight. Vectors that are NULL or hold a NULL, infinite or
    undefined entry are left out; shorter ones count as if they ended in zeros. Repeated rows are
    kept. Directions in which all vectors agree are no components: fewer than ``components`` may
    exist, and none for an empty table or a single distinct vector.

    Returns one row per vector and component: (vec_id, component from 1, n distinct vectors, deviation,
    whitened, explained share of the variance, identity_error). deviation is n squared times the squared
    distance from the mean in steps, NULL if it doesn't fit 64 bits. identity_error tells how far the
    covariance of the whitened distinct vectors is from the identity matrix.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    levels = F.concat(F.transform("vector", lambda c: F.floor(c * steps)), F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("vector")))
    rows = rows.select("vec_id", levels.alias("levels"))
    distinct = stored(rows.select("levels").distinct(), "distinct-vectors")

    n, sums, matrix = covariance(distinct, dimensions) if dimensions else (0, [], np.zeros((0, 0)))
    values, vectors = refined_eigenvectors(matrix)
    count = int((values[:components] > NO_SPREAD * max(values, default=0)).sum())
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not count:
        return embeddings.sparkSession.createDataFrame([], schema)
    mean = np.array([s / n for s in sums])
    turn = vectors[:, :count] / np.sqrt(values[:count])
    explained = (values / matrix.trace())[:count]

    def projected(batches):
        for batch in batches:
            found = (_matrix(batch.column("levels"), dimensions) - mean) @ turn
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in range(count)], [f"w{k}" for k in range(count)])

    white = distinct.mapInArrow(projected, ", ".join(f"w{k} double" for k in range(count)))
    spread = white.agg(*[F.covar_pop(f"w{i}", f"w{j}") - float(i == j) for i in range(count) for j in range(i + 1)]).first()
    error = max(map(abs, spread))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _matrix(batch.column("levels"), dimensions)
            each = np.repeat(np.arange(len(found)), count)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(found))),
                pa.array(np.full(len(each), n)),
                pa.array(_deviations(found, n, sums), pa.int64()).take(pa.array(each)),
                pa.array(((found - mean) @ turn).reshape(-1)),
                pa.array(np.tile(explained, len(found))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
