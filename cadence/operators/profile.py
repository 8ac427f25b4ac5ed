"""Table profiles and value frequencies.

A profile is one aggregate pass over a table producing named metrics; Spark
runs it as a partial aggregation on every task followed by one tiny merge, so
it scales with the scan. Exact distinct counts are rewritten by Catalyst into a
two-level aggregation (keys are shuffled, never collected in one place).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.columns import col_of, count_where
from cadence.functions.text import is_blank, is_missing


def rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def distinct(c: Column | str) -> Column:
    """Distinct non-NULL values, compared exactly."""
    return F.count_distinct(col_of(c)).cast("bigint")


def nulls(c: Column | str) -> Column:
    return count_where(col_of(c).isNull())


def blanks(c: Column | str) -> Column:
    """Non-NULL strings that are empty after trimming spaces."""
    return count_where(is_blank(c))


def missing(c: Column | str) -> Column:
    """NULL or blank text."""
    return count_where(is_missing(c))


def table_profile(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """One row: each named aggregate metric over the whole table."""
    return df.agg(*[m.alias(name) for name, m in metrics.items()])


def value_counts(
    df: DataFrame,
    column: str,
    count_name: str,
    order: str = "value",
) -> DataFrame:
    """Rows per distinct raw value (NULL is its own group).

    ``order`` is ``"value"`` (binary ascending, NULL last) or ``"count"``
    (count descending, ties by value ascending, NULL last).
    """
    counts = df.groupBy(column).agg(rows().alias(count_name))
    if order == "count":
        return counts.orderBy(F.desc(count_name), F.asc_nulls_last(column))
    return counts.orderBy(F.asc_nulls_last(column))


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: total rows, NULLs, blanks (strings only) and distinct values.

    All columns are profiled in a single aggregate pass over the table; the
    per-column results are then unpivoted with ``stack``.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    metrics: list[Column] = [rows().alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        metrics.append(nulls(c).alias(f"_n{i}"))
        if isinstance(types[name], T.StringType):
            metrics.append(blanks(c).alias(f"_b{i}"))
        else:
            metrics.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
        metrics.append(distinct(c).alias(f"_d{i}"))
    wide = df.agg(*metrics)
    parts = ", ".join(f"'{name}', _n{i}, _b{i}, _d{i}" for i, name in enumerate(columns))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {parts}) as (column_name, null_count, blank_count, distinct_count)"),
        F.col("_rows").alias("total_rows"),
    ).select("table_name", "column_name", "total_rows", "null_count", "blank_count", "distinct_count")
