"""Data tests that return violating rows, and a suite that reports every test.

A test passes when it returns no rows. Tests never filter or change their
input; each returns what a person needs to find the offending data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import count_where


class DataTestFailure(AssertionError):
    """Raised by :func:`raise_on_failure` when any test in a suite report failed."""


def not_null_violations(df: DataFrame, model: str, columns: Sequence[str], row_id: str) -> DataFrame:
    """One row (model, column_name, row_id) per tested column and row where it is NULL.

    All columns are tested in one pass: each row yields the names of its NULL
    columns, which are then exploded. Blank strings pass.
    """
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(
        F.lit(model).alias("model"),
        F.explode(names).alias("column_name"),
        F.col(row_id).cast("string").alias("row_id"),
    )


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row (model, column_name, value, value_count) per non-NULL value on several rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
        .where(F.col("value_count") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "value_count")
    )


def accepted_values_violations(df: DataFrame, model: str, accepted: dict[str, Sequence[str]]) -> DataFrame:
    """One row (model, column_name, value, value_count) per non-NULL value outside its list.

    All tested columns are checked in one pass over ``df``.
    """
    outside = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & ~F.col(c).isin(*values),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
                )
                for c, values in accepted.items()
            ]
        )
    )
    return (
        df.select(F.explode(outside).alias("_v"))
        .groupBy("_v.column_name", "_v.value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
        .select(F.lit(model).alias("model"), "column_name", "value", "value_count")
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field_`` (rows, not keys)."""
    parents = parent.select(F.col(field_).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Whole rows where ``predicate`` is true (NULL passes)."""
    return df.where(predicate)


@dataclass(frozen=True)
class Check:
    """One data test in a suite.

    ``kind`` is one of ``not_null``, ``unique``, ``accepted_values``,
    ``relationships`` or ``predicate``. ``name`` is the reported check name.
    """

    model: str
    column: str
    kind: str
    name: str
    values: tuple[str, ...] = ()
    parent_model: str | None = None
    parent_field: str | None = None
    predicate: Column | None = field(default=None, compare=False, hash=False)


def _report_row(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    ]


def run_suite(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run every check and report (model, column_name, check_name, failures, passed).

    ``failures`` counts violating rows for row checks (not_null, predicate,
    relationships) and violating distinct values for value checks (unique,
    accepted_values). All row-level checks of one model share one aggregate
    pass; every check runs even when others fail.
    """
    parts: list[DataFrame] = []
    for model, df in models.items():
        row_checks = [c for c in checks if c.model == model and c.kind in ("not_null", "predicate")]
        if row_checks:
            metrics = []
            for i, c in enumerate(row_checks):
                cond = F.col(c.column).isNull() if c.kind == "not_null" else c.predicate
                metrics.append(count_where(cond).alias(f"_f{i}"))
            counted = df.agg(*metrics)
            stacked = ", ".join(f"{i}, _f{i}" for i in range(len(row_checks)))
            long = counted.select(F.expr(f"stack({len(row_checks)}, {stacked}) as (_i, failures)"))
            labels = df.sparkSession.createDataFrame(
                [(i, c.model, c.column, c.name) for i, c in enumerate(row_checks)],
                "_i int, model string, column_name string, check_name string",
            )
            parts.append(
                long.join(F.broadcast(labels), "_i").select("model", "column_name", "check_name", "failures")
            )
    for c in checks:
        df = models[c.model]
        if c.kind == "unique":
            failures = unique_violations(df, c.model, c.column).agg(F.count(F.lit(1)).alias("n"))
        elif c.kind == "accepted_values":
            failures = accepted_values_violations(df, c.model, {c.column: c.values}).agg(F.count(F.lit(1)).alias("n"))
        elif c.kind == "relationships":
            parent = models[c.parent_model]
            failures = relationship_violations(df, c.column, parent, c.parent_field).agg(F.count(F.lit(1)).alias("n"))
        else:
            continue
        parts.append(failures.select(*_report_row(c, F.col("n"))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Raise :class:`DataTestFailure` naming every failed test in a suite report."""
    failed = report.where(~F.col("passed")).select("model", "column_name", "check_name", "failures").collect()
    if failed:
        lines = [f"{r.model}.{r.column_name} {r.check_name}: {r.failures} failures" for r in failed]
        raise DataTestFailure("data tests failed:\n" + "\n".join(lines))
