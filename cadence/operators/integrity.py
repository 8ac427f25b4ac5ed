"""Key integrity: orphaned keys, duplicate groups and events lacking a predecessor."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_not_null(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child key values with no exactly equal parent key.

    Both sides are reduced to distinct keys before the anti-join, so only keys
    are shuffled, never the child's rows.
    """
    keys = child.select(F.col(child_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return keys.join(parents, "_key", "left_anti").withColumnRenamed("_key", child_key)


def orphan_key_count(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, count_name: str
) -> DataFrame:
    """One row: the number of distinct orphaned child keys (0 when none)."""
    return orphan_keys(child, child_key, parent, parent_key).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str, min_count: int = 2) -> DataFrame:
    """Groups of equal key values (NULLs group together) with at least ``min_count`` rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def first_occurrence(df: DataFrame, keys: Sequence[str], ts: str, name: str = "first_ts") -> DataFrame:
    """Earliest non-NULL ``ts`` per key, over rows whose keys and ``ts`` are all present."""
    cols = [F.col(k) for k in keys] + [F.col(ts)]
    return df.where(_all_not_null(cols)).groupBy(*keys).agg(F.min(ts).alias(name))


def events_without_prior(
    events: DataFrame,
    keys: Sequence[str],
    event_ts: str,
    earlier: DataFrame,
    earlier_ts: str,
) -> DataFrame:
    """Event rows with no ``earlier`` row of equal keys at or before the event time.

    An earlier row exists exactly when the first earlier row per key is at or
    before the event, so ``earlier`` is first reduced to its minimum time per
    key (a partial aggregation that also absorbs hot keys), and then a keyed
    anti-join with one residual comparison replaces the many-to-many test.
    Events with a NULL key or time can never match; they carry a spread salt
    key through the same anti-join, so the events are read once and such rows
    do not all land in one shuffle partition.
    """
    first = first_occurrence(earlier, keys, earlier_ts, "_first_ts").withColumn("_salt", F.lit(0).cast("bigint"))
    present = _all_not_null([F.col(k) for k in keys] + [F.col(event_ts)])
    # Events with a NULL key or time can never match. They stay in the same scan and
    # anti-join, but with a non-zero salt key spread over 1024 values, so they cannot
    # match any earlier row and do not all land in one shuffle partition.
    salted = events.withColumn(
        "_salt", F.when(present, F.lit(0)).otherwise(F.monotonically_increasing_id() % 1024 + 1).cast("bigint")
    )
    e, f = salted.alias("_e"), first.alias("_f")
    cond = [F.col(f"_e.{k}") == F.col(f"_f.{k}") for k in keys] + [
        F.col("_e._salt") == F.col("_f._salt"),
        F.col("_f._first_ts") <= F.col(f"_e.{event_ts}"),
    ]
    return e.join(f, cond, "left_anti").select(*[F.col(f"_e.{c}") for c in events.columns])
