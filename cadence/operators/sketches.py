"""Approximate aggregates for very large play logs.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile
sketch; both merge partial states across tasks, so a hot key costs one sketch
per task. Spark's HyperLogLog++ buffer is dense (about 12 KB per group at
``rsd=0.01``), so it suits few groups with large counts, such as days; for
millions of small groups, exact distinct pairs are cheaper. Heavy hitters use
a mergeable frequent-items summary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column, name: str, rsd: float = 0.01) -> DataFrame:
    """Per key: HyperLogLog++ estimate of distinct non-NULL ``column`` values, and exact rows."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd=rsd).cast("bigint").alias(name),
        F.count(F.lit(1)).cast("bigint").alias("plays"),
    )


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Per key: exact row count and approximate quantiles of ``column``.

    Each returned quantile is a value present in the group whose rank is within
    ``1 / accuracy`` of the group size from the exact rank.
    """
    probs = list(quantiles.values())
    sketch = F.percentile_approx(column, probs, accuracy)
    grouped = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"), sketch.alias("_q")
    )
    return grouped.select(
        *keys, "plays", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(quantiles)]
    )


_SUMMARY_SCHEMA = "item string, cnt bigint"


def _frequent_items(counters: int):
    """Per-partition frequent-items summary (Misra-Gries with mergeable reductions).

    Each Arrow batch's exact counts are added to the running summary; whenever
    the summary holds more than ``counters`` items, the ``counters + 1``-th
    largest count is subtracted from all counts and only positive ones are
    kept. Memory is bounded by ``counters`` plus one batch's distinct items,
    however many distinct items the partition has. Every reduction of ``c``
    removes at least ``(counters + 1) * c`` from the summary's total, so the
    cumulative subtracted amount, by which any kept count may underestimate
    the truth, is at most ``rows / (counters + 1)``.
    """

    def reduce_to(totals: pd.Series) -> pd.Series:
        if len(totals) <= counters:
            return totals
        cut = int(totals.nlargest(counters + 1).iloc[-1])
        return totals[totals > cut] - cut

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = pd.Series(dtype="int64")
        for batch in batches:
            totals = reduce_to(totals.add(batch["item"].value_counts(), fill_value=0).astype("int64"))
        if len(totals):
            yield pd.DataFrame({"item": totals.index.astype(str), "cnt": totals.astype("int64").to_numpy()})

    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float, counters: int = 399) -> DataFrame:
    """Items of ``column`` holding at least ``min_share`` of the non-NULL rows, with estimated counts.

    Each task condenses its rows into at most ``counters`` (item, count)
    pairs, so only ``tasks x counters`` small rows are shuffled whatever the
    number of distinct items. Summing an item's kept counts gives a lower
    bound ``low`` on its rows that falls short by at most
    ``B = N / (counters + 1)`` in total over all tasks, N being the number of
    non-NULL rows (an exact count taken by a JVM-side scalar subquery). So
    every item with at least ``min_share * N`` rows is reported, a reported
    item has at least ``min_share * N - B`` rows, and the estimate
    ``low + B / 2`` is within ``B / 2`` of the truth.
    """
    present = df.where(F.col(column).isNotNull())
    n = present.select(F.count(F.lit(1))).scalar()
    bound = n / F.lit(counters + 1)
    summary = present.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _frequent_items(counters), _SUMMARY_SCHEMA
    )
    merged = summary.groupBy("item").agg(F.sum("cnt").alias("_low"))
    return merged.where(F.col("_low") + bound >= F.lit(min_share) * n).select(
        F.col("item").alias(column),
        F.round(F.col("_low") + bound / 2).cast("bigint").alias("estimated_plays"),
    )
