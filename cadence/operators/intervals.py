"""Date-interval operators: overlaps, merged clusters, cutoffs and day-range sums.

All intervals are closed date ranges ``[start, end]``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _bucket(day: Column, bucket_days: int) -> Column:
    return F.floor(F.datediff(day, _epoch()) / F.lit(bucket_days)).cast("bigint")


def overlapping_pairs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: str,
    end: str,
    payload: Sequence[str] = (),
    bucket_days: int = 14,
) -> DataFrame:
    """Pairs (a, b) of rows with equal keys, ``a.id < b.id`` and intersecting ranges.

    Ranges intersect when ``a.start <= b.end and b.start <= a.end``; one shared
    day is enough and inverted ranges are not excluded. NULL in any compared
    column never pairs. Repeated rows give repeated pairs.

    Instead of comparing every pair within a key (quadratic for an artist with
    many campaigns), each row is replicated into the fixed-width date buckets
    its span touches and rows are joined on (keys, bucket). For any qualifying
    pair, ``greatest(a.start, b.start)`` lies inside both spans, so keeping the
    pair only in that day's bucket reports it exactly once.

    Output: ``keys``, then ``a_<col>`` and ``b_<col>`` for id, start, end and payload.
    """
    cols = [id_col, start, end, *payload]
    base = df.where(_all_not_null([*keys, id_col, start, end])).select(*keys, *cols)
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    spread = base.withColumn("_bucket", F.explode(F.sequence(_bucket(lo, bucket_days), _bucket(hi, bucket_days))))
    a = spread.select(*keys, "_bucket", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = spread.select(*keys, "_bucket", *[F.col(c).alias(f"b_{c}") for c in cols])
    joined = a.join(b, [*keys, "_bucket"], "inner").where(
        (F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
        & (F.col(f"a_{start}") <= F.col(f"b_{end}"))
        & (F.col(f"b_{start}") <= F.col(f"a_{end}"))
        & (F.col("_bucket") == _bucket(F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}")), bucket_days))
    )
    return joined.select(*keys, *[f"a_{c}" for c in cols], *[f"b_{c}" for c in cols])


def interval_clusters(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sum_col: str | None = None,
) -> DataFrame:
    """Merge ranges of equal keys that share a day, chains included.

    Uses rows with all keys and both dates present and ``start <= end``.
    Output per cluster: ``keys``, ``cluster_start``, ``cluster_end``,
    ``row_count`` and ``value_sum`` (sum of non-NULL ``sum_col``; NULL if none).

    Rows are first collapsed to one row per (keys, start day) with a partial
    aggregation, so the ordered window that finds cluster boundaries sees at
    most one row per calendar day per key, however many rows a hot key has.
    A row opens a new cluster when it starts after every earlier end; ranges
    that only touch on consecutive days stay separate.
    """
    value = F.col(sum_col) if sum_col else F.lit(None).cast("decimal(18,2)")
    per_day = (
        df.where(_all_not_null([*keys, start, end]) & (F.col(start) <= F.col(end)))
        .groupBy(*keys, F.col(start).alias("_s"))
        .agg(
            F.max(end).alias("_e"),
            F.count(F.lit(1)).alias("_n"),
            F.sum(value).alias("_v"),
        )
    )
    ordered = Window.partitionBy(*keys).orderBy("_s")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("_e").over(before)
    flagged = per_day.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_s") > prev_end), F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_cluster", F.sum("_new").over(upto))
    return flagged.groupBy(*keys, "_cluster").agg(
        F.min("_s").alias("cluster_start"),
        F.max("_e").alias("cluster_end"),
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum("_v").alias("value_sum"),
    ).drop("_cluster")


def ended_after(df: DataFrame, end: str, cutoff) -> DataFrame:
    """Rows whose ``end`` is strictly after ``cutoff`` (a date); NULL ends excluded."""
    return df.where(F.col(end) > F.lit(cutoff).cast("date"))


def observation_status(start: str, end: str, cutoff) -> Column:
    """``unobserved`` when it starts after the cutoff, ``partial`` when it ends
    after it, else ``full``; NULL when either date is NULL."""
    c = F.lit(cutoff).cast("date")
    s, e = F.col(start), F.col(end)
    return (
        F.when(s.isNull() | e.isNull(), F.lit(None).cast("string"))
        .when(s > c, F.lit("unobserved"))
        .when(e > c, F.lit("partial"))
        .otherwise(F.lit("full"))
    )


def sums_over_day_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    spans: Sequence[tuple[str, str, str]],
    daily: DataFrame,
    day: str,
    value: str,
) -> DataFrame:
    """For each distinct (keys, span bounds), the sum of ``daily.value`` over each span's days.

    ``spans`` lists ``(start, end, name)`` column pairs of ``ranges``; the output
    has ``keys``, every bound column and one ``name`` column per span. A span's
    sum is the series' running total on its last day less that on the day before
    its first, so long spans cost no more than short ones, and the series is read
    once however many spans are summed. A span with no data, ``start > end`` or
    NULL bounds sums to 0 (not NULL).
    """
    bounds = list(dict.fromkeys(c for start, end, _ in spans for c in (start, end)))
    ends = []
    for i, (start, end, _) in enumerate(spans):
        valid = F.col(start) <= F.col(end)
        for day_of_total, sign in ((F.date_sub(start, 1), -1), (F.col(end), 1)):
            ends.append(F.struct(F.lit(i).alias("_span"), F.when(valid, day_of_total).alias("_day"), F.lit(sign).alias("_sign")))
    points = ranges.select(*keys, *bounds).distinct().select("*", F.inline(F.array(*ends)))

    series = daily.select(*keys, F.col(day).alias("_day"), F.col(value).alias("_value"))
    asked = points.where(_all_not_null([*keys, "_day"])).select(*keys, "_day", F.lit(0).cast("bigint").alias("_value"))
    upto = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = series.where(_all_not_null([*keys, "_day"])).unionByName(asked).groupBy(*keys, "_day").agg(F.sum("_value").alias("_value"))
    totals = totals.select(*keys, "_day", F.sum("_value").over(upto).alias("_total"))
    # Both sides may be large, so neither is to be sent whole to every task.
    part = F.col("_sign") * F.col("_total")
    return (
        points.join(totals.hint("merge"), [*keys, "_day"], "left")
        .groupBy(*keys, *bounds)
        .agg(*[F.coalesce(F.sum(F.when(F.col("_span") == i, part)), F.lit(0)).cast("bigint").alias(name) for i, (_, _, name) in enumerate(spans)])
    )


def sum_over_day_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    daily: DataFrame,
    day: str,
    value: str,
    name: str,
) -> DataFrame:
    """For each distinct (keys, start, end), the sum of ``daily.value`` over days in range (0 when none)."""
    return sums_over_day_ranges(ranges, keys, [(start, end, name)], daily, day, value)
