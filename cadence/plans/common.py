"""Shared building blocks: resolving a play's artist and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import non_empty_trimmed, trim_spaces


def track_artist_map(tracks: DataFrame) -> DataFrame:
    """One row per space-trimmed track_id: the artist that owns it.

    Among tracks rows whose trimmed track_id is the key, the owner is the
    smallest (binary order) non-empty trimmed artist_id; ids with no such
    artist are absent. The result has one row per key, so joining it never
    multiplies the rows on the other side. Join it to a play's or an
    engagement's raw track_id.
    """
    return (
        tracks.select(trim_spaces("track_id").alias("track_id"), non_empty_trimmed("artist_id").alias("artist_id"))
        .where(F.col("track_id").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("track_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Join ``lookup`` (one row per key) to rows of which one key may have a large share.

    Each lookup row is repeated per salt, and a row's salt comes from a hash of its other columns, so
    a chart hit's rows, and those without a key, go to ``salts`` tasks instead of one.
    """
    others = [F.col(c) for c in rows.columns if c != key]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(salts).cast("bigint")))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    return salted.join(lookup.withColumn("_salt", each), [key, "_salt"], how).drop("_salt")


def with_artist(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the artist of each row's ``track_id``; rows without a known artist are left out."""
    return join_spread(rows, track_artist_map(tracks), "track_id")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def last_observed_month(cutoff) -> Column:
    """First day of the last calendar month that ends on or before ``cutoff``."""
    c = F.lit(cutoff).cast("date")
    return F.add_months(F.trunc(F.date_add(c, 1), "month"), -1)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
