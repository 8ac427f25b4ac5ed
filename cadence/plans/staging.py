"""Cleaning jobs: staged views of artists, tracks and plays, and row-preserving annotations.

Every job here keeps every input row (no filter, join fan-out or
deduplication) and is a single narrow projection, so it runs in the scan's
own stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import genre_group, normalise_category, title_case, trim_spaces, unknown_if_missing
from cadence.operators.intervals import observation_status
from cadence.plans.common import join_spread
from cadence.sources import Sources, publish_view

# The last day of behavioural data; campaigns after it cannot be measured.
DEFAULT_CUTOFF = dt.date(2026, 8, 15)


def stage_artists(artists: DataFrame) -> DataFrame:
    """Trimmed key, title-cased name, trimmed genre and its family, lower-cased status."""
    return artists.select(
        trim_spaces("artist_id").alias("artist_id"),
        title_case(trim_spaces("artist_name")).alias("artist_name"),
        trim_spaces("genre").alias("genre"),
        genre_group("genre").alias("genre_group"),
        F.col("signed_date").cast("date").alias("signed_date"),
        normalise_category("artist_status").alias("artist_status"),
    )


def stage_tracks(tracks: DataFrame) -> DataFrame:
    """Trimmed ids and name (case kept); duration as a whole-number decimal(38,0)."""
    return tracks.select(
        trim_spaces("track_id").alias("track_id"),
        trim_spaces("artist_id").alias("artist_id"),
        trim_spaces("track_name").alias("track_name"),
        F.col("duration_ms").cast("decimal(38,0)").alias("duration_ms"),
        F.col("release_date").cast("date").alias("release_date"),
    )


def stage_stream_events(plays: DataFrame) -> DataFrame:
    """Trim the platform; trim and lower-case the source; label missing country and device.

    Idempotent: staging staged rows changes nothing.
    """
    return plays.select(
        "stream_id",
        "listener_id",
        "track_id",
        "stream_timestamp",
        "ms_played",
        trim_spaces("streaming_platform").alias("streaming_platform"),
        unknown_if_missing("country").alias("country"),
        normalise_category("stream_source").alias("stream_source"),
        unknown_if_missing("device_type").alias("device_type"),
    )


def stg_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged artists, published as the session view ``stg_artists``."""
    return publish_view(stage_artists(Sources(spark, sf_dir).artists), "stg_artists")


def stg_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged tracks, published as the session view ``stg_tracks``."""
    return publish_view(stage_tracks(Sources(spark, sf_dir).tracks), "stg_tracks")


def stg_stream_events(spark: SparkSession, sf_dir: str, database: str = "default") -> DataFrame:
    """Staged plays, stored as the catalog table ``stg_stream_events`` (replacing earlier contents)."""
    from cadence.sources.sinks import replace_table

    return replace_table(stage_stream_events(Sources(spark, sf_dir).stream_events), "stg_stream_events", database)


def track_durations(tracks: DataFrame) -> DataFrame:
    """One row per raw track_id: the largest positive duration_ms among its rows (NULL if none)."""
    return (
        tracks.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max(F.when(F.col("duration_ms") > 0, F.col("duration_ms"))).alias("_duration"))
    )


def mark_overages(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every play with ``is_overage``, ``overage_ms`` and ``ms_played_capped``.

    The duration is the largest positive duration among tracks rows with the
    exact raw track_id; tracks are first reduced to one row per id, so the
    left join can never multiply plays.
    """
    d = F.col("_duration")
    ms = F.col("ms_played")
    over = ms.isNotNull() & d.isNotNull() & (ms > d)
    joined = join_spread(plays, track_durations(tracks), "track_id", "left")
    return joined.select(
        *[F.col(c) for c in plays.columns],
        F.coalesce(over, F.lit(False)).alias("is_overage"),
        F.when(over, ms - d).cast("bigint").alias("overage_ms"),
        F.when(over, d).otherwise(ms).cast("bigint").alias("ms_played_capped"),
    )


def streams_overage_handling(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return mark_overages(src.stream_events, src.tracks)


def label_observation(campaigns: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return campaigns.withColumn("observation_status", observation_status("start_date", "end_date", cutoff))


def campaigns_observation_status(spark: SparkSession, sf_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Each campaign labelled full, partial or unobserved relative to the cutoff."""
    return label_observation(Sources(spark, sf_dir).marketing_campaigns, cutoff)
