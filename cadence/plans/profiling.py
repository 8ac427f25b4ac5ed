"""Profiling and audit jobs over the raw sources.

They read the raw tables as delivered, so grouping, distinct counts and joins
see untrimmed, case-sensitive values: the point is to expose the defects that
staging later repairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import count_where, exact_mean, rounded_ratio
from cadence.operators.integrity import duplicate_groups, events_without_prior, orphan_key_count
from cadence.operators.intervals import ended_after, overlapping_pairs
from cadence.operators.profile import blanks, distinct, missing, nulls, rows, table_profile, value_counts
from cadence.plans.staging import DEFAULT_CUTOFF
from cadence.sources import Sources

# ---------------------------------------------------------------- artists


def artists_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).artists,
        {
            "total_rows": rows(),
            "distinct_artist_ids": distinct("artist_id"),
            "null_artist_ids": nulls("artist_id"),
            "blank_artist_ids": blanks("artist_id"),
        },
    )


def artists_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).artists,
        {
            "missing_artist_names": missing("artist_name"),
            "missing_genres": missing("genre"),
            "missing_signed_dates": nulls("signed_date"),
            "missing_artist_statuses": missing("artist_status"),
            "earliest_signed_date": F.min("signed_date"),
            "latest_signed_date": F.max("signed_date"),
        },
    )


def artists_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).artists, "artist_status", "artist_count", order="count")


def artists_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).artists, "genre", "artist_count")


# ---------------------------------------------------------------- tracks


def tracks_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).tracks,
        {
            "total_rows": rows(),
            "distinct_track_ids": distinct("track_id"),
            "distinct_track_names": distinct("track_name"),
            "null_track_ids": nulls("track_id"),
            "blank_track_ids": blanks("track_id"),
            "impossible_duration": count_where(F.col("duration_ms") <= 0),
        },
    )


def tracks_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).tracks,
        {
            "missing_artist_id": missing("artist_id"),
            "missing_track_name": missing("track_name"),
            "missing_duration_ms": nulls("duration_ms"),
            "missing_release_date": nulls("release_date"),
            "earliest_release_date": F.min("release_date"),
            "latest_release_date": F.max("release_date"),
        },
    )


def tracks_orphan_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return orphan_key_count(src.tracks, "artist_id", src.artists, "artist_id", "missing_artist_ids")


def tracks_duration_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    extremes = Sources(spark, sf_dir).tracks.agg(
        F.min("duration_ms").alias("shortest_track_ms"),
        F.max("duration_ms").alias("longest_track_ms"),
    )
    return extremes.select(
        "shortest_track_ms",
        "longest_track_ms",
        rounded_ratio("shortest_track_ms", F.lit(60000), 2).alias("shortest_track_minutes"),
        rounded_ratio("longest_track_ms", F.lit(60000), 2).alias("longest_track_minutes"),
    )


# ---------------------------------------------------------------- plays

def streams_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).stream_events,
        {
            "total_rows": rows(),
            "distinct_stream_ids": distinct("stream_id"),
            "missing_stream_ids": missing("stream_id"),
            "missing_listener_ids": missing("listener_id"),
            "missing_track_ids": missing("track_id"),
            "missing_stream_timestamps": nulls("stream_timestamp"),
            "missing_ms_played": nulls("ms_played"),
            "missing_platforms": missing("streaming_platform"),
            "missing_countries": missing("country"),
            "missing_stream_sources": missing("stream_source"),
            "missing_device_types": missing("device_type"),
        },
    )


def streams_by_platform(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).stream_events, "streaming_platform", "stream_count")


def streams_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).stream_events, "stream_source", "stream_count")


def streams_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).stream_events, "device_type", "stream_count")


def streams_orphan_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return orphan_key_count(src.stream_events, "track_id", src.tracks, "track_id", "missing_track_ids")


def _with_track_rows(rows_: DataFrame, src: Sources) -> DataFrame:
    """Pairs (row, tracks row) with exactly equal raw track_id (inner join, fan-out kept)."""
    tracks = src.tracks.where(F.col("track_id").isNotNull()).select("track_id", "duration_ms", "release_date")
    return rows_.join(tracks, "track_id", "inner")


def _events_before_release() -> F.Column:
    """How many of the events counted per track and day came before the track's release."""
    early = F.when(F.col("day") < F.col("release_date"), F.col("events")).otherwise(0)
    return F.coalesce(F.sum(early), F.lit(0)).cast("bigint")


def streams_range_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranges over plays of known tracks. Plays are reduced to one row per track and day before the join."""
    src = Sources(spark, sf_dir)
    daily = src.stream_events.groupBy("track_id", F.to_date("stream_timestamp").alias("day")).agg(
        F.min("stream_timestamp").alias("first"),
        F.max("stream_timestamp").alias("last"),
        F.min("ms_played").alias("shortest"),
        F.max("ms_played").alias("longest"),
        F.count(F.lit(1)).alias("events"),
    )
    diff = F.col("longest") - F.col("duration_ms")
    return _with_track_rows(daily, src).agg(
        F.min("first").alias("earliest_stream"),
        F.max("last").alias("latest_stream"),
        F.min("shortest").alias("minimum_ms_played"),
        F.max("longest").alias("maximum_ms_played"),
        F.max(F.when(diff > 0, diff)).alias("maximum_overage_ms"),
        _events_before_release().alias("streams_before_release"),
    )


def streams_overage_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    pairs = _with_track_rows(src.stream_events, src)
    diff = F.col("ms_played") - F.col("duration_ms")
    positive = F.when(diff > 0, diff)
    return pairs.agg(
        count_where(diff > 0).alias("any_overage"),
        count_where(diff > 1000).alias("over_by_more_than_1_second"),
        count_where(diff > 5000).alias("over_by_more_than_5_seconds"),
        count_where(diff > 10000).alias("over_by_more_than_10_seconds"),
        F.min(positive).alias("minimum_overage_ms"),
        F.max(diff).alias("maximum_difference_ms"),
        exact_mean(positive, 0, 2).alias("average_overage_ms"),
    )


# ---------------------------------------------------------------- engagements


def engagements_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).engagement_events,
        {
            "total_rows": rows(),
            "distinct_engagement_ids": distinct("engagement_id"),
            "missing_engagement_ids": missing("engagement_id"),
            "missing_listener_ids": missing("listener_id"),
            "missing_track_ids": missing("track_id"),
            "missing_event_timestamps": nulls("event_timestamp"),
            "missing_event_types": missing("event_type"),
        },
    )


def engagements_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).engagement_events, "event_type", "event_count")


def engagements_orphan_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return orphan_key_count(src.engagement_events, "track_id", src.tracks, "track_id", "unknown_track_ids")


def engagements_release_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time range of engagements with known tracks, reduced to one row per track and day before the join."""
    src = Sources(spark, sf_dir)
    moment = F.col("event_timestamp")
    daily = src.engagement_events.groupBy("track_id", F.to_date(moment).alias("day"))
    daily = daily.agg(F.min(moment).alias("first"), F.max(moment).alias("last"), F.count(F.lit(1)).alias("events"))
    return _with_track_rows(daily, src).agg(
        F.min("first").alias("min_event_date"),
        F.max("last").alias("max_event_date"),
        _events_before_release().alias("events_before_release"),
    )


def engagements_without_prior_stream_rows(src: Sources) -> DataFrame:
    """Engagement rows with no play of that track by that listener at or before them."""
    return events_without_prior(
        src.engagement_events,
        ["listener_id", "track_id"],
        "event_timestamp",
        src.stream_events.select(
            "listener_id", "track_id", F.col("stream_timestamp").alias("event_timestamp")
        ),
        "event_timestamp",
    ).select(*src.engagement_events.columns)


def engagements_without_prior_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows_ = engagements_without_prior_stream_rows(Sources(spark, sf_dir))
    return rows_.agg(F.count(F.lit(1)).cast("bigint").alias("engagements_without_prior_stream"))


def engagements_without_prior_stream_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    return engagements_without_prior_stream_rows(Sources(spark, sf_dir))


def engagements_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_groups(
        Sources(spark, sf_dir).engagement_events,
        ["listener_id", "track_id", "event_timestamp", "event_type"],
        "duplicate_count",
    )


# ---------------------------------------------------------------- campaigns


def campaigns_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).marketing_campaigns,
        {
            "total_rows": rows(),
            "distinct_campaign_ids": distinct("campaign_id"),
            "missing_campaign_ids": missing("campaign_id"),
            "missing_campaign_names": missing("campaign_name"),
            "missing_artist_ids": missing("artist_id"),
            "missing_channels": missing("channel"),
            "missing_start_dates": nulls("start_date"),
            "missing_end_dates": nulls("end_date"),
            "missing_spend": nulls("spend"),
        },
    )


def campaigns_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_counts(Sources(spark, sf_dir).marketing_campaigns, "channel", "campaign_count")


def campaigns_orphan_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return orphan_key_count(src.marketing_campaigns, "artist_id", src.artists, "artist_id", "missing_artist_ids")


def campaigns_spend_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_profile(
        Sources(spark, sf_dir).marketing_campaigns,
        {
            "impossible_dates": count_where(F.col("start_date") > F.col("end_date")),
            "impossible_spend": count_where(F.col("spend") < 0),
            "total_spend": F.sum("spend").cast("decimal(38,2)"),
            "minimum_spend": F.min("spend"),
            "maximum_spend": F.max("spend"),
            "avg_spend": exact_mean("spend", 2, 2),
            "earliest_campaign_start": F.min("start_date"),
            "latest_campaign_end": F.max("end_date"),
        },
    )


def campaigns_past_cutoff(spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return ended_after(Sources(spark, sf_dir).marketing_campaigns, "end_date", cutoff).orderBy("end_date")


def campaigns_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = overlapping_pairs(
        Sources(spark, sf_dir).marketing_campaigns,
        ["artist_id", "channel"],
        "campaign_id",
        "start_date",
        "end_date",
        payload=["campaign_name"],
    )
    out = pairs.select(
        "artist_id",
        "channel",
        *[
            F.col(f"{side}_{src}").alias(f"campaign_{side}_{dst}")
            for side in ("a", "b")
            for src, dst in (
                ("campaign_id", "id"),
                ("campaign_name", "name"),
                ("start_date", "start_date"),
                ("end_date", "end_date"),
            )
        ],
    )
    return out.orderBy("artist_id", "channel", "campaign_a_start_date")
