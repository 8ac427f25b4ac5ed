"""Declared schemas of the five raw music-streaming sources.

Every column is nullable: finding NULLs is part of the work. IDs are text and
compared exactly; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("signed_date", T.DateType()),
        T.StructField("artist_status", T.StringType()),
    ]
)

TRACKS = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("release_date", T.DateType()),
    ]
)

STREAM_EVENTS = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("listener_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("stream_timestamp", T.TimestampNTZType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("streaming_platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("stream_source", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

ENGAGEMENT_EVENTS = T.StructType(
    [
        T.StructField("engagement_id", T.StringType()),
        T.StructField("listener_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
    ]
)

MARKETING_CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("spend", T.DecimalType(18, 2)),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "artists": ARTISTS,
    "tracks": TRACKS,
    "stream_events": STREAM_EVENTS,
    "engagement_events": ENGAGEMENT_EVENTS,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Staged views produced by the cleaning jobs.
STG_ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("genre_group", T.StringType()),
        T.StructField("signed_date", T.DateType()),
        T.StructField("artist_status", T.StringType()),
    ]
)

STG_TRACKS = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("duration_ms", T.DecimalType(38, 0)),
        T.StructField("release_date", T.DateType()),
    ]
)
