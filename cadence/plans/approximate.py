"""Approximate dashboards over the play log: daily reach, track reach, listening-time quantiles, top tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import trim_spaces
from cadence.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from cadence.sources import Sources


def daily_active_listeners_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: estimated distinct non-empty listeners and exact plays."""
    plays = Sources(spark, sf_dir).stream_events.where(F.col("stream_timestamp").isNotNull())
    listener = F.when(trim_spaces("listener_id") != "", F.col("listener_id"))
    return approx_distinct_by(
        plays.withColumn("play_date", F.to_date("stream_timestamp")), ["play_date"], listener, "approx_listeners"
    ).select("play_date", "approx_listeners", "plays")


def track_listeners_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per played track id: distinct listeners (counted exactly) and exact plays.

    A reach figure within 5% for every track would need a HyperLogLog++
    buffer of about 12 KB per track in every task (Spark's sketch is always
    dense), so with millions of tracks the sketches would outweigh the data.
    Distinct (track, listener) pairs, combined map-side and then counted per
    track, cost less here and give the exact count, which meets any error
    bound. Daily reach, with few keys and large counts, keeps the sketch.
    """
    plays = Sources(spark, sf_dir).stream_events.where(F.col("track_id").isNotNull())
    per_pair = plays.groupBy("track_id", "listener_id").agg(F.count(F.lit(1)).alias("_plays"))
    return per_pair.groupBy("track_id").agg(
        F.count("listener_id").cast("bigint").alias("approx_listeners"),
        F.sum("_plays").cast("bigint").alias("plays"),
    )


def ms_played_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per trimmed platform: plays and approximate median, 90th and 99th percentile of ms_played."""
    plays = Sources(spark, sf_dir).stream_events.withColumn("streaming_platform", trim_spaces("streaming_platform"))
    return approx_quantiles_by(
        plays, ["streaming_platform"], "ms_played", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    )


def top_tracks_approx(spark: SparkSession, sf_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tracks with at least ``min_share`` of all plays, with estimated play counts."""
    return heavy_hitters(Sources(spark, sf_dir).stream_events, "track_id", min_share)
