"""Whom artists reach: audiences that overlap, and what a release adds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import is_missing, non_empty_trimmed
from cadence.operators.overlap import most_overlapping
from cadence.plans.common import join_spread, with_artist
from cadence.plans.staging import DEFAULT_CUTOFF
from cadence.sources import Sources
from cadence.sources.sinks import written_once


def artist_audience_overlap(spark: SparkSession, sf_dir: str, best: int = 10) -> DataFrame:
    """For each artist, the artists whose audiences are most similar to its own (Jaccard)."""
    src = Sources(spark, sf_dir)
    heard = src.stream_events.where(~is_missing("listener_id") & F.col("track_id").isNotNull()).select("track_id", "listener_id").distinct()
    fans = written_once(with_artist(heard, src.tracks).select("artist_id", "listener_id").distinct(), "audiences")
    return most_overlapping(fans, "artist_id", "listener_id", best).toDF(
        "artist_id", "overlap_rank", "other_artist_id", "shared_listeners", "similarity"
    )


def release_debut_performance(
    spark: SparkSession, sf_dir: str, first_day: dt.date = dt.date(2025, 8, 16), cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Plays and listeners in the first four weeks of each release, against the artist's release before it.

    A release is all tracks of one artist and release date. Only releases whose four weeks lie within
    the observed days are listed, also those without plays. New listeners had no play of the artist before.
    """
    src = Sources(spark, sf_dir)
    tracks = src.tracks.select(non_empty_trimmed("track_id").alias("track_id"), non_empty_trimmed("artist_id").alias("artist_id"), "release_date")
    tracks = tracks.where("track_id IS NOT NULL").groupBy("track_id").agg(F.min("artist_id").alias("artist_id"), F.min("release_date").alias("release_date"))
    tracks = tracks.where("artist_id IS NOT NULL AND release_date IS NOT NULL")
    observed = F.col("release_date").between(F.lit(first_day), F.date_sub(F.lit(cutoff), 27))
    release = ["artist_id", "release_date"]
    releases = tracks.where(observed).groupBy(*release).agg(F.count(F.lit(1)).alias("tracks"))

    listener = F.when(~is_missing("listener_id"), F.col("listener_id")).alias("listener_id")
    plays = src.stream_events.where("stream_timestamp IS NOT NULL AND track_id IS NOT NULL")
    daily = plays.groupBy("track_id", listener, F.to_date("stream_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    first = F.min("day").over(Window.partitionBy("artist_id", "listener_id"))
    heard = join_spread(daily, tracks, "track_id").withColumn("first", first)
    age = F.date_diff("day", "release_date")
    per_listener = heard.where(observed & age.between(0, 27)).groupBy(*release, "listener_id").agg(
        F.sum(F.when(age < 7, F.col("plays")).otherwise(0)).alias("week"), F.sum("plays").alias("weeks"), F.min("first").alias("first")
    )
    known = F.col("listener_id").isNotNull()
    debut = per_listener.groupBy(*release).agg(
        F.sum("week").alias("plays_week_1"),
        F.sum("weeks").alias("plays_4_weeks"),
        F.count_if(known).alias("listeners"),
        F.count_if(known & (F.col("first") >= F.col("release_date"))).alias("new_listeners"),
    )
    before = F.lag("plays_4_weeks").over(Window.partitionBy("artist_id").orderBy("release_date"))
    return releases.join(debut, release, "left").fillna(0).withColumn("previous_plays_4_weeks", before)


def channel_fan_cost(spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """What each lasting new listener costs by marketing channel.

    A listener won while several campaigns of the artist ran counts an equal share to each. They last
    if they play the artist again within 28 days. Listeners are counted per artist and day before they
    meet the campaigns.
    """
    src = Sources(spark, sf_dir)
    campaigns = src.marketing_campaigns.distinct().where(~is_missing("campaign_id") & ~is_missing("artist_id") & (F.col("spend") >= 0))
    campaigns = campaigns.where((F.col("start_date") <= F.col("end_date")) & (F.col("end_date") <= F.date_sub(F.lit(cutoff), 28)))
    campaigns = campaigns.select(
        non_empty_trimmed("artist_id").alias("artist_id"),
        F.coalesce(F.lower(non_empty_trimmed("channel")), F.lit("unknown")).alias("channel_group"),
        "start_date",
        "end_date",
        "spend",
    )

    plays = src.stream_events.where(~is_missing("listener_id") & F.col("stream_timestamp").isNotNull() & F.col("track_id").isNotNull())
    days = with_artist(plays.select("track_id", "listener_id", F.to_date("stream_timestamp").alias("day")).distinct(), src.tracks)
    first = F.min("day").over(Window.partitionBy("artist_id", "listener_id"))
    days = days.withColumn("first", first).withColumn("again", F.date_diff("day", "first").between(1, 28))
    won = days.groupBy("artist_id", "listener_id").agg(F.min("first").alias("first"), F.max(F.col("again").cast("int")).alias("lasts"))
    won = won.groupBy("artist_id", "first").agg(F.count(F.lit(1)).alias("listeners"), F.sum("lasts").alias("lasting"))

    running = won.join(campaigns, "artist_id").where(F.col("first").between(F.col("start_date"), F.col("end_date")))
    credited = running.groupBy("artist_id", "first", "listeners", "lasting", "channel_group").agg(F.count(F.lit(1)).alias("own"))
    share = F.col("own") / F.sum("own").over(Window.partitionBy("artist_id", "first"))
    credited = credited.withColumn("share", share).groupBy("channel_group").agg(
        F.sum(F.col("listeners") * F.col("share")).alias("new_listeners"), F.sum(F.col("lasting") * F.col("share")).alias("lasting_listeners")
    )
    channels = campaigns.groupBy("channel_group").agg(F.count(F.lit(1)).alias("campaigns"), F.sum("spend").cast("decimal(38,2)").alias("total_spend"))
    cost = F.col("total_spend").cast("double") / F.nullif("lasting_listeners", F.lit(0.0))
    result = channels.join(credited, "channel_group", "left").fillna(0.0, ["new_listeners", "lasting_listeners"])
    return result.withColumn("cost_per_lasting_listener", cost)
