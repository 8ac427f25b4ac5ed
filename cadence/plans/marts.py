"""Per-artist growth-quality mart: is stream growth built on fans or only on exposure?

Compares the last ``window_months`` fully observed months ("recent") with the
same number of months before them ("prior"). Growth counts as fan-driven
when plays grow while engagement per play and the share of intentional plays
(the listener chose the music: own playlists, library, search, album or
artist page) hold up; growth carried by editorial playlists, radio and
listeners who do not engage counts as exposure-driven. Campaign spend in the
recent window is reported beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import normalise_category, trim_spaces
from cadence.plans.common import last_observed_month, month_start, with_artist
from cadence.plans.staging import DEFAULT_CUTOFF, stage_artists
from cadence.sources import Sources

# Play sources where the listener chose the music, as opposed to programmed exposure.
INTENTIONAL_SOURCES = ("user_playlist", "library", "search", "album", "artist_page")
ENGAGEMENT_TYPES = ("save", "share", "playlist_add")


def _period(month: Column, recent_start: Column, prior_start: Column, last_month: Column) -> Column:
    return (
        F.when((month >= recent_start) & (month <= last_month), F.lit("recent"))
        .when((month >= prior_start) & (month < recent_start), F.lit("prior"))
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).cast("double")


def growth_quality_mart(
    spark: SparkSession,
    sf_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    window_months: int = 3,
    tolerance: float = 0.05,
) -> DataFrame:
    """One row per artist with plays in either window, with the measures and ``growth_driver``.

    ``growth_driver`` is ``new_audience`` (no prior plays), ``not_growing``,
    ``fan_relationship`` (plays grew and neither engagement per play nor the
    intentional share fell by more than ``tolerance``, relative) or ``exposure``.
    """
    src = Sources(spark, sf_dir)
    last_month = last_observed_month(cutoff)
    recent_start = F.add_months(last_month, -(window_months - 1))
    prior_start = F.add_months(last_month, -(2 * window_months - 1))

    # The window's first and last instants reach the scan as filters.
    first, end = (F.to_date(d).cast("timestamp_ntz") for d in (prior_start, F.add_months(last_month, 1)))
    plays = src.stream_events.where((F.col("stream_timestamp") >= first) & (F.col("stream_timestamp") < end))
    # A play with no source is not intentional (counted as 0, not left out).
    intentional = F.coalesce(normalise_category("stream_source").isin(*INTENTIONAL_SOURCES), F.lit(False)).cast("int")
    per_listener_month = plays.groupBy(
        "track_id", "listener_id", month_start("stream_timestamp").alias("month")
    ).agg(F.count(F.lit(1)).alias("_plays"), F.sum(intentional).alias("_intentional"))
    tagged = (
        per_listener_month.withColumn("period", _period(F.col("month"), recent_start, prior_start, last_month))
        .where(F.col("period").isNotNull())
        .transform(with_artist, src.tracks)
    )
    listener_id = F.col("listener_id")
    valid_listener = listener_id.isNotNull() & (trim_spaces(listener_id) != "")
    per_fan = tagged.groupBy("artist_id", "listener_id").agg(
        F.sum(F.when(F.col("period") == "prior", F.col("_plays")).otherwise(0)).alias("prior_plays"),
        F.sum(F.when(F.col("period") == "recent", F.col("_plays")).otherwise(0)).alias("recent_plays"),
        F.sum(F.when(F.col("period") == "prior", F.col("_intentional")).otherwise(0)).alias("prior_intentional"),
        F.sum(F.when(F.col("period") == "recent", F.col("_intentional")).otherwise(0)).alias("recent_intentional"),
    )
    per_artist = per_fan.groupBy("artist_id").agg(
        F.sum("prior_plays").cast("bigint").alias("prior_plays"),
        F.sum("recent_plays").cast("bigint").alias("recent_plays"),
        F.sum("prior_intentional").cast("bigint").alias("prior_intentional"),
        F.sum("recent_intentional").cast("bigint").alias("recent_intentional"),
        F.count(F.when(valid_listener & (F.col("prior_plays") > 0), True)).cast("bigint").alias("prior_listeners"),
        F.count(F.when(valid_listener & (F.col("recent_plays") > 0), True)).cast("bigint").alias("recent_listeners"),
        F.count(F.when(valid_listener & (F.col("prior_plays") > 0) & (F.col("recent_plays") > 0), True))
        .cast("bigint")
        .alias("retained_listeners"),
    )

    kind = normalise_category("event_type")
    actions = (
        src.engagement_events.where(F.col("event_timestamp").isNotNull() & kind.isin(*ENGAGEMENT_TYPES))
        .groupBy("track_id", month_start("event_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("period", _period(F.col("month"), recent_start, prior_start, last_month))
        .where(F.col("period").isNotNull())
        .transform(with_artist, src.tracks)
        .groupBy("artist_id")
        .agg(
            F.sum(F.when(F.col("period") == "prior", F.col("_n")).otherwise(0)).cast("bigint").alias("prior_engagements"),
            F.sum(F.when(F.col("period") == "recent", F.col("_n")).otherwise(0)).cast("bigint").alias("recent_engagements"),
        )
    )

    spend = (
        src.marketing_campaigns.where(F.col("start_date").isNotNull())
        .withColumn("artist_id", trim_spaces("artist_id"))
        .where(
            (month_start("start_date") >= recent_start) & (month_start("start_date") <= last_month)
        )
        .groupBy("artist_id")
        .agg(F.sum("spend").cast("decimal(38,2)").alias("recent_campaign_spend"))
    )
    names = (
        stage_artists(src.artists)
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"), F.min("genre_group").alias("genre_group"))
    )

    m = per_artist.join(actions, "artist_id", "left").join(spend, "artist_id", "left").join(names, "artist_id", "left")
    zero = F.lit(0).cast("bigint")
    prior_eng = F.coalesce(F.col("prior_engagements"), zero)
    recent_eng = F.coalesce(F.col("recent_engagements"), zero)
    prior_rate = _ratio(prior_eng, F.col("prior_plays"))
    recent_rate = _ratio(recent_eng, F.col("recent_plays"))
    prior_int = _ratio(F.col("prior_intentional"), F.col("prior_plays"))
    recent_int = _ratio(F.col("recent_intentional"), F.col("recent_plays"))
    growth = _ratio(F.col("recent_plays") - F.col("prior_plays"), F.col("prior_plays"))
    driver = (
        F.when((F.col("prior_plays") == 0) & (F.col("recent_plays") > 0), F.lit("new_audience"))
        .when(F.col("recent_plays") <= F.col("prior_plays"), F.lit("not_growing"))
        .when(
            (recent_rate >= prior_rate * (1 - tolerance)) & (recent_int >= prior_int * (1 - tolerance)),
            F.lit("fan_relationship"),
        )
        .otherwise(F.lit("exposure"))
    )
    return m.select(
        "artist_id",
        "artist_name",
        "genre_group",
        "prior_plays",
        "recent_plays",
        growth.alias("play_growth"),
        "prior_listeners",
        "recent_listeners",
        _ratio(F.col("retained_listeners"), F.col("recent_listeners")).alias("returning_listener_share"),
        _ratio(F.col("prior_plays"), F.col("prior_listeners")).alias("prior_plays_per_listener"),
        _ratio(F.col("recent_plays"), F.col("recent_listeners")).alias("recent_plays_per_listener"),
        prior_rate.alias("prior_engagement_rate"),
        recent_rate.alias("recent_engagement_rate"),
        prior_int.alias("prior_intentional_share"),
        recent_int.alias("recent_intentional_share"),
        F.col("recent_campaign_spend"),
        driver.alias("growth_driver"),
    )
