"""Listener, track and artist analytics over plays and engagements.

Growth, acquisition, retention and engagement measures. Plays are always
reduced by a partial aggregation (per track, per listener and track, or per
day) before they meet the track catalogue, so the shuffle carries compact
per-key rows and a chart hit that carries a large share of all plays becomes
a single pre-aggregated row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import count_where, normalise_category, trim_spaces
from cadence.plans.common import last_observed_month, month_start, months_between_starts, with_artist
from cadence.plans.staging import DEFAULT_CUTOFF, stage_artists, stage_tracks
from cadence.sources import Sources

ENGAGEMENT_TYPES = ("save", "share", "playlist_add")


def _valid_listener() -> F.Column:
    return F.col("listener_id").isNotNull() & (trim_spaces("listener_id") != F.lit(""))


def artist_play_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per artist: plays, distinct listeners, distinct tracks played, listening time."""
    src = Sources(spark, sf_dir)
    per_pair = src.stream_events.groupBy("track_id", "listener_id").agg(
        F.count(F.lit(1)).alias("_plays"), F.sum("ms_played").alias("_ms")
    )
    return (
        per_pair.transform(with_artist, src.tracks)
        .groupBy("artist_id")
        .agg(
            F.sum("_plays").cast("bigint").alias("plays"),
            F.count_distinct("listener_id").cast("bigint").alias("listeners"),
            F.count_distinct("track_id").cast("bigint").alias("tracks_played"),
            F.sum("_ms").cast("bigint").alias("total_ms_played"),
        )
    )


def track_play_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per played raw track_id: plays, listeners, listening time, first and last play, catalogue flag."""
    src = Sources(spark, sf_dir)
    per_track = (
        src.stream_events.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("plays"),
            F.count_distinct("listener_id").cast("bigint").alias("listeners"),
            F.sum("ms_played").cast("bigint").alias("total_ms_played"),
            F.min("stream_timestamp").alias("first_play"),
            F.max("stream_timestamp").alias("last_play"),
        )
    )
    catalogue = src.tracks.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    catalogue = catalogue.withColumn("in_catalogue", F.lit(True))
    return per_track.join(catalogue, "track_id", "left").select(
        *per_track.columns, F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue")
    )


def listener_engagement_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listener: plays, saves, shares, playlist adds and engagements per hundred plays.

    Plays and engagements are stacked into one narrow relation and summed in a
    single aggregation, rather than aggregating each and joining.
    """
    src = Sources(spark, sf_dir)
    kind = normalise_category("event_type")
    plays = src.stream_events.where(_valid_listener()).select(
        "listener_id",
        F.lit(1).alias("p"),
        F.lit(0).alias("s"),
        F.lit(0).alias("h"),
        F.lit(0).alias("a"),
    )
    actions = src.engagement_events.where(_valid_listener()).select(
        "listener_id",
        F.lit(0).alias("p"),
        (kind == "save").cast("int").alias("s"),
        (kind == "share").cast("int").alias("h"),
        (kind == "playlist_add").cast("int").alias("a"),
    )
    totals = plays.unionByName(actions).groupBy("listener_id").agg(
        F.sum("p").cast("bigint").alias("plays"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("saves"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("shares"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("playlist_adds"),
    )
    engaged = F.col("saves") + F.col("shares") + F.col("playlist_adds")
    return totals.withColumn(
        "engagements_per_100_plays",
        F.when(F.col("plays") > 0, F.lit(100.0) * engaged / F.col("plays")).cast("double"),
    )


def artist_engagement_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per artist: plays, saves, shares, playlist adds and engagements per play."""
    src = Sources(spark, sf_dir)
    kind = normalise_category("event_type")
    plays = src.stream_events.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("p"), F.lit(0).alias("s"), F.lit(0).alias("h"), F.lit(0).alias("a"), F.lit(0).alias("e")
    )
    actions = src.engagement_events.groupBy("track_id").agg(
        F.lit(0).alias("p"),
        count_where(kind == "save").alias("s"),
        count_where(kind == "share").alias("h"),
        count_where(kind == "playlist_add").alias("a"),
        F.count(F.lit(1)).alias("e"),
    )
    per_track = plays.unionByName(actions)
    totals = (
        per_track.transform(with_artist, src.tracks)
        .groupBy("artist_id")
        .agg(
            F.sum("p").cast("bigint").alias("plays"),
            F.sum("s").cast("bigint").alias("saves"),
            F.sum("h").cast("bigint").alias("shares"),
            F.sum("a").cast("bigint").alias("playlist_adds"),
        )
    )
    engaged = F.col("saves") + F.col("shares") + F.col("playlist_adds")
    return totals.withColumn(
        "engagement_rate", F.when(F.col("plays") > 0, engaged / F.col("plays")).cast("double")
    )


def _artist_plays(src: Sources, require_listener: bool, per_listener: bool = True) -> DataFrame:
    """Plays with a timestamp (and optionally a non-empty listener), tagged with their artist.

    Rows are grouped per track and day, and per listener where asked for, before the artist lookup.
    """
    plays = src.stream_events.where(F.col("stream_timestamp").isNotNull())
    if require_listener:
        plays = plays.where(_valid_listener())
    listener = ["listener_id"] if per_listener else []
    daily = plays.groupBy("track_id", *listener, F.to_date("stream_timestamp").alias("play_date")).agg(
        F.count(F.lit(1)).alias("_plays"), F.min("stream_timestamp").alias("_first_ts")
    )
    return daily.transform(with_artist, src.tracks)


def artist_monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly plays and listeners per artist, with change on the previous calendar month."""
    src = Sources(spark, sf_dir)
    monthly = (
        _artist_plays(src, require_listener=False)
        .groupBy("artist_id", month_start("play_date").alias("month"))
        .agg(
            F.sum("_plays").cast("bigint").alias("plays"),
            F.count_distinct("listener_id").cast("bigint").alias("listeners"),
        )
    )
    # The previous calendar month is the previous row of the artist's months when it is
    # exactly one month earlier; an artist has at most one row per calendar month.
    by_month = Window.partitionBy("artist_id").orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months("month", -1)
    prev_plays = F.when(adjacent, F.lag("plays").over(by_month)).otherwise(F.lit(0)).cast("bigint")
    prev_listeners = F.when(adjacent, F.lag("listeners").over(by_month)).otherwise(F.lit(0)).cast("bigint")
    with_previous = monthly.select(
        "artist_id",
        "month",
        "plays",
        "listeners",
        prev_plays.alias("previous_month_plays"),
        prev_listeners.alias("previous_month_listeners"),
    )
    previous = F.col("previous_month_plays")
    return with_previous.withColumn(
        "play_growth", F.when(previous > 0, (F.col("plays") - previous) / previous).cast("double")
    )


def _first_play_of_artist(src: Sources) -> DataFrame:
    """Per (artist, listener): the date of the listener's first play of the artist."""
    return (
        _artist_plays(src, require_listener=True)
        .groupBy("artist_id", "listener_id")
        .agg(F.min("play_date").alias("first_date"))
    )


def artist_monthly_new_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per artist and month: listeners whose first play of the artist falls in it, and the running total."""
    src = Sources(spark, sf_dir)
    new = (
        _first_play_of_artist(src)
        .groupBy("artist_id", month_start("first_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_listeners"))
    )
    running = Window.partitionBy("artist_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return new.withColumn("cumulative_listeners", F.sum("new_listeners").over(running).cast("bigint"))


def artist_listener_retention(spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly cohort retention per artist over fully observed months.

    A cohort is the listeners whose first play of the artist is in a month;
    ``retained_listeners`` counts cohort members who play the artist in the
    month ``months_since`` later. Every offset from 0 to the last observed
    month is reported, zeros included.
    """
    src = Sources(spark, sf_dir)
    last_month = last_observed_month(cutoff)
    plays = _artist_plays(src, require_listener=True)
    active = plays.select("artist_id", "listener_id", month_start("play_date").alias("active_month")).distinct()
    # The cohort is the listener's first active month; a window over the handful of
    # active months per (artist, listener) finds it without a second aggregation and join.
    cohort = F.min("active_month").over(Window.partitionBy("artist_id", "listener_id"))
    retained = (
        active.withColumn("cohort_month", cohort)
        .where((F.col("cohort_month") <= last_month) & (F.col("active_month") <= last_month))
        .groupBy(
            "artist_id",
            "cohort_month",
            months_between_starts(F.col("active_month"), F.col("cohort_month")).alias("months_since"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("retained_listeners"))
    )
    # One row per cohort holding its counts by offset: at most one entry per calendar
    # month. Every cohort member is active in its cohort month, so offset 0 is the
    # cohort size; offsets with no returning listener read as 0.
    per_cohort = retained.groupBy("artist_id", "cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "retained_listeners"))).alias("_by_offset")
    )
    grid = per_cohort.select(
        "artist_id",
        "cohort_month",
        F.element_at("_by_offset", F.lit(0)).alias("cohort_size"),
        "_by_offset",
        F.explode(F.sequence(F.lit(0), months_between_starts(last_month, F.col("cohort_month")))).alias("months_since"),
    )
    kept = F.coalesce(F.try_element_at("_by_offset", F.col("months_since")), F.lit(0)).cast("bigint")
    return grid.select(
        "artist_id",
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        kept.alias("retained_listeners"),
        (kept / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def daily_active_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per calendar day: distinct non-empty listeners and plays."""
    plays = Sources(spark, sf_dir).stream_events.where(F.col("stream_timestamp").isNotNull())
    return plays.groupBy(F.to_date("stream_timestamp").alias("play_date")).agg(
        F.count_distinct(F.when(_valid_listener(), F.col("listener_id"))).cast("bigint").alias("active_listeners"),
        F.count(F.lit(1)).cast("bigint").alias("plays"),
    )


def listener_first_play(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (listener, track): first and last play time and the number of plays."""
    plays = Sources(spark, sf_dir).stream_events.where(
        F.col("listener_id").isNotNull() & F.col("track_id").isNotNull()
    )
    return plays.groupBy("listener_id", "track_id").agg(
        F.min("stream_timestamp").alias("first_stream_timestamp"),
        F.max("stream_timestamp").alias("last_stream_timestamp"),
        F.count(F.lit(1)).cast("bigint").alias("play_count"),
    )


def top_tracks_per_artist(spark: SparkSession, sf_dir: str, top_n: int = 3) -> DataFrame:
    """Each artist's most played tracks (ties by track_id), ranks 1..top_n.

    Spark applies the rank limit inside each map task before the shuffle
    (a partial window group limit), so an artist with a huge catalogue sends
    at most ``top_n`` candidates per task.
    """
    src = Sources(spark, sf_dir)
    per_track = (
        src.stream_events.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("plays"))
        .transform(with_artist, src.tracks)
    )
    rank = Window.partitionBy("artist_id").orderBy(F.desc("plays"), F.asc("track_id"))
    return (
        per_track.withColumn("track_rank", F.row_number().over(rank))
        .where(F.col("track_rank") <= top_n)
        .select("artist_id", F.col("track_rank").cast("int").alias("track_rank"), "track_id", "plays")
    )


def track_completion_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per catalogue track with a positive duration: plays, full and short plays, mean completion."""
    src = Sources(spark, sf_dir)
    durations = (
        src.tracks.where(F.col("track_id").isNotNull() & (F.col("duration_ms") > 0))
        .groupBy("track_id")
        .agg(F.max("duration_ms").alias("duration_ms"))
    )
    per_length = (
        src.stream_events.where(F.col("ms_played").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("track_id", "ms_played")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_length.join(durations, "track_id", "inner")
    d = F.col("duration_ms")
    n = F.col("_n")
    return joined.groupBy("track_id", "duration_ms").agg(
        F.sum(n).cast("bigint").alias("plays"),
        F.sum(F.when(F.col("ms_played") >= d, n).otherwise(0)).cast("bigint").alias("full_plays"),
        F.sum(F.when(F.col("ms_played") < 30000, n).otherwise(0)).cast("bigint").alias("short_plays"),
        (F.sum(n * F.col("ms_played").cast("double") / d.cast("double")) / F.sum(n)).cast("double").alias("mean_completion"),
    ).select("track_id", F.col("duration_ms").cast("bigint"), "plays", "full_plays", "short_plays", "mean_completion")


def artist_catalog_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per staged artist id on tracks: catalogue size, valid duration, release range, known flag."""
    src = Sources(spark, sf_dir)
    tracks = stage_tracks(src.tracks).where(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
    per_artist = tracks.groupBy("artist_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("track_rows"),
        F.count_distinct(F.when(F.col("track_id") != "", F.col("track_id"))).cast("bigint").alias("distinct_tracks"),
        F.sum(F.when(F.col("duration_ms") > 0, F.col("duration_ms"))).cast("decimal(38,0)").alias("total_duration_ms"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    known = (
        stage_artists(src.artists).select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
        .withColumn("known_artist", F.lit(True))
    )
    return per_artist.join(known, "artist_id", "left").select(
        *per_artist.columns, F.coalesce(F.col("known_artist"), F.lit(False)).alias("known_artist")
    )


def artist_genre_group_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged artists per genre family: rows and distinct non-empty ids."""
    staged = stage_artists(Sources(spark, sf_dir).artists)
    return staged.groupBy("genre_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("artist_rows"),
        F.count_distinct(F.when(F.col("artist_id") != "", F.col("artist_id"))).cast("bigint").alias("distinct_artists"),
    )


def streams_dimension_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays and listening time over every grouping of platform, country and device.

    ``grouping_level`` sets bit 4 when platform is grouped away, 2 for
    country and 1 for device (7 is the grand total).
    """
    from cadence.plans.staging import stage_stream_events

    dimensions = ["streaming_platform", "country", "device_type"]
    # Summed per combination first, so the cube expands those rows and not every play.
    combined = (
        stage_stream_events(Sources(spark, sf_dir).stream_events)
        .groupBy(*dimensions)
        .agg(F.count(F.lit(1)).alias("_plays"), F.sum("ms_played").alias("_ms"))
    )
    return combined.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.sum("_ms").cast("bigint").alias("total_ms_played"),
    )
