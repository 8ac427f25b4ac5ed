"""Marketing effectiveness and campaign-calendar jobs.

Campaign windows are measured against daily per-artist series (plays, new
listeners). Each distinct campaign window looks up the series' running total
at its two ends, so the work grows with the number of campaigns and of days
with plays, never with campaigns times plays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import count_where, genre_group, is_missing, non_empty_trimmed, trim_spaces
from cadence.operators.intervals import interval_clusters, sum_over_day_ranges, sums_over_day_ranges
from cadence.plans.analytics import _artist_plays, _first_play_of_artist
from cadence.plans.common import month_start
from cadence.plans.staging import DEFAULT_CUTOFF
from cadence.sources import Sources


def observed_campaigns(campaigns: DataFrame, cutoff) -> DataFrame:
    """Campaign rows that can be measured: ids present, ``start <= end <= cutoff``.

    Adds ``campaign_artist`` (the trimmed artist id) and ``campaign_days``.
    Repeated rows are kept.
    """
    c = F.lit(cutoff).cast("date")
    artist = trim_spaces("artist_id")
    return (
        campaigns.where(
            (F.col("campaign_id") != "")
            & (artist != "")
            & F.col("start_date").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
            & (F.col("end_date") <= c)
        )
        .withColumn("campaign_artist", artist)
        .withColumn("campaign_days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    )


def campaign_lift(spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Plays of the promoted artist during each observed campaign against the equally long period before it."""
    src = Sources(spark, sf_dir)
    campaigns = observed_campaigns(src.marketing_campaigns, cutoff).withColumn(
        "before_start", F.date_sub("start_date", F.col("campaign_days"))
    ).withColumn("before_end", F.date_sub("start_date", 1))
    daily = (
        _artist_plays(src, require_listener=False, per_listener=False)
        .groupBy("artist_id", "play_date")
        .agg(F.sum("_plays").alias("plays"))
        .withColumnRenamed("artist_id", "campaign_artist")
    )
    spans = [("start_date", "end_date", "plays_during"), ("before_start", "before_end", "plays_before")]
    sums = sums_over_day_ranges(campaigns, ["campaign_artist"], spans, daily, "play_date", "plays")
    joined = campaigns.join(sums, ["campaign_artist", "start_date", "end_date", "before_start", "before_end"], "left")
    return joined.select(
        "campaign_id",
        F.col("campaign_artist").alias("artist_id"),
        "campaign_days",
        "plays_during",
        "plays_before",
        F.when(F.col("plays_before") > 0, F.col("plays_during") / F.col("plays_before")).cast("double").alias("lift"),
    )


def artist_families(artists: DataFrame) -> DataFrame:
    """One row per non-empty trimmed artist id: its genre family (the smallest when its rows disagree)."""
    return (
        artists.select(non_empty_trimmed("artist_id").alias("artist_id"), genre_group("genre").alias("genre_group"))
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.min("genre_group").alias("genre_group"))
    )


def _scope(kind: str, column: str) -> F.Column:
    return F.concat(F.lit(f"{kind}:"), F.col(column))


def campaign_halo(spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Plays of the other artists in the promoted artist's genre family, during each
    observed campaign against the equally long period before it.

    A campaign's halo is its family's plays minus the promoted artist's own.
    Daily plays per artist are read once: every (artist, day) row is counted
    both under the artist and under its family (an explode into two scopes,
    then summed per scope and day, so a family contributes one row per day
    however many artists it has), and every campaign window is summed over
    both scopes in one day-range join. Campaigns whose artist has no artist row have no family and NULL halo.
    """
    src = Sources(spark, sf_dir)
    families = artist_families(src.artists)
    campaigns = (
        observed_campaigns(src.marketing_campaigns, cutoff)
        .withColumn("before_start", F.date_sub("start_date", F.col("campaign_days")))
        .withColumn("before_end", F.date_sub("start_date", 1))
        .join(families.withColumnRenamed("artist_id", "campaign_artist"), "campaign_artist", "left")
    )
    daily = (
        _artist_plays(src, require_listener=False, per_listener=False)
        .groupBy("artist_id", "play_date")
        .agg(F.sum("_plays").alias("plays"))
        .join(families, "artist_id", "inner")
    )
    # Summed per (scope, day) so a family's series has one row per day, not one per artist.
    scoped_daily = (
        daily.select(
            F.explode(F.array(_scope("artist", "artist_id"), _scope("family", "genre_group"))).alias("scope"),
            "play_date",
            "plays",
        )
        .groupBy("scope", "play_date")
        .agg(F.sum("plays").alias("plays"))
    )
    window = ["start_date", "end_date", "before_start", "before_end"]
    windows = campaigns.where(F.col("genre_group").isNotNull()).select("campaign_artist", "genre_group", *window).distinct()
    scoped_windows = windows.select(
        "*", F.explode(F.array(_scope("artist", "campaign_artist"), _scope("family", "genre_group"))).alias("scope")
    )
    spans = [("start_date", "end_date", "during"), ("before_start", "before_end", "before")]
    sums = sums_over_day_ranges(scoped_windows, ["scope"], spans, scoped_daily, "play_date", "plays")
    is_family = F.col("scope").startswith("family:")
    halo = (
        scoped_windows.join(sums, ["scope", *window], "inner")
        .groupBy("campaign_artist", "genre_group", *window)
        .agg(
            F.sum(F.when(is_family, F.col("during")).otherwise(-F.col("during"))).alias("_halo_during"),
            F.sum(F.when(is_family, F.col("before")).otherwise(-F.col("before"))).alias("_halo_before"),
        )
    )
    joined = campaigns.join(halo, ["campaign_artist", "genre_group", *window], "left")
    has_family = F.col("genre_group").isNotNull()
    during = F.when(has_family, F.coalesce(F.col("_halo_during"), F.lit(0))).cast("bigint")
    before = F.when(has_family, F.coalesce(F.col("_halo_before"), F.lit(0))).cast("bigint")
    return joined.select(
        "campaign_id",
        F.col("campaign_artist").alias("artist_id"),
        "genre_group",
        "campaign_days",
        during.alias("halo_plays_during"),
        before.alias("halo_plays_before"),
        F.when(before > 0, during / before).cast("double").alias("halo_lift"),
    )


def campaign_cost_per_new_listener(
    spark: SparkSession, sf_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Spend per listener whose first-ever play of the artist falls inside the campaign."""
    src = Sources(spark, sf_dir)
    campaigns = observed_campaigns(src.marketing_campaigns, cutoff)
    daily_new = (
        _first_play_of_artist(src)
        .groupBy("artist_id", "first_date")
        .agg(F.count(F.lit(1)).alias("new"))
        .withColumnRenamed("artist_id", "campaign_artist")
    )
    new = sum_over_day_ranges(
        campaigns, ["campaign_artist"], "start_date", "end_date", daily_new, "first_date", "new", "new_listeners"
    )
    joined = campaigns.join(new, ["campaign_artist", "start_date", "end_date"], "left")
    return joined.select(
        "campaign_id",
        F.col("campaign_artist").alias("artist_id"),
        "spend",
        "new_listeners",
        F.when(F.col("new_listeners") > 0, F.col("spend").cast("double") / F.col("new_listeners"))
        .cast("double")
        .alias("cost_per_new_listener"),
    )


def campaign_spend_by_channel_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Campaign count and spend per normalised channel and start month."""
    campaigns = Sources(spark, sf_dir).marketing_campaigns.where(F.col("start_date").isNotNull())
    channel = F.when(is_missing("channel"), F.lit("unknown")).otherwise(F.lower(trim_spaces("channel")))
    return campaigns.groupBy(channel.alias("channel_group"), month_start("start_date").alias("start_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("campaigns"),
        F.sum("spend").cast("decimal(38,2)").alias("total_spend"),
        count_where(F.col("spend") < 0).alias("negative_spend_rows"),
    )


def campaign_overlap_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each artist's overlapping same-channel campaigns into continuous promotion periods."""
    clusters = interval_clusters(
        Sources(spark, sf_dir).marketing_campaigns, ["artist_id", "channel"], "start_date", "end_date", "spend"
    )
    return clusters.select(
        "artist_id",
        "channel",
        "cluster_start",
        "cluster_end",
        F.col("row_count").alias("campaign_rows"),
        F.col("value_sum").cast("decimal(38,2)").alias("total_spend"),
    )


# Issue names, in report order, with the condition that raises each.
def _campaign_issues() -> list[tuple[str, F.Column]]:
    return [
        ("missing_campaign_id", is_missing("campaign_id")),
        ("missing_artist_id", is_missing("artist_id")),
        ("missing_campaign_name", is_missing("campaign_name")),
        ("missing_channel", is_missing("channel")),
        ("missing_start_date", F.col("start_date").isNull()),
        ("missing_end_date", F.col("end_date").isNull()),
        ("missing_spend", F.col("spend").isNull()),
        ("impossible_dates", F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(False))),
        ("impossible_spend", F.coalesce(F.col("spend") < 0, F.lit(False))),
    ]


def campaigns_invalid_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Campaign rows with at least one problem, naming each problem in a fixed order."""
    campaigns = Sources(spark, sf_dir).marketing_campaigns
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _campaign_issues()]))
    return campaigns.withColumn("issues", issues).where(F.size("issues") > 0)
