"""Row-level audits and deduplication of the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import normalise_category
from cadence.operators.profile import column_profile
from cadence.sources import SOURCE_NAMES, SOURCE_SCHEMAS, Sources

# Categorical columns whose spellings are audited, per table.
CATEGORICAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "artists": ("genre", "artist_status"),
    "stream_events": ("streaming_platform", "stream_source", "country", "device_type"),
    "engagement_events": ("event_type",),
    "marketing_campaigns": ("channel",),
}


def _spelling_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Rows per (column, raw value) for several columns of one table in one scan."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    )
    return (
        df.select(pairs.alias("_p"))
        .where(F.col("_p.raw_value").isNotNull())
        .groupBy(F.lit(table).alias("table_name"), "_p.column_name", "_p.raw_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def category_variant_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw spelling of each categorical value beside its normalised form.

    Counting happens first (one aggregation per table); the variant count is
    then a window over the handful of distinct spellings.
    """
    src = Sources(spark, sf_dir)
    counts = reduce(
        DataFrame.unionByName,
        [_spelling_counts(src.get(t), t, cols) for t, cols in CATEGORICAL_COLUMNS.items()],
    ).withColumn("normalised_value", normalise_category("raw_value"))
    same = Window.partitionBy("table_name", "column_name", "normalised_value")
    return counts.select(
        "table_name",
        "column_name",
        "raw_value",
        "normalised_value",
        "row_count",
        F.count(F.lit(1)).over(same).cast("bigint").alias("variant_count"),
    )


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One profile row per column of every raw source: rows, NULLs, blanks, distinct values."""
    src = Sources(spark, sf_dir)
    return reduce(DataFrame.unionByName, [column_profile(src.get(t), t) for t in SOURCE_NAMES])


PLAY_COLUMNS = tuple(f.name for f in SOURCE_SCHEMAS["stream_events"].fields)


def streams_duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Play ids delivered more than once, with the number of distinct versions.

    Rows are first collapsed to distinct full rows with their multiplicity,
    then grouped by id; both steps aggregate map-side.
    """
    plays = Sources(spark, sf_dir).stream_events.where(F.col("stream_id").isNotNull())
    versions = plays.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("stream_id")
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("version_count"))
        .where(F.col("row_count") > 1)
    )


def stream_events_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct raw plays over all nine columns (NULL equals NULL); conflicting versions stay."""
    return Sources(spark, sf_dir).stream_events.distinct()


def engagements_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per natural key (listener, track, time, type) with the smallest engagement id."""
    keys = ["listener_id", "track_id", "event_timestamp", "event_type"]
    grouped = Sources(spark, sf_dir).engagement_events.groupBy(*keys).agg(
        F.min("engagement_id").alias("engagement_id"), F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    return grouped.select("engagement_id", *keys, "row_count")


def streams_before_release_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays dated before the release of a track row with their exact track_id."""
    src = Sources(spark, sf_dir)
    tracks = src.tracks.where(F.col("track_id").isNotNull() & F.col("release_date").isNotNull()).select(
        "track_id", "release_date"
    )
    plays = src.stream_events.where(F.col("stream_timestamp").isNotNull()).select(
        "stream_id", "listener_id", "track_id", "stream_timestamp"
    )
    play_date = F.to_date("stream_timestamp")
    return (
        plays.join(tracks, "track_id", "inner")
        .where(play_date < F.col("release_date"))
        .select(
            "stream_id",
            "listener_id",
            "track_id",
            "stream_timestamp",
            "release_date",
            F.datediff("release_date", play_date).cast("int").alias("days_before_release"),
        )
    )
