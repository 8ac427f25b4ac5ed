"""The seventeen data tests on the staged artist and track views.

Eleven not-null tests (one per staged column), uniqueness of both primary
keys, accepted values for genre family and status, the track-to-artist
relationship, and positive track durations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.genres import GENRE_GROUPS
from cadence.operators.checks import (
    Check,
    accepted_values_violations,
    not_null_violations,
    predicate_violations,
    raise_on_failure,
    relationship_violations,
    run_suite,
    unique_violations,
)
from cadence.plans.staging import stage_artists, stage_tracks
from cadence.sources import Sources, publish_view

ARTIST_COLUMNS = ("artist_id", "artist_name", "genre", "genre_group", "signed_date", "artist_status")
TRACK_COLUMNS = ("track_id", "artist_id", "track_name", "duration_ms", "release_date")
ACCEPTED_STATUSES = ("active", "inactive")


def staged_models(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Build both staged views (published by name) from the raw sources."""
    src = Sources(spark, sf_dir)
    return {
        "stg_artists": publish_view(stage_artists(src.artists), "stg_artists"),
        "stg_tracks": publish_view(stage_tracks(src.tracks), "stg_tracks"),
    }


def staged_checks() -> list[Check]:
    checks = [Check("stg_artists", c, "not_null", "not_null") for c in ARTIST_COLUMNS]
    checks += [Check("stg_tracks", c, "not_null", "not_null") for c in TRACK_COLUMNS]
    checks += [
        Check("stg_artists", "artist_id", "unique", "unique"),
        Check("stg_tracks", "track_id", "unique", "unique"),
        Check("stg_artists", "genre_group", "accepted_values", "accepted_values", values=GENRE_GROUPS),
        Check("stg_artists", "artist_status", "accepted_values", "accepted_values", values=ACCEPTED_STATUSES),
        Check(
            "stg_tracks",
            "artist_id",
            "relationships",
            "relationships",
            parent_model="stg_artists",
            parent_field="artist_id",
        ),
        Check(
            "stg_tracks",
            "duration_ms",
            "predicate",
            "assert_positive_track_duration",
            predicate=F.col("duration_ms") <= 0,
        ),
    ]
    return checks


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = staged_models(spark, sf_dir)
    return not_null_violations(m["stg_artists"], "stg_artists", ARTIST_COLUMNS, "artist_id").unionByName(
        not_null_violations(m["stg_tracks"], "stg_tracks", TRACK_COLUMNS, "track_id")
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = staged_models(spark, sf_dir)
    return unique_violations(m["stg_artists"], "stg_artists", "artist_id").unionByName(
        unique_violations(m["stg_tracks"], "stg_tracks", "track_id")
    )


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = staged_models(spark, sf_dir)
    return accepted_values_violations(
        m["stg_artists"], "stg_artists", {"genre_group": GENRE_GROUPS, "artist_status": ACCEPTED_STATUSES}
    )


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = staged_models(spark, sf_dir)
    return relationship_violations(m["stg_tracks"], "artist_id", m["stg_artists"], "artist_id")


def check_positive_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predicate_violations(staged_models(spark, sf_dir)["stg_tracks"], F.col("duration_ms") <= 0)


def check_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All seventeen tests: (model, column_name, check_name, failures, passed).

    ``require_passing_suite`` also signals the overall result.
    """
    return run_suite(staged_models(spark, sf_dir), staged_checks())


def require_passing_suite(spark: SparkSession, sf_dir: str, report_path: str) -> DataFrame:
    """Run the suite, keep its report as Parquet at ``report_path``, and raise if any test failed."""
    check_suite(spark, sf_dir).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    raise_on_failure(report)
    return report
