"""Structured Streaming jobs over the play and engagement logs.

Sources are folders (or glob patterns) of Parquet event files read with the
declared schema; new files are picked up incrementally. Every job keeps its
progress and state in a checkpoint folder, so a stopped job restarts where
it left off, and writes through sinks whose commits are tied to that
progress: no row is lost or written twice across restarts.

Each ``run_*`` function processes everything available and returns; call it
again when more files arrive (or start the same query with a processing-time
trigger to run continuously).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import trim_spaces
from cadence.plans.staging import stage_stream_events
from cadence.session import new_work_dir
from cadence.sources.schemas import ENGAGEMENT_EVENTS, STREAM_EVENTS
from cadence.sources.sinks import replace_table


def table_files(root: str, name: str) -> str:
    """Glob matching a source table's Parquet file(s) under ``root``, usable as a stream source."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_event_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- staged plays


def run_staged_plays(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Stage every play in newly arrived files and append it to the Parquet sink ``sink``.

    The file sink commits each micro-batch in its own log together with the
    checkpointed source offsets, so restarts neither drop nor repeat rows.
    Late rows are ordinary rows here: staging has no event-time state.
    """
    staged = stage_stream_events(read_event_stream(spark, source, STREAM_EVENTS, max_files_per_trigger))
    query = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run_to_end(query)
    return spark.read.parquet(sink)


def stg_stream_events_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_dir(spark, "staged-plays-stream")
    return run_staged_plays(spark, table_files(sf_dir, "stream_events"), f"{work}/sink", f"{work}/checkpoint")


# ---------------------------------------------------------------- deduplicated plays


def run_play_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Pass each non-NULL stream_id through once; rows without an id pass unchanged.

    The set of seen ids lives in the checkpointed state store, so an id seen
    before a restart is still dropped after it. Rows with a NULL id bypass the
    state (they would otherwise all share one state key).
    """
    plays = read_event_stream(spark, source, STREAM_EVENTS, max_files_per_trigger)
    first_of_id = plays.where(F.col("stream_id").isNotNull()).dropDuplicates(["stream_id"])
    no_id = plays.where(F.col("stream_id").isNull())
    query = (
        first_of_id.unionByName(no_id)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run_to_end(query)
    return spark.read.parquet(sink)


def stream_events_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_dir(spark, "play-dedup-stream")
    return run_play_dedup(spark, table_files(sf_dir, "stream_events"), f"{work}/sink", f"{work}/checkpoint")


# ---------------------------------------------------------------- hourly platform counts


def run_hourly_platform(
    spark: SparkSession, source: str, table: str, checkpoint: str, database: str = "default", max_files_per_trigger=None
) -> DataFrame:
    """Plays and listening time per (hour of play time, trimmed platform), late rows included.

    The aggregation state (one row per hour and platform) is checkpointed and
    has no watermark, so rows arriving days late still update their hour.
    After each micro-batch the complete result replaces the catalog table
    ``table``; replaying a batch after a failure rewrites the same content.
    """
    plays = read_event_stream(spark, source, STREAM_EVENTS, max_files_per_trigger).where(
        F.col("stream_timestamp").isNotNull()
    )
    hourly = plays.groupBy(
        F.window("stream_timestamp", "1 hour").alias("w"), trim_spaces("streaming_platform").alias("streaming_platform")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("plays"), F.sum("ms_played").cast("bigint").alias("total_ms_played"))
    shaped = hourly.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "streaming_platform",
        "plays",
        "total_ms_played",
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, table, database)

    query = (
        shaped.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    # The table was re-pointed from the query's own session; drop this session's cached listing.
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def streams_hourly_platform_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_dir(spark, "hourly-platform-stream")
    name = "hourly_platform_" + work.rsplit("-", 1)[-1]
    return run_hourly_platform(spark, table_files(sf_dir, "stream_events"), name, f"{work}/checkpoint")


# ---------------------------------------------------------------- engagements without a prior play

_FIRST_PLAY_SCHEMA = "listener_id string, track_id string, first_ts timestamp_ntz"
_ENGAGEMENT_COLUMNS = ["engagement_id", "listener_id", "track_id", "event_timestamp", "event_type"]


def run_engagement_audit(
    spark: SparkSession,
    plays_source: str,
    engagements_source: str,
    work: str,
    max_files_per_trigger=None,
) -> DataFrame:
    """Engagements with no play of the track by the listener at or before them, maintained continuously.

    Two checkpointed queries take in what has arrived, each in one pass over its micro-batch:

    1. Plays are reduced to the earliest per (listener, track), appended to a log of first plays.
    2. Every engagement is appended to an engagement log.

    The logs are the state of the join and survive restarts. :func:`engagement_audit_result` joins
    them, so a play that arrives after its engagement still clears it, and no task has to keep
    earlier rows at hand while it takes in new ones.

    A first play written twice (a replayed batch) only repeats a true statement, so the log can be
    appended to without coordination.
    """
    plays = read_event_stream(spark, plays_source, STREAM_EVENTS, max_files_per_trigger)
    usable = plays.where(F.col("listener_id").isNotNull() & F.col("track_id").isNotNull() & F.col("stream_timestamp").isNotNull())
    first_plays = f"{work}/first-plays"

    def append_first_plays(batch: DataFrame, _batch_id: int) -> None:
        first = F.min("stream_timestamp").alias("first_ts")
        batch.groupBy("listener_id", "track_id").agg(first).write.mode("append").parquet(first_plays)

    q_plays = (
        usable.writeStream.option("checkpointLocation", f"{work}/checkpoint-plays")
        .foreachBatch(append_first_plays)
        .trigger(availableNow=True)
        .start()
    )
    actions = read_event_stream(spark, engagements_source, ENGAGEMENT_EVENTS, max_files_per_trigger)
    q_log = (
        actions.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint-engagements")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{work}/engagements")
    )
    _run_to_end(q_plays)
    _run_to_end(q_log)
    spark.createDataFrame([], _FIRST_PLAY_SCHEMA).write.mode("append").parquet(first_plays)
    return engagement_audit_result(spark, work)


def engagement_audit_result(spark: SparkSession, work: str) -> DataFrame:
    """Current unmatched engagements: those in the log without a first play at or before them.

    First plays are reduced to one per key before the join, so it never multiplies engagements.
    Those that lack a key or a time match nothing and bypass it.
    """
    log = spark.read.schema(ENGAGEMENT_EVENTS).parquet(f"{work}/engagements")
    keys = ["listener_id", "track_id"]
    first = spark.read.schema(_FIRST_PLAY_SCHEMA).parquet(f"{work}/first-plays").groupBy(*keys).agg(F.min("first_ts").alias("first_ts"))
    complete = F.col("listener_id").isNotNull() & F.col("track_id").isNotNull() & F.col("event_timestamp").isNotNull()
    played = F.coalesce(F.col("first_ts") <= F.col("event_timestamp"), F.lit(False))
    unmatched = log.where(complete).join(first, keys, "left").where(~played)
    return unmatched.select(*_ENGAGEMENT_COLUMNS).unionByName(log.where(~complete))


def engagements_without_prior_stream_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_dir(spark, "engagement-audit-stream")
    return run_engagement_audit(
        spark, table_files(sf_dir, "stream_events"), table_files(sf_dir, "engagement_events"), work
    )
