"""Listening sessions, kept up to date while plays arrive in any order.

Each micro-batch appends its own plays, grouped into pieces of sessions, to a log, so it costs one pass
over the batch. A late play that extends a session or joins two arrives as one more piece; readers merge
the pieces, and folding the log replaces the stored pieces by the merged ones.

All plays of a piece are of one day. So the plays of a listener who never stops are grouped by many
tasks, one day each, and only the few pieces a day that are left have to be put in one order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions import is_missing
from cadence.session import new_work_dir
from cadence.sources.schemas import STREAM_EVENTS
from cadence.sources.sinks import append_batch, fold_log, stored_changes
from cadence.streaming.jobs import read_event_stream, table_files

HALF_HOUR = dt.timedelta(minutes=30)


def _with_first_start(spans: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Add ``first_start``, the start of the session that each span of time belongs to among those of its ``keys``."""
    by_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.coalesce(F.col("session_start") <= end_so_far + F.lit(gap), F.lit(False))
    opened = spans.withColumn("opened", F.when(~goes_on, F.col("session_start")))
    return opened.withColumn("first_start", F.last("opened", ignorenulls=True).over(by_time)).drop("opened")


def _per_day(spans: DataFrame, gap: dt.timedelta, plays: F.Column, track_ids: F.Column) -> DataFrame:
    """One piece per listener, day and session."""
    grouped = _with_first_start(spans.withColumn("day", F.to_date("session_start")), ["listener_id", "day"], gap).groupBy("listener_id", "day", "first_start")
    pieces = grouped.agg(
        F.max("session_end").alias("session_end"), plays.alias("plays"), track_ids.alias("track_ids"), F.sum("ms_played").alias("ms_played")
    )
    return pieces.drop("day").withColumnRenamed("first_start", "session_start")


def session_pieces(plays: DataFrame, gap: dt.timedelta = HALF_HOUR) -> DataFrame:
    """Group plays into pieces of sessions. Plays without a time or a listener are left out."""
    usable = plays.where(F.col("stream_timestamp").isNotNull() & ~is_missing("listener_id"))
    moment = F.col("stream_timestamp")
    spans = usable.select("listener_id", moment.alias("session_start"), moment.alias("session_end"), "track_id", "ms_played")
    return _per_day(spans, gap, F.count(F.lit(1)), F.collect_set("track_id"))


def merged_pieces(pieces: DataFrame, gap: dt.timedelta = HALF_HOUR) -> DataFrame:
    """Merge the pieces of a day that belong to one session."""
    return _per_day(pieces, gap, F.sum("plays"), F.array_distinct(F.flatten(F.collect_list("track_ids"))))


def follow_sessions(
    spark: SparkSession, source: str, work: str, gap: dt.timedelta = HALF_HOUR, every: str | None = None, max_files_per_trigger=None
) -> StreamingQuery:
    """Start taking in plays from ``source``; progress and sessions are kept under ``work``.

    With ``every``, such as "1 minute", the query looks for new files at that interval until it is
    stopped. Without, it ends once it has taken in what had arrived. Started again with the same
    ``work``, it goes on where it stopped; a micro-batch that is repeated then counts once.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.sparkSession, session_pieces(batch, gap), f"{work}/pieces", batch_id)

    plays = read_event_stream(spark, source, STREAM_EVENTS, max_files_per_trigger)
    writer = plays.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(append)
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def fold_sessions(spark: SparkSession, work: str, gap: dt.timedelta = HALF_HOUR) -> bool:
    """Replace stored pieces by merged ones. Run it now and then, also while plays are taken in."""
    return fold_log(spark, f"{work}/pieces", lambda log: merged_pieces(log, gap))


def listening_sessions(spark: SparkSession, work: str, gap: dt.timedelta = HALF_HOUR) -> DataFrame:
    """The sessions of all plays taken in so far; ``gap`` is the one they were taken in with."""
    pieces = stored_changes(spark, f"{work}/pieces", lambda log: merged_pieces(log, gap))
    placed = _with_first_start(pieces, ["listener_id"], gap)
    # One row per piece and track; a piece's sums count in its first row.
    each = placed.select("listener_id", "first_start", "session_end", "plays", "ms_played", F.posexplode_outer("track_ids").alias("place", "track_id"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    return each.groupBy("listener_id", F.col("first_start").alias("session_start")).agg(
        F.max("session_end").alias("session_end"),
        F.sum(F.when(first, F.col("plays"))).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.sum(F.when(first, F.col("ms_played"))).alias("total_ms_played"),
    )


def listening_sessions_stream(spark: SparkSession, sf_dir: str, gap: dt.timedelta = HALF_HOUR) -> DataFrame:
    """Take in all plays that have arrived, fold them, and return the listening sessions."""
    work = new_work_dir(spark, "listening-sessions")
    follow_sessions(spark, table_files(sf_dir, "stream_events"), work, gap).awaitTermination()
    fold_sessions(spark, work, gap)
    return listening_sessions(spark, work, gap)
