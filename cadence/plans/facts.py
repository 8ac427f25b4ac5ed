"""Plays as shared facts: the clean play table, what led to each engagement, and plays at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import is_missing, normalise_category, trim_spaces, unknown_if_missing
from cadence.plans.common import join_spread, track_artist_map
from cadence.sources import Sources
from cadence.sources.sinks import replace_tables

FACTS, QUARANTINE = "play_facts", "play_quarantine"
RAW = ["stream_id", "listener_id", "track_id", "stream_timestamp", "ms_played", "streaming_platform", "country", "stream_source", "device_type"]


def quarantine_reasons() -> F.Column:
    """Why a delivery can't be used, as an array of names; empty if it can."""
    missing = [F.when(is_missing(c), f"missing_{c}") for c in ("stream_id", "listener_id", "track_id")]
    missing += [F.when(F.col(c).isNull(), f"missing_{c}") for c in ("stream_timestamp", "ms_played")]
    return F.array_compact(F.array(*missing, F.when(F.col("ms_played") < 0, "negative_ms_played")))


def play_facts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """One clean row per stream_id of the usable plays, with its artist and ``deliveries``, the rows it stands for.

    Of several versions the longest play counts; ties go to the smallest other values in column order.
    """
    others = [c for c in RAW if c not in ("stream_id", "ms_played")]
    best = F.min(F.struct((-F.col("ms_played")).alias("less"), *others)).alias("best")
    chosen = plays.groupBy("stream_id").agg(best, F.count(F.lit(1)).alias("deliveries"))
    chosen = chosen.select("stream_id", *[F.col(f"best.{c}") for c in others], (-F.col("best.less")).alias("ms_played"), "deliveries")
    longest = tracks.where("duration_ms > 0 AND track_id IS NOT NULL").groupBy("track_id").agg(F.max("duration_ms").alias("longest"))
    known = track_artist_map(tracks).join(longest, "track_id", "full")
    return join_spread(chosen, known, "track_id", "left").select(
        *RAW[:5],
        trim_spaces("streaming_platform").alias("streaming_platform"),
        unknown_if_missing("country").alias("country"),
        normalise_category("stream_source").alias("stream_source"),
        unknown_if_missing("device_type").alias("device_type"),
        "artist_id",
        F.coalesce(F.col("ms_played") > F.col("longest"), F.lit(False)).alias("is_overage"),
        "deliveries",
    )


def play_facts_build(spark: SparkSession, sf_dir: str, database: str = "default") -> DataFrame:
    """Store the clean plays as ``play_facts`` and unusable deliveries with their reasons as ``play_quarantine``.

    Both tables replace their earlier contents, and only if every delivery is accounted for: as a
    fact, as a superseded version of one, or in quarantine.
    """
    src = Sources(spark, sf_dir)
    plays = src.stream_events.select(*RAW, quarantine_reasons().alias("reasons"))

    def balanced(tables: dict[str, DataFrame]) -> None:
        used = tables[FACTS].agg(F.coalesce(F.sum("deliveries"), F.lit(0))).first()[0]
        given, set_aside = src.stream_events.count(), tables[QUARANTINE].count()
        if used + set_aside != given:
            raise RuntimeError(f"{given} deliveries, but {used} in facts and {set_aside} in quarantine")

    usable = F.size("reasons") == 0
    facts = play_facts(plays.where(usable).drop("reasons"), src.tracks)
    return replace_tables({FACTS: facts, QUARANTINE: plays.where(~usable)}, database, balanced)[FACTS].drop("deliveries")


def engagement_play_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every engagement with the latest play of the track by the listener up to that moment.

    Plays and engagements of a listener and track are put in one order of time, in which the last
    play is carried forward; so the work grows with their number, not with their pairs.
    """
    src = Sources(spark, sf_dir)
    keys = ["listener_id", "track_id"]
    complete = F.col("listener_id").isNotNull() & F.col("track_id").isNotNull()
    plays = src.stream_events.where(complete & F.col("stream_timestamp").isNotNull())
    plays = plays.groupBy(*keys, F.col("stream_timestamp").alias("moment")).agg(F.min(normalise_category("stream_source")).alias("source"))
    plays = plays.select(*keys, "moment", F.struct(F.col("moment").alias("play_timestamp"), F.col("source").alias("play_source")).alias("play"))

    # Engagements that lack a key match nothing; a spread key keeps them from piling up in one task.
    spread = F.when(~complete, F.xxhash64("engagement_id", "event_timestamp", "event_type")).otherwise(0).alias("spread")
    action = F.struct("engagement_id", "event_type").alias("action")
    actions = src.engagement_events.select(*keys, F.col("event_timestamp").alias("moment"), spread, action)
    events = actions.unionByName(plays.withColumn("spread", F.lit(0).cast("bigint")), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "spread").orderBy("moment")  # rows of the same moment count as well
    credited = events.withColumn("play", F.last("play", ignorenulls=True).over(so_far)).where("action IS NOT NULL")
    credited = credited.select("action.engagement_id", *keys, F.col("moment").alias("event_timestamp"), "action.event_type", "play.*")
    seconds = F.expr("timestampdiff(SECOND, play_timestamp, event_timestamp)").cast("bigint")
    return credited.withColumn("seconds_since_play", seconds)


def concurrent_plays_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listeners with plays that run at the same time: how many, and the most at one instant.

    A sweep over each listener's plays in order of their start finds those that overlap; no two plays
    are compared in pairs. Repeated deliveries of a play count once.
    """
    plays = Sources(spark, sf_dir).stream_events
    plays = plays.where(F.col("stream_timestamp").isNotNull() & (F.col("ms_played") >= 1000) & ~is_missing("listener_id"))
    start = F.unix_micros(F.col("stream_timestamp").cast("timestamp")).alias("start")
    # Without an id, only exact repeats are the same play.
    own = F.when(is_missing("stream_id"), F.struct(*[c for c in RAW if c != "listener_id"])).otherwise(None).alias("own")
    longest = F.max(F.struct("ms_played", (-F.col("start")).alias("before"))).alias("best")
    runs = plays.select("listener_id", "stream_id", own, start, "ms_played").groupBy("listener_id", "stream_id", "own").agg(longest)
    runs = runs.select("listener_id", (-F.col("best.before")).alias("start"), F.floor(F.col("best.ms_played") / 1000).alias("seconds"))
    runs = runs.select("listener_id", "start", (F.col("start") + F.col("seconds") * 1_000_000).alias("end"))

    by_start = Window.partitionBy("listener_id").orderBy("start", "end")
    running = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    followed = F.lead("start").over(by_start) < F.col("end")
    marked = runs.withColumn("overlaps", F.coalesce(running, F.lit(False)) | F.coalesce(followed, F.lit(False)))
    marked = marked.withColumn("plays", F.count(F.lit(1)).over(Window.partitionBy("listener_id"))).where("overlaps")

    # A play adds one from its start on and takes it back at its end.
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = marked.select("listener_id", "plays", changes.alias("change")).groupBy("listener_id", "plays", "change.at")
    steps = steps.agg(F.sum("change.step").alias("step"), F.count_if(F.col("change.step") == 1).alias("started"))
    at_once = F.sum("step").over(Window.partitionBy("listener_id").orderBy("at"))
    return steps.withColumn("at_once", at_once).groupBy("listener_id").agg(
        F.first("plays").alias("plays"), F.sum("started").alias("overlapping_plays"), F.max("at_once").alias("peak_plays")
    )
