"""One track with most of the plays is spread over many join tasks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cadence.plans.common import join_spread


def test_hot_key_is_spread_and_no_row_is_lost(spark):
    # made up for the test: half of all plays are of one track, a tenth have none
    track = F.when(F.col("id") % 2 == 0, "hit").when(F.col("id") % 10 == 1, None).otherwise(F.concat(F.lit("t"), F.col("id") % 97))
    plays = spark.range(20_000).select(track.alias("track_id"), "id")
    lookup = spark.createDataFrame([("hit", "A"), *((f"t{k}", f"B{k}") for k in range(50))], "track_id string, artist_id string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("inner", "left"):
            expected = Counter(map(tuple, plays.join(lookup, "track_id", how).collect()))
            joined = join_spread(plays, lookup, "track_id", how)
            assert joined.columns == ["track_id", "id", "artist_id"]
            assert Counter(map(tuple, joined.collect())) == expected
            tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            assert max(tasks) < 2.5 * sum(tasks) / len(tasks)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
