"""Spark session settings the jobs are designed for, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a
# sort-merge join becomes a broadcast only when the measured side is small),
# splits skewed shuffle partitions (the chart-hit track carries a large share of
# all plays) and coalesces small partitions. Timestamps are zone-less, so the
# session zone is pinned to UTC to keep date casts stable.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "cadence",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables, state and checkpoints that jobs write.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a cluster it fails when neither is set, because a
    machine-local folder is not visible to every executor; a local-mode session
    gets a fresh temporary folder instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write tables or state"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
