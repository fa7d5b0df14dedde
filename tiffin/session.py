"""Spark session settings the warehouse relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every session running the warehouse needs: UTC wall time for
# TIMESTAMP_NTZ arithmetic, adaptive execution for skewed keys and runtime
# join choice, and no web UI.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tiffin") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    # JSON parsing is CPU-heavy per byte: keep post-shuffle partitions small
    # so adaptive coalescing does not fold a parse stage into one task.
    builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without one gets a fresh private folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()
