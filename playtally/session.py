"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC bucketing, adaptive execution with skew
# splitting for joins on player id, and one JSON parse per payload.  Catalyst
# would otherwise rewrite each payload field read into its own pruned
# from_json, parsing the same text once per field; with the rewrite off,
# subexpression elimination parses it once per row.  Streams keep their state
# in RocksDB: it may outgrow an executor's memory, of which it takes a fixed
# part, and each batch saves only what it changed.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs need (all runtime-settable)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests; the UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("playtally")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for
    every application, so stored tables and stream checkpoints survive a
    restart of the job.  (The context's checkpoint folder adds a
    per-application sub-folder.)  Without it, the folder set on the context.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()
