"""Session settings for running the jobs on a large cluster.

The jobs are plain DataFrame plans and run with Spark's defaults; these settings are
what a deployment over many terabytes should add.  Apply them when building the
session (`with_settings(SparkSession.builder).getOrCreate()`), before any stream
starts: a stream keeps the state store it was started with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one person id can hold a large share of rows) and rebalance
    # partitioned writes to sensible file sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start wide and let adaptive execution coalesce, so a large shuffle never lands
    # on too few tasks.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.shuffle.partitions": "2048",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (seen ids, join buffers, window counts) grows with the data:
    # keep it in RocksDB on local disk, checkpointed incrementally, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Timestamps are UTC; day and hour boundaries are UTC boundaries.
    "spark.sql.session.timeZone": "UTC",
}


def with_settings(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with the scale settings (or `settings`) applied."""
    for key, value in (SCALE_SETTINGS if settings is None else settings).items():
        builder = builder.config(key, value)
    return builder
