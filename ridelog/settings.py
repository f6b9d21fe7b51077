"""Spark configuration used by the library, and a session builder with recommended defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MIN_BUCKET_ROWS = "spark.ridelog.minPieceRows"
BLOCK_ROWS = "spark.ridelog.blockRows"
TASK_ROWS = "spark.ridelog.taskRows"
MICRO_BATCH_BYTES = "spark.ridelog.microBatchBytes"

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM lowercasing matches ICU, whose tables take seconds to initialize on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Loops and micro-batches reuse more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. The tuning affects only performance."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_RECOMMENDED_CONFIG, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def min_bucket_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split, regardless of skew."""
    return int(spark.conf.get(MIN_BUCKET_ROWS, "200"))


def block_rows(spark: SparkSession) -> int:
    """Return how many rows a task processes sequentially when outcomes depend on earlier ones."""
    return int(spark.conf.get(BLOCK_ROWS, "100000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target average row count for tasks that both sort and aggregate."""
    return int(spark.conf.get(TASK_ROWS, "400000"))


def micro_batch_size(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. A batch always includes at least one file."""
    return int(spark.conf.get(MICRO_BATCH_BYTES, str(64 * 1024**3)))
