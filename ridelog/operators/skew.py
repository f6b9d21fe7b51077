"""Estimate table sizes for broadcast joins and detect hot keys that would overload one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from ridelog.settings import min_bucket_rows, shuffle_partitions

KEY_HASH = "_key_hash"

_BUCKETS_PER_PARTITION = 2
_MAX_BUCKETS = 100_000
_SAMPLES_PER_BUCKET = 32
_SAMPLE_CACHE_SIZE = 64

_hot_keys: dict[tuple[int, ...], list[tuple[int, int]]] = {}


def estimate_input_bytes(table: DataFrame) -> int:
    """Estimate the total stored size of a table's inputs; very large if Spark has no statistics."""
    inputs = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(n).stats().sizeInBytes())) for n in range(inputs.size())
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether the total input size of `table` is within the session's broadcast threshold.

    Filters, aggregates and many-to-one joins cannot add rows, so this bounds the table itself.
    If the query fans out its input rows, materialize it first.
    """
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns. Collisions affect only bucketing, never correctness."""
    return xxhash64(lit(0), *keys)


def estimate_hot_key_buckets(
    df: DataFrame, keys: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the hash of each hot key and the number of salt buckets it needs.

    Results are cached per table and key columns. They only affect partitioning, so stale ones are safe.
    """
    spark = df.sparkSession
    hashes_df = df.select(key_hash(keys).alias(KEY_HASH))
    plan_hash = hashes_df._jdf.queryExecution().optimizedPlan().semanticHash()
    cache_key = (
        plan_hash,
        estimate_input_bytes(hashes_df),
        shuffle_partitions(spark),
        min_bucket_rows(spark),
    )
    if (hot_keys := _hot_keys.get(cache_key)) is None:
        sample_df, samples_per_bucket = _probe(
            hashes_df, hashes_df.count(), shuffle_partitions(spark)
        )
        bucket_counts_df = sample_df.groupBy(KEY_HASH).agg(
            ceil(count("*") / samples_per_bucket).alias("pieces")
        )
        if len(_hot_keys) >= _SAMPLE_CACHE_SIZE:
            _hot_keys.clear()
        hot_keys = _hot_keys[cache_key] = bucket_counts_df.filter(
            col("pieces") > 1
        ).collect()
    return hot_keys


def estimate_hot_key_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    place: Column,
    row_count: int,
    num_partitions: int,
) -> list[tuple[int, list[str]]]:
    """Return each hot key's hash and JSON boundaries that split it evenly on the sort key `place`."""
    sort_keys_df = df.select(key_hash(keys).alias(KEY_HASH), place.alias("place"))
    sample_df, samples_per_bucket = _probe(sort_keys_df, row_count, num_partitions)
    sorted_samples = sort_array(collect_list(struct("place")))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index > 0) & (index % samples_per_bucket == 0)
    )
    boundaries_json = transform(boundaries, lambda boundary: to_json(boundary))
    boundaries_df = sample_df.groupBy(KEY_HASH).agg(boundaries_json.alias("cuts"))
    return boundaries_df.filter(size("cuts") > 0).collect()


def _probe(df: DataFrame, row_count: int, num_partitions: int) -> tuple[DataFrame, int]:
    """Return a sample for estimating group sizes, and the number of sampled rows per bucket.

    A bucket is half an average shuffle partition. The bucket count and samples per bucket are
    capped regardless of table size, which bounds the hot-key data collected or broadcast. As in
    range partitioning, the sample only determines which task gets a row and never affects
    results.
    """
    num_buckets = min(_MAX_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions)
    rows_per_bucket = max(
        min_bucket_rows(df.sparkSession), math.ceil(row_count / num_buckets)
    )
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, rows_per_bucket)
    return df.sample(samples_per_bucket / rows_per_bucket, seed=0), samples_per_bucket
