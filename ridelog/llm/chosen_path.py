"""Group similar sets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run starts with all sets in one bucket. A bucket samples 1/threshold sketch positions on
average and splits its sets by their token at each position. A pair at the threshold is therefore
expected to share one child bucket, while less similar pairs are pruned. Small buckets are searched
by brute force. Large buckets are split again, unless they are too dense to shrink any further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ridelog.llm.shingles import (
    SKETCH_SIZE,
    connected_component_labels,
    mix64,
    sketch_matrix,
)
from ridelog.operators.components import connected_components
from ridelog.operators.joins import union_by_name
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.sources.scratch import materialize

# A set's paths depend only on its own sketch, so one shuffle can cover several levels.
_LEVELS_PER_PASS = 4
_USUAL_DEPTH = 12

# Discard pairs whose sketch similarity is this many standard errors below the threshold.
# The false negative rate is under 1 in 10,000 for pairs exactly at the threshold.
_SKETCH_ERRORS = 4


def candidate_groups(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int, seed: int
) -> DataFrame:
    """Return `set_id` and `group` rows such that each candidate pair shares exactly one group.

    A set's primary group (`home`) is that of the lowest set ID it matches, so near duplicates form
    one group instead of a list of pairs. Overlapping dense buckets merge into one primary group.
    The few candidate pairs that span primary groups form groups of two, which prevents a long
    chain of matches from becoming one large group.
    """
    small_members, dense_edges = _leaf_buckets(
        sets, threshold, recall, bucket_size, seed
    )
    clusters = materialize(_brute_force(small_members, sets, threshold))
    dense_components = connected_components(dense_edges).select(
        "node", xxhash64("component")
    )
    primary_groups = materialize(
        union_by_name([clusters, dense_components.toDF("set_id", "crowd")])
        .groupBy("set_id")
        .agg(coalesce(F.max("crowd"), F.min("lowest")).alias("home"))
    )
    cross_group_clusters = (
        clusters.join(primary_groups, "set_id")
        .groupBy("bucket", "lowest")
        .agg(collect_list(struct("home", "set_id")).alias("members"))
        .filter(array_min("members.home") < array_max("members.home"))
    )
    higher_group_members = F.filter(
        "members", lambda member: member["home"] > col("one.home")
    )
    cross_group_pairs = (
        cross_group_clusters.withColumn("one", explode("members"))
        .withColumn("other", explode(higher_group_members))
        .select(array("one.set_id", "other.set_id").alias("group"))
        .distinct()
    )
    primary_members = primary_groups.select("set_id", array("home").alias("group"))
    return primary_members.union(cross_group_pairs.select(explode("group"), "group"))


def _leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return small-bucket members, and edges from each dense bucket's members to its lowest ID.

    Runs are repeated until a pair exactly at the threshold, in the deepest bucket reached, is
    found with probability `recall`.
    """
    small_members, dense_edges = [], []
    miss_probs, runs, depth = _match_probabilities(threshold), range(0), _USUAL_DEPTH
    while not runs or miss_probs.sum() > 1 - recall:
        miss_per_run = _miss_probabilities(threshold, depth)
        n_runs = next(
            n for n in count(1) if (miss_probs * miss_per_run**n).sum() <= 1 - recall
        )
        runs = range(runs.stop, runs.stop + n_runs)
        roots = [
            struct(
                xxhash64(lit(seed), lit(run)).alias("bucket"), lit(2**62).alias("size")
            )
            for run in runs
        ]
        active = sets.select("set_id", "sketch", array(*roots).alias("parents"))
        depth = 0
        while True:
            members = _split_buckets(active, threshold)
            depth = depth + _LEVELS_PER_PASS
            is_small = col("size") <= bucket_size
            is_dense = col("size") >= col("parent_size") * threshold**_LEVELS_PER_PASS
            small_members.append(members.filter(is_small))
            dense_edges.append(
                members.filter(~is_small & is_dense).select("set_id", "lowest")
            )
            oversized = members.filter(~is_small & ~is_dense)
            if oversized.isEmpty():
                break
            parents = collect_list(struct("bucket", "size")).alias("parents")
            active = _with_sketches(
                oversized.groupBy("set_id").agg(parents), sets, oversized
            )
        miss_probs *= _miss_probabilities(threshold, depth) ** len(runs)
    return union_by_name(small_members), union_by_name(dense_edges)


def _min_sketch_matches(threshold: float) -> int:
    """Return the minimum number of matching sketch positions for a candidate pair."""
    std_error = math.sqrt(threshold * (1 - threshold) * SKETCH_SIZE)
    return max(1, math.floor(threshold * SKETCH_SIZE - _SKETCH_ERRORS * std_error))


def _match_probabilities(threshold: float) -> np.ndarray:
    """Return the probability of each qualifying match count for a pair at the threshold."""
    probs = np.zeros(SKETCH_SIZE + 1)
    for n in range(_min_sketch_matches(threshold), SKETCH_SIZE + 1):
        probs[n] = (
            math.comb(SKETCH_SIZE, n)
            * threshold**n
            * (1 - threshold) ** (SKETCH_SIZE - n)
        )
    return probs


def _miss_probabilities(threshold: float, depth: int) -> np.ndarray:
    """Return, per match count, the probability that one run has no shared path down to `depth`."""
    match_rate, survival_prob = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE, 1.0
    for _ in range(depth):
        survival_prob = 1 - math.prod(
            1 - prob * match_rate * survival_prob
            for prob in _branch_probabilities(threshold)
        )
    return 1 - survival_prob


def _branch_probabilities(threshold: float) -> list[float]:
    """Return the probability that a bucket samples a first sketch position, a second, and so on."""
    return [
        min(1.0, 1 / threshold - branch) for branch in range(math.ceil(1 / threshold))
    ]


def _with_sketches(df: DataFrame, sets: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Join sketches on `set_id`, Bloom-filtered by materialized `filter_keys` before shuffling."""
    sketches = BroadcastBloomFilter.of(filter_keys, ["set_id"]).passing(
        sets.select("set_id", "sketch")
    )
    return df.join(sketches, "set_id")


def _split_buckets(active: DataFrame, threshold: float) -> DataFrame:
    """Return the bucket members `_LEVELS_PER_PASS` levels down, excluding singleton buckets."""
    schema = "set_id long, bucket long, parent_size long"
    members = materialize(active.mapInArrow(partial(_follow_paths, threshold), schema))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("set_id").alias("lowest")
    )
    shared_buckets = materialize(buckets.filter(col("size") > 1))
    return materialize(
        BroadcastBloomFilter.of(shared_buckets, ["bucket"])
        .passing(members)
        .join(shared_buckets, "bucket")
    )


def _follow_paths(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = sketch_matrix(batch["sketch"].to_pylist())
        row_indices = batch["parents"].value_parent_indices().to_numpy()
        parents = batch["parents"].flatten()
        paths = parents.field("bucket").to_numpy().view(np.uint64)
        parent_indices = np.arange(len(paths))
        for _ in range(_LEVELS_PER_PASS):
            children = []
            for branch, prob in enumerate(_branch_probabilities(threshold), 1):
                hashes = mix64(paths + np.uint64(branch))
                is_sampled = hashes >> np.uint64(32) < prob * 2**32
                hashes = hashes[is_sampled]
                sampled_parents = parent_indices[is_sampled]
                tokens = sketches[
                    row_indices[sampled_parents], hashes % np.uint64(SKETCH_SIZE)
                ]
                children.append((mix64(hashes ^ tokens), sampled_parents))
            paths, parent_indices = map(np.concatenate, zip(*children))
        yield pa.record_batch(
            {
                "set_id": batch["set_id"].take(row_indices[parent_indices]),
                "bucket": paths.view(np.int64),
                "parent_size": parents.field("size").take(parent_indices),
            }
        )


def _brute_force(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set with a match in a small `bucket`, and the `lowest` ID of its cluster there.

    Buckets with identical members are deduplicated before the search.
    """
    id_lists = members.groupBy("bucket").agg(
        sort_array(collect_list("set_id")).alias("ids")
    )
    distinct_buckets = id_lists.groupBy("ids").agg(F.min("bucket").alias("bucket"))
    exploded = distinct_buckets.select("bucket", explode("ids").alias("set_id"))
    sorted_members = sort_array(collect_list(struct("set_id", "sketch"))).alias(
        "members"
    )
    buckets = (
        _with_sketches(exploded, sets, members).groupBy("bucket").agg(sorted_members)
    )
    compare = partial(_compare_sketches, _min_sketch_matches(threshold))
    return buckets.mapInArrow(compare, "set_id long, bucket long, lowest long")


def _compare_sketches(
    enough: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].values
        ids = members.field("set_id").to_numpy()
        sketches = sketch_matrix(members.field("sketch").to_pylist())
        min_ids = ids.copy()
        has_match = np.zeros(len(ids), bool)
        for start, stop in pairwise(batch["members"].offsets.to_pylist()):
            bucket = sketches[start:stop]
            is_similar = (bucket[:, None] == bucket).sum(
                axis=2, dtype=np.uint8
            ) >= enough
            if np.count_nonzero(is_similar) > len(bucket):
                min_ids[start:stop] = ids[
                    start + connected_component_labels(is_similar)
                ]
                has_match[start:stop] = is_similar.sum(axis=1) > 1
        bucket_ids = batch["bucket"].take(batch["members"].value_parent_indices())
        clusters = pa.record_batch(
            {"set_id": ids, "bucket": bucket_ids, "lowest": min_ids}
        )
        yield clusters.filter(has_match)
