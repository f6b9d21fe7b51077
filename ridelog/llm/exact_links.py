"""Find all exact similarity links within candidate groups without materializing the pairs.

Two sets share at most one group, so each pair is seen once and links can be counted. A group that
is too large for one task is split into blocks, and each task compares a pair of blocks. In such a
group, the sets close to its consensus are all linked by the triangle inequality and are never
compared with each other, so a huge group of near duplicates costs little more than a scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ridelog.llm.shingles import connected_component_labels, jaccard_similarities
from ridelog.sources.scratch import materialize

_SHINGLES_PER_SET = 1000


def exact_links(members: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return partial results for materialized rows of `set_id`, `group`, `copies` and `shingles`.

    A set's `links` sum to the total copies of all other sets similar to it. The edges from
    `set_id` to `lowest` give the same connected components as those links. A block holds about
    `block_size` sets, or fewer if they have many shingles.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("sets"), _block_count(lit(True), block_size).alias("blocks")
    )
    large_groups = materialize(group_sizes.filter(col("blocks") > 1).drop("blocks"))
    single_tile_cols = dict.fromkeys(["block", "left", "right"], lit(0).cast("long"))
    if large_groups.isEmpty():
        return _compare_tiles(members.withColumns(single_tile_cols), threshold)

    flagged = materialize(
        _flag_core_sets(members.join(large_groups, "group"), threshold)
    )
    is_core = col("is_core")
    layouts = flagged.groupBy("group").agg(
        _block_count(~is_core, block_size).alias("outer_blocks"),
        _block_count(is_core, block_size).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("set_id"))).alias("lowest"),
    )
    large_members = flagged.join(materialize(layouts), "group")
    core_links = large_members.filter(is_core).select(
        "set_id", "lowest", (col("core_copies") - col("copies")).alias("links")
    )
    small_tiles = members.join(large_groups, "group", "left_anti").withColumns(
        single_tile_cols
    )
    tiles = small_tiles.unionByName(
        _replicate_to_tiles(large_members).select(small_tiles.columns)
    )
    return _compare_tiles(tiles, threshold).unionByName(core_links)


def _block_count(condition: Column, block_size: int) -> Column:
    weight = when(condition, greatest(lit(1.0), size("shingles") / _SHINGLES_PER_SET))
    return least(count(weight), ceil(F.sum(weight) / block_size))


def _flag_core_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Flag sets within half the allowed Jaccard distance of their group's consensus.

    The consensus holds the shingles found in a majority of the group's sets, so it is smaller
    than twice the mean set size.
    """
    exploded = members.select("group", "sets", explode("shingles").alias("shingle"))
    majority = (
        exploded.groupBy(*exploded.columns)
        .count()
        .filter(2 * col("count") > col("sets"))
    )
    consensus = materialize(
        majority.groupBy("group").agg(collect_list("shingle").alias("usual"))
    )
    overlap = size(array_intersect("shingles", "usual"))
    similarity = try_divide(overlap, size("shingles") + size("usual") - overlap)
    is_core = isnotnull("usual") & (similarity > (1 + threshold) / 2)
    return (
        members.join(consensus, "group", "left")
        .withColumn("is_core", is_core)
        .drop("usual")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to every block pair that includes its block, except core-core pairs."""
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    is_core = col("is_core")
    id_hash = xxhash64("set_id")
    block = when(is_core, n_outer + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_tiles = when(is_core, n_outer).otherwise(n_outer + n_core)
    return (
        members.filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    members = sort_array(collect_list(struct("set_id", "copies", "block", "shingles")))
    grouped = tiles.groupBy("group", "left", "right").agg(members.alias("members"))
    return grouped.select(
        "members", (col("left") != col("right")).alias("across")
    ).mapInArrow(
        partial(_compare_sets, threshold), "set_id long, lowest long, links long"
    )


def _compare_sets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].values
        ids, copies, blocks = (members.field(i).to_numpy() for i in range(3))
        shingles = members.field("shingles").values.to_numpy()
        offsets = members.field("shingles").offsets.to_numpy()
        min_ids, links = ids.copy(), np.zeros_like(ids)
        tile_bounds = pairwise(batch["members"].offsets.to_pylist())
        for (start, stop), is_cross_block in zip(
            tile_bounds, batch["across"].to_pylist()
        ):
            sizes = np.diff(offsets[start : stop + 1])
            linked = (
                jaccard_similarities(shingles[offsets[start] : offsets[stop]], sizes)
                >= threshold
            )
            if is_cross_block:
                linked &= blocks[start:stop, None] != blocks[start:stop]
            links[start:stop] = linked @ copies[start:stop]
            min_ids[start:stop] = ids[start + connected_component_labels(linked)]
        yield pa.record_batch(
            {"set_id": ids, "lowest": min_ids, "links": links}
        ).filter(links > 0)
