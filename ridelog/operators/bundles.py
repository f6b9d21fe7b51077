"""Ordered all-or-nothing allocation: a bundle gets its keys unless an earlier bundle holds any.

An aggregation grants the bundles with no earlier conflict, and a join rejects those that conflict
with them. A rejected bundle holds no keys, so the remaining decisions can depend on arbitrarily
long chains of conflicts. The pending claims are partitioned into fixed-size blocks in bundle order,
and each task resolves the chains within its block. Chains left after the first pass are ordered by
connected component, so that each later pass resolves a whole block of them.
"""

from __future__ import annotations

from itertools import count, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, floor, lit, pmod, xxhash64

from ridelog.operators.components import with_component
from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.operators.ordered import OrderedGroups, total
from ridelog.settings import block_rows
from ridelog.sources.scratch import materialize


def allocate_bundles(claims: DataFrame) -> DataFrame:
    """Return the granted `bundle` IDs for materialized, distinct numeric (`bundle`, `key`) rows."""
    claims = claims.withColumn("component", lit(0))
    granted_dfs = [_find_first_claimants(claims)]
    for iteration in count():
        claims = _get_pending_claims(claims, granted_dfs[-1])
        if claims.isEmpty():
            return union_by_name(granted_dfs)
        if iteration == 1:
            claims = with_component(claims, col("bundle"), col("key"))
        granted_dfs.append(
            _allocate_within_blocks(
                _assign_blocks(claims, block_rows(claims.sparkSession))
            )
        )


def _find_first_claimants(claims: DataFrame) -> DataFrame:
    """Return the bundles that are the earliest claimant of all their keys."""
    first_claims = claims.groupBy("key").agg(F.min("bundle").alias("bundle"))
    increments = claims.select("bundle", lit(1).alias("keys"))
    decrements = first_claims.select("bundle", lit(-1))
    conflict_counts = (
        increments.union(decrements).groupBy("bundle").agg(F.sum("keys").alias("keys"))
    )
    return materialize(conflict_counts.where(col("keys") == 0).select("bundle"))


def _get_pending_claims(claims: DataFrame, granted_bundles: DataFrame) -> DataFrame:
    """Return the claims of bundles that are not granted and share no key with a granted bundle."""
    allocated_keys = lookup_join(claims, granted_bundles, "bundle", "left_semi").select(
        "key"
    )
    resolved_bundles = (
        lookup_join(claims, allocated_keys, "key", "left_semi")
        .select("bundle")
        .distinct()
    )
    return materialize(lookup_join(claims, resolved_bundles, "bundle", "left_anti"))


def _assign_blocks(claims: DataFrame, block_size: int) -> DataFrame:
    """Assign each claim a `block`, flagging whether its bundle fits entirely in it (`whole`) and
    whether its key has a pending claim in an earlier block (`inherited`)."""
    bundle_sizes = materialize(
        claims.groupBy("component", "bundle").agg(F.count("*").alias("size"))
    )
    end_offsets = (
        OrderedGroups.of(bundle_sizes, [], ["component", "bundle"])
        .through(end=total("size"))
        .rows()
    )
    start_offset = col("end") - col("size")
    position = start_offset + pmod(xxhash64("key"), col("size"))
    fits_in_block = floor(start_offset / block_size) == floor(
        (col("end") - 1) / block_size
    )
    assigned_claims = materialize(
        lookup_join(claims, end_offsets, "bundle", "inner").select(
            "bundle",
            "key",
            floor(position / block_size).alias("block"),
            fits_in_block.alias("whole"),
        )
    )
    first_blocks = assigned_claims.groupBy("key").agg(F.min("block").alias("origin"))
    in_earlier_block = col("origin") < col("block")
    return lookup_join(assigned_claims, first_blocks, "key", "inner").withColumn(
        "inherited", in_earlier_block
    )


def _allocate_within_blocks(claims: DataFrame) -> DataFrame:
    """Return the bundles that are safe to grant because their keys are free in all their blocks."""

    def allocate_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        allocated_keys = set()
        unresolved_keys = set(block_pdf["key"][block_pdf["inherited"]])
        decisions = []
        rows = sorted(
            zip(block_pdf["bundle"], block_pdf["whole"], block_pdf["key"], strict=True)
        )
        for (bundle, fits_in_block), bundle_rows in groupby(rows, itemgetter(0, 1)):
            keys = [key for _, _, key in bundle_rows]
            is_rejected = not allocated_keys.isdisjoint(keys)
            is_free = not is_rejected and unresolved_keys.isdisjoint(keys)
            if not is_rejected:
                (
                    allocated_keys if is_free and fits_in_block else unresolved_keys
                ).update(keys)
            decisions.append((bundle, is_free))
        return pd.DataFrame(decisions, columns=["bundle", "free"])

    block_decisions = claims.groupBy("block").applyInPandas(
        allocate_block, "bundle long, free boolean"
    )
    bundle_decisions = block_decisions.groupBy("bundle").agg(
        bool_and("free").alias("free")
    )
    return materialize(bundle_decisions.where("free").select("bundle"))
