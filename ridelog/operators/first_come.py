"""First-come, first-served allocation of keys to ordered requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    min_by,
    when,
)

from ridelog.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from ridelog.operators.ordered import OrderedGroups, lowest
from ridelog.sources.scratch import materialize, materialize_all


def compute_key_stats(
    requests: DataFrame, keys: Sequence[str], order_col: str, stored_df: DataFrame
) -> DataFrame:
    """Return each requested key with its minimum `order_col`, `new_copies` and `stored_copies`.

    This aggregates the union of both tables instead of joining them, so partial aggregation
    reduces a hot key in either table to one row per task before the shuffle.
    """
    combined_df = union_by_name(
        [
            requests.select(*keys, order_col),
            prefilter_by_keys(stored_df.select(*keys), requests, keys),
        ]
    )
    key_stats = combined_df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col),
        count(order_col).alias("new_copies"),
        count_if(isnull(order_col)).alias("stored_copies"),
    )
    return key_stats.filter(isnotnull(order_col))


def get_first_requests_for_free_keys(
    requests: DataFrame, keys: Sequence[str], order_col: str, taken: DataFrame
) -> DataFrame:
    """Return the minimum `order_col` for each requested key not in `taken`, as a single column."""
    free_keys = compute_key_stats(requests, keys, order_col, taken).filter(
        col("stored_copies") == 0
    )
    return free_keys.select(order_col)


def grant_leases(
    requests: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the `start` of each granted request, where a grant locks a free key until `end`.

    Starts must be unique, and no start may equal an end. An aggregation grants the first request
    per key. Only keys requested again after that lease expires need further processing.
    """
    first_leases = materialize(
        requests.groupBy(*keys).agg(
            F.min(start).alias(start),
            min_by(end, start).alias("_freed"),
            F.max(start).alias("_last"),
        )
    )
    expired_leases = first_leases.filter(col("_last") > col("_freed"))
    if expired_leases.isEmpty():
        return first_leases.select(start)

    requests_with_expiry = lookup_join(
        requests, expired_leases.select(*keys, "_freed"), keys, "inner"
    )
    candidates = union_by_name(
        [
            requests_with_expiry.filter(col(start) > col("_freed")).select(
                *keys, start, end
            ),
            expired_leases.select(*keys, start, col("_freed").alias(end)),
        ]
    )
    subsequent_leases = _find_reachable_nodes(
        expired_leases.select(start).toDF("node"),
        _link_successors(candidates, keys, start, end),
    )
    return first_leases.select(start).unionByName(subsequent_leases.toDF(start))


def _link_successors(
    requests: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Link each request (`node`) to the first request for the same key after it ends (`next`)."""
    event_time = explode(array(start, end)).alias("moment")
    events = materialize(requests.select(*keys, col(start).alias("node"), event_time))
    is_start = col("moment") == col("node")
    timeline = OrderedGroups.of(events, keys, "moment")
    linked_events = timeline.after(next=lowest(when(is_start, col("node")))).rows()
    return materialize(
        linked_events.filter(~is_start & col("next").isNotNull()).select("node", "next")
    )


def _find_reachable_nodes(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Find nodes reachable from `roots` by pointer jumping, in O(log n) steps for a chain of n."""
    reachable_nodes = roots.limit(0)
    while True:
        next_hops = edges.toDF("next", "beyond")
        new_nodes, edges = materialize_all(
            edges.join(roots.union(reachable_nodes), "node", "left_semi")
            .select("next")
            .toDF("node"),
            lookup_join(edges, next_hops, "next", "inner")
            .select("node", "beyond")
            .toDF("node", "next"),
        )
        if new_nodes.isEmpty():
            return reachable_nodes
        reachable_nodes = reachable_nodes.union(new_nodes)
