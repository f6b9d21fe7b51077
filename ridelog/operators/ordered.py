"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. To handle skew, hot groups are first split into
range buckets. The window runs within each bucket, and the result is combined with the aggregate
of the preceding buckets. Other groups are not split, so the rows are still shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from ridelog.operators.joins import join_on
from ridelog.operators.skew import KEY_HASH, estimate_hot_key_boundaries, key_hash
from ridelog.settings import shuffle_partitions
from ridelog.sources.tables import create_small_dataframe

_BUCKET = "_piece"


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null before the first non-null value."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null before the first non-null value."""
    return RunningAggregate(value, F.min, least)


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is null before the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A builder that adds running aggregates to ordered groups as named columns."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _ties: bool
    _deal_into: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: str | Sequence[str],
        *,
        ties: bool = False,
        skewed_like: DataFrame | None = None,
        task_rows: int | None = None,
    ) -> OrderedGroups:
        """Group rows by `keys`, which may be empty, and order them by numeric or string columns.

        With `ties`, `order_by` must be one integer column, and equal rows are peers in a range
        frame; otherwise ties are broken arbitrarily. `df` is read more than once, so pass a scan
        or a materialized table. If given, `skewed_like` is sampled for hot keys instead.

        `task_rows` caps the average rows per task, raising the partition count above the
        session's shuffle partitions if needed.
        """
        order_by = [order_by] if isinstance(order_by, str) else list(order_by)
        sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
        sample_source_df = df if skewed_like is None else skewed_like
        row_count = sample_source_df.count()
        min_tasks = math.ceil(row_count / task_rows) if task_rows else 1
        num_partitions = max(min_tasks, shuffle_partitions(df.sparkSession))
        boundaries = estimate_hot_key_boundaries(
            sample_source_df, keys, sort_key, row_count, num_partitions
        )
        bucketed_df = (
            _assign_range_buckets(df, keys, sort_key, boundaries) if boundaries else df
        )
        return cls(
            bucketed_df,
            list(keys),
            order_by,
            ties,
            num_partitions if min_tasks > 1 else None,
        )

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the preceding rows."""
        return self._extend(aggregates, asc, -1)

    def through(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the preceding rows, the current row and its peers."""
        return self._extend(aggregates, asc, Window.currentRow)

    def after(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the following rows."""
        return self._extend(aggregates, desc, -1)

    def rows(self) -> DataFrame:
        """Return the rows with all aggregates added so far."""
        return self._rows.drop(KEY_HASH, _BUCKET)

    def aggregate(self, group_col: str, *aggregates: Column) -> DataFrame:
        """Aggregate by the keys and `group_col`. Only bucketed groups are shuffled again."""
        if not self._is_cut:
            return self._rows.groupBy(*self._keys, group_col).agg(*aggregates)
        unbucketed_df = (
            self._rows.filter(isnull(KEY_HASH))
            .groupBy(*self._piece, group_col)
            .agg(*aggregates)
        )
        bucketed_df = (
            self._rows.filter(isnotnull(KEY_HASH))
            .groupBy(*self._keys, group_col)
            .agg(*aggregates)
        )
        return bucketed_df.unionByName(unbucketed_df.drop(KEY_HASH, _BUCKET))

    @property
    def _is_cut(self) -> bool:
        return _BUCKET in self._rows.columns

    @property
    def _piece(self) -> list[str]:
        """Window partition columns. Including the hash lets hot-key filters be pushed down."""
        return [*self._keys, KEY_HASH, _BUCKET] if self._is_cut else self._keys

    def _extend(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        frame_end: int,
    ) -> OrderedGroups:
        window = Window.partitionBy(*self._piece).orderBy(*map(direction, self._order))
        frame_between = window.rangeBetween if self._ties else window.rowsBetween
        frame = frame_between(Window.unboundedPreceding, frame_end)
        df = self._rows
        if self._deal_into:
            df = df.repartition(self._deal_into, *self._piece)
        df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if self._is_cut:
            prefix_df = broadcast(self._carried(aggregates, direction))
            combined_cols = {
                name: agg.combine(col(name), col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
            joined_df = join_on(df, prefix_df, self._piece, "left", null_safe=True)
            df = joined_df.withColumns(combined_cols).select(df.columns)
        return replace(self, _rows=df, _deal_into=None)

    def _carried(
        self, aggregates: dict[str, RunningAggregate], direction: Callable
    ) -> DataFrame:
        """Aggregate the buckets preceding each bucket. Returns a few rows per shuffle partition."""
        bucket_aggs_df = (
            self._rows.filter(isnotnull(KEY_HASH))
            .groupBy(*self._piece)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        # With no keys, a dummy partition key avoids the unpartitioned window warning on these few rows.
        partition_cols = self._keys or [col(_BUCKET) >= 0]
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(direction(_BUCKET))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            agg.aggregate(name).over(preceding_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return bucket_aggs_df.select(*self._piece, *prefix_cols)


def _assign_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    boundaries: list[tuple[int, list[str]]],
) -> DataFrame:
    """Bucket hot-key rows by binary search over their range boundaries; other rows get null."""
    all_boundaries, index_ranges = [], []
    for hash_value, key_boundaries in boundaries:
        index_ranges.append(
            (hash_value, len(all_boundaries), len(all_boundaries) + len(key_boundaries))
        )
        all_boundaries += key_boundaries
    if keys:
        hot_keys_df = create_small_dataframe(
            df.sparkSession, index_ranges, f"{KEY_HASH} long, _from int, _to int"
        )
        indexed_df = df.join(
            broadcast(hot_keys_df), key_hash(keys) == col(KEY_HASH), "left"
        )
    else:
        indexed_df = df.withColumns(
            dict(zip([KEY_HASH, "_from", "_to"], map(lit, index_ranges[0])))
        )

    boundary_schema = df.select(sort_key.alias("place")).schema
    boundary_array = from_json(
        lit(f"[{','.join(all_boundaries)}]"), ArrayType(boundary_schema)
    )["place"]

    def advance(current: Column, step: Column) -> Column:
        candidate = current + step
        can_advance = (candidate <= col("_to")) & (
            get(boundary_array, candidate - 1) <= sort_key
        )
        return when(can_advance, candidate).otherwise(current)

    max_boundaries = max(len(key_boundaries) for _, key_boundaries in boundaries)
    steps = [2**power for power in reversed(range(max_boundaries.bit_length()))]
    bucket = when(isnotnull(KEY_HASH), F.aggregate(lit(steps), col("_from"), advance))
    return indexed_df.withColumn(_BUCKET, bucket).drop("_from", "_to")


def assign_identity(
    df: DataFrame,
    order_by: str,
    id_col: str,
    first_id: int,
    where: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids starting at `first_id`; rows not matching `where` get null."""
    needs_id = lit(True) if where is None else where
    global_group = OrderedGroups.of(df, [], order_by, skewed_like=skewed_like)
    numbered = global_group.through(**{id_col: total(needs_id.cast("long"))})
    return numbered.rows().withColumn(
        id_col, when(needs_id, col(id_col) + (first_id - 1))
    )
