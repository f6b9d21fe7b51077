"""Per-key interval operators: sessionization, overlap trimming and point-in-time aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.operators.ordered import OrderedGroups, running_max, total
from ridelog.settings import task_rows
from ridelog.sources.scratch import materialize, materialize_all, run_concurrently

_KEY = "_key"
_PAIRWISE_MIN_MAX = {F.min: least, F.max: greatest}


def sessionize(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap: int, tiebreak: str
) -> OrderedGroups:
    """Split each key's rows into runs at gaps over `gap`, adding the run's first `start` as `run`.

    For point events, pass the same column as `start` and `end`. The `tiebreak` column orders rows
    with the same key and start.

    There can be nearly as many runs as rows, and a task that aggregates them holds them all
    alongside its sorted rows. Tasks are therefore sized by row count, not compressed shuffle bytes.
    """
    is_new_run = isnull("_reach") | (col(start) - col("_reach") > gap)
    return (
        OrderedGroups.of(
            df, keys, [start, tiebreak], task_rows=task_rows(df.sparkSession)
        )
        .before(_reach=running_max(end))
        .through(run=running_max(when(is_new_run, col(start))))
    )


def trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's `start` to `end` intervals to cover the same time without overlapping."""
    groups = OrderedGroups.of(intervals, keys, ["start", "end"]).before(
        _reach=running_max("end")
    )
    trimmed_df = (
        groups.rows().withColumn("start", greatest("start", "_reach")).drop("_reach")
    )
    return trimmed_df.filter(col("start") < col("end"))


def aggregate_active_intervals(
    moments: DataFrame,
    intervals: DataFrame,
    keys: str | Sequence[str],
    measures: Mapping[str, Callable],
) -> DataFrame:
    """For each unique `moment`, aggregate its key's intervals where `start` < `moment` < `end`.

    `measures` maps interval columns to `sum` (exact numeric types only), `min` or `max`. Multiple
    key columns must have the same type and disjoint values: a moment has one non-null key, and an
    interval counts towards each of its non-null keys. Moments must not fall on an interval
    boundary, and those with no active interval produce no row.

    This avoids a range join between moments and intervals. Both inputs are read more than once.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    intervals = intervals.filter(col("start") < col("end"))
    min_max_measures = {
        name: agg_func for name, agg_func in measures.items() if agg_func is not F.sum
    }
    sums = [name for name in measures if name not in min_max_measures]
    jobs = [partial(_sum_active_intervals, moments, intervals, keys, sums)]
    if min_max_measures:
        jobs.append(
            partial(
                _min_max_active_intervals, moments, intervals, keys, min_max_measures
            )
        )
    return (
        union_by_name(run_concurrently(moments.sparkSession, jobs))
        .groupBy("moment")
        .agg(*_build_agg_exprs(measures))
    )


def _build_agg_exprs(measures: Mapping[str, Callable]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def _explode_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the key columns into a single column, with one row per non-null key."""
    return (
        df.withColumn(_KEY, explode(array(*keys))).filter(isnotnull(_KEY)).drop(*keys)
    )


def _sum_active_intervals(
    moments: DataFrame, intervals: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Compute running totals, adding each interval's values at `start` and subtracting at `end`.

    Boundaries at the same moment are merged into one delta before the keys are exploded.
    """
    max_moment = moments.agg(F.max("moment")).first()[0]
    sign = col("_sign")
    delta_cols = [*sums, "_open"]
    deltas = materialize(
        intervals.withColumn("_sign", explode(lit([1, -1])))
        .withColumn("moment", when(sign > 0, col("start")).otherwise(col("end")))
        .filter(col("moment") < lit(max_moment))
        .groupBy(*keys, "moment")
        .agg(
            *[F.sum(sign.cast("long") * col(name)).alias(name) for name in sums],
            F.sum(sign),
        )
        .toDF(*keys, "moment", *delta_cols)
    )
    # `_lot` breaks ties between a key's deltas at one moment, so they can also span partitions.
    events = union_by_name(
        [deltas.withColumn("_lot", F.hash(*keys)), moments.select(*keys, "moment")]
    )
    timeline = OrderedGroups.of(_explode_keys(events, keys), [_KEY], ["moment", "_lot"])
    running_totals = timeline.through(
        **{name: total(name) for name in delta_cols}
    ).rows()
    covered_moments = running_totals.filter(isnull("_lot") & (col("_open") > 0))
    return materialize(covered_moments.select("moment", *sums))


def _min_max_active_intervals(
    moments: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable],
) -> DataFrame:
    """Compute partial min/max values, pruning per key column so low-cardinality ones need no shuffle."""
    non_null_intervals = intervals.filter(reduce(or_, map(isnotnull, measures)))
    prune_jobs = [
        partial(_prune_dominated_intervals, moments, non_null_intervals, key, measures)
        for key in keys
    ]
    pruned_intervals = union_by_name(run_concurrently(moments.sparkSession, prune_jobs))
    return _aggregate_with_segment_tree(
        _explode_keys(moments, keys), pruned_intervals, _KEY, measures
    )


def _prune_dominated_intervals(
    moments: DataFrame, intervals: DataFrame, key: str, measures: Mapping[str, Callable]
) -> DataFrame:
    """Merge intervals covering all of a key's moments into a baseline; keep others that improve it."""
    start, end, min_moment, max_moment, baseline = map(
        col, ["start", "end", "_first", "_last", "_base"]
    )
    key_intervals = intervals.filter(isnotnull(key)).select(
        key, "start", "end", *measures
    )
    moment_bounds = moments.groupBy(key).agg(F.min("moment"), F.max("moment"))
    moment_bounds = materialize(moment_bounds.toDF(key, "_first", "_last"))

    baseline_exprs = [
        agg_func(when((start < min_moment) & (max_moment < end), col(name))).alias(name)
        for name, agg_func in {"start": F.min, "end": F.max, **measures}.items()
    ]
    by_key = lookup_join(key_intervals, moment_bounds, key, "inner").groupBy(
        moment_bounds.columns
    )
    baselines = materialize(by_key.agg(struct(*baseline_exprs).alias("_base")))

    improves_baseline = [
        ~_PAIRWISE_MIN_MAX[agg_func](name, baseline[name]).eqNullSafe(baseline[name])
        for name, agg_func in measures.items()
    ]
    overlapping_intervals = lookup_join(key_intervals, baselines, key, "inner").filter(
        (start < max_moment) & (min_moment < end)
    )
    non_dominated_intervals = overlapping_intervals.filter(
        reduce(or_, improves_baseline)
    ).select(key_intervals.columns)
    baseline_intervals = baselines.select(key, "_base.*").filter(isnotnull("start"))
    return baseline_intervals.unionByName(non_dominated_intervals).withColumnRenamed(
        key, _KEY
    )


def _aggregate_with_segment_tree(
    moments: DataFrame, intervals: DataFrame, key: str, measures: Mapping[str, Callable]
) -> DataFrame:
    """Return partial aggregates for each moment that together cover its active intervals.

    A key's n moments are ranked and grouped into segments of size 1, 2, 4 and so on. Each interval
    is added to the few segments that cover it exactly, and each moment reads its log n ancestors.
    """
    agg_exprs = _build_agg_exprs(measures)
    intervals = materialize(intervals.groupBy(key, "start", "end").agg(*agg_exprs))
    ranked_events = _rank_events(moments, intervals, key)

    ranges = intervals
    for boundary in ("start", "end"):
        boundary_ranks = ranked_events.filter(col("asked") == 0).select(
            key, col("moment").alias(boundary), "place"
        )
        ranked_ranges = lookup_join(
            ranges, boundary_ranks, [key, boundary], "inner", skewed_like=intervals
        )
        ranges = ranked_ranges.drop(boundary).withColumnRenamed("place", boundary)
    segment_key = [key, "level", "span"]
    segments = (
        _tiles(ranges.filter(col("start") < col("end")))
        .groupBy(segment_key)
        .agg(*agg_exprs)
    )

    ancestors = ranked_events.filter(col("asked") == 1).withColumn(
        "level", _explode_tree_levels(col("moments"))
    )
    ancestors = ancestors.select(
        "moment", key, "level", _index_at_level(col("place")).alias("span")
    )
    ancestors, segments = materialize_all(ancestors, segments)
    return lookup_join(ancestors, segments, segment_key, "inner").select(
        "moment", *measures
    )


def _rank_events(moments: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Return moments and interval boundaries with their key's preceding and total moment counts."""
    boundaries = intervals.select(
        key, explode(array("start", "end")).alias("moment")
    ).distinct()
    query_points = moments.select(key, "moment", lit(1).alias("asked"))
    events = materialize(
        union_by_name([query_points, boundaries.withColumn("asked", lit(0))])
    )
    running_counts = (
        OrderedGroups.of(events, [key], "moment").through(seen=total("asked")).rows()
    )
    moment_counts = moments.groupBy(key).agg(count("*").alias("moments"))
    ranked_events = running_counts.withColumn("place", col("seen") - col("asked"))
    return materialize(
        lookup_join(ranked_events, moment_counts, key, "inner", skewed_like=events)
    )


def _explode_tree_levels(size: Column) -> Column:
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _index_at_level(place: Column) -> Column:
    return call_function("shiftright", place, col("level"))


def _tiles(ranges: DataFrame) -> DataFrame:
    """Decompose each rank range [`start`, `end`) into tree segments, at most two per `level`."""
    left = _index_at_level(col("start") - 1) + 1
    right = _index_at_level(col("end"))
    boundary_segments = array(
        when(left % 2 == 1, left), when(right % 2 == 1, right - 1)
    )
    return (
        ranges.withColumn("level", _explode_tree_levels(col("end") - col("start")))
        .filter(left < right)
        .withColumn("span", explode(boundary_segments))
        .filter(isnotnull("span"))
    )
