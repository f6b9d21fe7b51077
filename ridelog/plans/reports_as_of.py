"""Compute point-in-time reports against the store as of each call's position in the log.

Historical state is never rebuilt. Riders, lap values and bike usage each have a validity interval
of log positions, and a call aggregates the active intervals in its scope: rider, class or global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ridelog.functions.measures import truncated_mean
from ridelog.messages import CLASS_INFO, CLASS_SUMMARY, OK
from ridelog.model import SESSION_KEY, Tables
from ridelog.operators.intervals import aggregate_active_intervals, trim_overlaps
from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.plans.history import (
    CallLog,
    History,
    is_active,
    original_seq,
    build_history,
)
from ridelog.relations import with_class_key
from ridelog.reports.calls import select_report_calls
from ridelog.reports.class_summary import summary_return_code
from ridelog.sources.scratch import materialize, run_concurrently
from ridelog.sources.tables import read_table
from ridelog.store import open_tables
from ridelog.writes.bookings import booked_sessions
from ridelog.writes.laps import accepted_lap_calls, lap_versions

_GLOBAL_SCOPE = "everyone"
_SCOPES = ["own_scope", "class_scope", "whole_scope"]
_MEASURES = {
    "riders": F.sum,
    "bikes": F.sum,
    "sessions": F.sum,
    "total_laps": F.sum,
    "lap_counts": F.sum,
    "min_laps": F.min,
    "max_laps": F.max,
    "unknown_riders_row": F.max,
}


def _rider_scope() -> Column:
    return concat(col("rider_id").cast("string"), lit(" rider"))


def _class_scope() -> Column:
    return concat("class_key", lit(" class"))


def _validate_report_calls(calls: DataFrame, history: History) -> DataFrame:
    """Add each call's point-in-time status and its single scope, or none for an empty result."""
    riders = with_class_key(history.riders).withColumnRenamed("class_key", "own_class")
    joined = lookup_join(
        calls, riders.select("rider_id", "own_class", "born", "gone"), "rider_id"
    )
    joined = joined.select(
        *calls.columns, "own_class", is_active().alias("rider_exists")
    )
    joined = lookup_join(joined, history.classes, "class_key", skewed_like=calls)

    is_info = col("report") == "info"
    rider_exists = col("rider_exists")
    info_code = when(isnull("class_key"), -1).otherwise(OK)
    code = when(is_info, info_code).otherwise(
        summary_return_code(is_active(), rider_exists)
    )
    in_class = isnull("class_key") | (col("class_key") == col("own_class"))
    is_ok = col("return_code") == OK
    no_rider = isnull("rider_id")
    class_removed = (col("gone") < col("seq")).eqNullSafe(True)
    return joined.withColumn("return_code", code).select(
        "seq",
        "report",
        "return_code",
        when(is_info, CLASS_INFO.message())
        .otherwise(CLASS_SUMMARY.message())
        .alias("message"),
        when(is_ok & rider_exists & in_class, _rider_scope()).alias("own_scope"),
        when(is_ok & no_rider & ~class_removed, _class_scope()).alias("class_scope"),
        when(is_ok & no_rider & isnull("class_key"), _GLOBAL_SCOPE).alias(
            "whole_scope"
        ),
    )


def _scoped_riders(history: History, validated_calls: DataFrame) -> DataFrame:
    """Return each rider's lifetime and scopes. Only requested riders need a rider-level scope."""
    requested_scopes = validated_calls.select("own_scope").distinct()
    is_requested = _rider_scope() == col("own_scope")
    riders = with_class_key(history.riders).join(requested_scopes, is_requested, "left")
    class_scope = _class_scope().alias("class_scope")
    return riders.select("rider_id", "own_scope", class_scope, "born", "gone")


def _session_total_intervals(
    stored: DataFrame, booked: DataFrame, history: History
) -> DataFrame:
    """Return session totals by rider and validity interval.

    Stored sessions with no lap updates are pre-aggregated to one row per rider and skip the join.
    """
    versions = materialize(lap_versions(accepted_lap_calls(history.lap_calls)))
    originals = versions.filter(col("version_no") == 0).select(*SESSION_KEY, "to_seq")
    updated = versions.filter(col("version_no") > 0).withColumnRenamed(
        "from_seq", "start"
    )

    def select_measures(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "rider_id",
            "start",
            coalesce("to_seq", history.turns.never).alias("end"),
            lit(1).alias("sessions"),
            col("laps").alias("total_laps"),
            isnotnull("laps").cast("int").alias("lap_counts"),
            col("laps").alias("min_laps"),
            col("laps").alias("max_laps"),
        )

    bloom_filter = BroadcastBloomFilter.of(originals, SESSION_KEY)
    joined = (
        bloom_filter.passing(stored)
        .unionByName(booked)
        .join(originals, SESSION_KEY, "left")
    )
    unchanged = select_measures(
        bloom_filter.stopped(stored).withColumn("to_seq", lit(None))
    )
    agg_exprs = [
        _MEASURES[name](name).alias(name)
        for name in unchanged.columns
        if name in _MEASURES
    ]
    unchanged = unchanged.groupBy("rider_id", "start", "end").agg(*agg_exprs)
    return union_by_name([unchanged, select_measures(joined), select_measures(updated)])


def _bike_usage_intervals(
    sessions: DataFrame, riders: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Return the intervals during which each known bike counts as used by a rider or class.

    Usage lasts from a rider's first session on the bike until the rider is removed, regardless of
    lap updates.
    """
    first_use = sessions.groupBy("rider_id", "bike_id").agg(
        F.min("start").alias("start")
    )
    rider_usage = lookup_join(
        first_use, riders, "rider_id", "inner", skewed_like=sessions
    )
    scopes = ["own_scope", "class_scope"]
    usage_keys = ["bike_id", "gone"]
    usage = materialize(
        rider_usage.groupingSets(
            [[scope, *usage_keys] for scope in scopes], *scopes, *usage_keys
        )
        .agg(F.min(greatest("start", "born")).alias("start"))
        .withColumnRenamed("gone", "end")
    )
    fleet_usage = lookup_join(usage, bikes.select("bike_id"), "bike_id", "left_semi")
    class_usage = materialize(fleet_usage.filter(isnotnull("class_scope")))
    disjoint_usage = trim_overlaps(class_usage, ["class_scope", "bike_id"])
    return union_by_name(
        [fleet_usage.filter(isnotnull("own_scope")), disjoint_usage]
    ).withColumn("bikes", lit(1))


def _build_measure_intervals(
    tables: Tables, history: History, riders: DataFrame
) -> DataFrame:
    """Return all measures with their scopes and validity intervals from `start` to `end`."""
    stored = tables.sessions.withColumn("start", history.turns.always)
    booked = booked_sessions(history.bookings).withColumnRenamed("seq", "start")
    sessions = stored.unionByName(booked)

    def join_riders(df: DataFrame) -> DataFrame:
        return lookup_join(df, riders, "rider_id", skewed_like=sessions).drop(
            "rider_id"
        )

    session_totals, bike_usage = run_concurrently(
        riders.sparkSession,
        [
            lambda: materialize(
                join_riders(_session_total_intervals(stored, booked, history))
            ),
            lambda: _bike_usage_intervals(sessions, riders, tables.bikes),
        ],
    )
    matched = session_totals.filter(isnotnull("born")).withColumns(
        {"start": greatest("start", "born"), "end": least("end", "gone")}
    )
    # Stored sessions can reference a rider id that is issued later; until then they are orphaned.
    orphaned = session_totals.drop(*_SCOPES).withColumns(
        {"end": least("end", "born"), "unknown_riders_row": lit(1)}
    )
    rider_intervals = riders.withColumns(
        {"start": col("born"), "end": col("gone"), "riders": lit(1)}
    )
    return union_by_name(
        [
            union_by_name([rider_intervals, matched, orphaned]).withColumn(
                "whole_scope", lit(_GLOBAL_SCOPE)
            ),
            bike_usage,
        ]
    )


def compute_reports_as_of(
    tables: Tables, log: CallLog, requests: DataFrame
) -> DataFrame:
    """Compute each report call's point-in-time status and result metrics.

    Both reports return `rider_count` and `session_count`. The drill-down adds `bike_count`. The
    summary adds `result_rows` and the lap metrics over all its sessions, which for a single-rider
    call match that rider's row. A report is evaluated after the writes with the same seq.
    """
    history = build_history(tables, log, requests)
    calls = history.turns.of(select_report_calls(requests, "info", "summary"), len(log))
    validated_calls = materialize(_validate_report_calls(calls, history))
    query_points = validated_calls.select(*_SCOPES, col("seq").alias("moment"))
    intervals = _build_measure_intervals(
        tables, history, materialize(_scoped_riders(history, validated_calls))
    )
    totals = aggregate_active_intervals(query_points, intervals, _SCOPES, _MEASURES)

    def metric_column(
        name: str, value: Column | str, report: str | None = None
    ) -> Column:
        applies = lit(True) if report is None else col("report") == report
        return when(applies, coalesce(value, lit(0))).alias(name)

    row_count = coalesce("riders", lit(0)) + coalesce("unknown_riders_row", lit(0))
    return validated_calls.join(
        totals.withColumnRenamed("moment", "seq"), "seq", "left"
    ).select(
        original_seq(),
        "report",
        "return_code",
        "message",
        metric_column("rider_count", "riders"),
        metric_column("session_count", "sessions"),
        metric_column("bike_count", "bikes", "info"),
        metric_column("result_rows", row_count, "summary"),
        metric_column("min_laps", "min_laps", "summary"),
        metric_column("max_laps", "max_laps", "summary"),
        metric_column(
            "avg_laps", truncated_mean(col("total_laps"), col("lap_counts")), "summary"
        ),
    )


def replay_reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every call in `report_requests` as of its position among the write calls."""
    log = CallLog(*[read_table(spark, data_dir, name) for name in CallLog._fields])
    requests = read_table(spark, data_dir, "report_requests")
    return compute_reports_as_of(open_tables(spark, data_dir), log, requests)
