"""Drill-down report: the riders of a class, their sessions, and the bikes they used."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull, when

from ridelog.functions.measures import nulls_to_zero
from ridelog.messages import CLASS_INFO, OK, Status
from ridelog.model import Tables
from ridelog.operators.joins import (
    flag_present,
    lookup_join,
    materialize_if_large,
    prefilter_by_keys,
    union_with_label,
)
from ridelog.relations import get_rider_bikes, get_rider_sessions, with_class_key
from ridelog.reports.calls import (
    DEFAULT_CLASS,
    apply_report_filters,
    select_report_calls,
)
from ridelog.reports.output import write_result_sets, report_status
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import open_tables


class DrillDown(NamedTuple):
    """A call's status and its three result sets."""

    status: Status
    riders: DataFrame
    sessions: DataFrame
    bikes: DataFrame


def _resolve_scope(
    tables: Tables, class_id: str | None, rider_id: int | None
) -> DrillDown:
    """Return a call's status and matching riders, with the candidate sessions and bikes."""
    if class_id is None:
        empty_dfs = [
            df.limit(0) for df in (tables.riders, tables.sessions, tables.bikes)
        ]
        return DrillDown(CLASS_INFO.status(-1), *empty_dfs)
    riders = apply_report_filters(tables.riders, class_id, rider_id)
    sessions = apply_report_filters(tables.sessions, rider_id=rider_id)
    return DrillDown(CLASS_INFO.status(), riders, sessions, tables.bikes)


def class_info(
    tables: Tables, class_id: str | None, rider_id: int | None = None
) -> DrillDown:
    """Return the drill-down for a class, optionally filtered to one of its riders.

    The class need not exist. The only error is a missing class argument, which returns empty
    result sets.
    """
    status, riders, sessions, bikes = _resolve_scope(tables, class_id, rider_id)
    rider_ids = materialize_if_large(riders.select("rider_id"))
    return DrillDown(
        status,
        riders,
        get_rider_sessions(rider_ids, sessions),
        get_rider_bikes(rider_ids, sessions, bikes),
    )


def rider_drill_downs(tables: Tables, requests: DataFrame) -> DrillDown:
    """Return result sets for all calls naming a rider and their class, listing bikes per rider."""
    requested_keys = (
        select_report_calls(requests, "info").select("rider_id", "class_key").distinct()
    )
    riders = (
        with_class_key(tables.riders)
        .join(requested_keys, requested_keys.columns, "left_semi")
        .drop("class_key")
    )
    sessions = get_rider_sessions(riders, tables.sessions)
    rider_bikes = sessions.select("rider_id", "bike_id").distinct()
    bikes = lookup_join(
        rider_bikes, tables.bikes, "bike_id", "inner", skewed_like=tables.sessions
    )
    return DrillDown(
        CLASS_INFO.status(),
        riders,
        sessions,
        bikes.select("rider_id", *tables.bikes.columns),
    )


def evaluate_info_calls(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each call's status and the row counts of its three result sets.

    Counts are computed once per class and once per rider, however many calls request them.
    """
    calls = select_report_calls(requests, "info")
    class_members = (
        with_class_key(tables.riders).select("rider_id", "class_key").dropna()
    )
    usage = tables.sessions.groupBy("rider_id", "bike_id").agg(
        count("*").alias("sessions")
    )
    usage = flag_present(
        usage, tables.bikes, "bike_id", "in_fleet", skewed_like=tables.sessions
    )
    usage = materialize(
        lookup_join(
            usage, class_members, "rider_id", "inner", skewed_like=tables.sessions
        )
    )

    def with_counts(keys: list[str], scoped_calls: DataFrame) -> DataFrame:
        per_bike = prefilter_by_keys(usage, scoped_calls, keys).groupBy(
            *keys, "bike_id", "in_fleet"
        )
        usage_counts = (
            per_bike.agg(F.sum("sessions").alias("sessions"))
            .groupBy(keys)
            .agg(
                F.sum("sessions").alias("session_count"),
                count_if("in_fleet").alias("bike_count"),
            )
        )
        rider_counts = (
            prefilter_by_keys(class_members, scoped_calls, keys)
            .groupBy(keys)
            .agg(count("*").alias("rider_count"))
        )
        return lookup_join(
            scoped_calls, rider_counts.join(usage_counts, keys, "left"), keys
        )

    by_class = with_counts(["class_key"], calls.filter(isnull("rider_id")))
    by_rider = with_counts(
        ["class_key", "rider_id"], calls.filter(isnotnull("rider_id"))
    )
    code = when(isnull("class_key"), -1).otherwise(OK)
    results = by_class.unionByName(by_rider).withColumn("return_code", code)
    counts = nulls_to_zero("rider_count", "session_count", "bike_count")
    return results.select("seq", "return_code", CLASS_INFO.message(), *counts)


def _run_info_call(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None,
    rider_id: int | None,
    output_dir: str | None,
) -> DrillDown:
    scope = _resolve_scope(open_tables(spark, data_dir), class_id, rider_id)
    report_status(spark, output_dir, scope.status)
    return scope


def class_info_riders(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None = DEFAULT_CLASS,
    rider_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a class's riders (first result set) and write `status` to `output_dir`."""
    return _run_info_call(spark, data_dir, class_id, rider_id, output_dir).riders


def class_info_sessions(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None = DEFAULT_CLASS,
    rider_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a class's sessions (second result set) and write `status` to `output_dir`."""
    _, riders, sessions, _ = _run_info_call(
        spark, data_dir, class_id, rider_id, output_dir
    )
    return get_rider_sessions(riders, sessions)


def class_info_bikes(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None = DEFAULT_CLASS,
    rider_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the bikes a class used (third result set) and write `status` to `output_dir`."""
    _, riders, sessions, bikes = _run_info_call(
        spark, data_dir, class_id, rider_id, output_dir
    )
    return get_rider_bikes(riders, sessions, bikes)


def class_info_for_rider(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the union of the three result sets for all riders requested with their own class.

    They are also written separately to `riders`, `sessions` and `bikes` in `output_dir`, each with
    its source table's columns. Bikes are listed per rider, so they also include `rider_id`.
    """
    tables = open_tables(spark, store_dir or data_dir)
    requests = read_table(spark, data_dir, "report_requests")
    _, riders, sessions, bikes = rider_drill_downs(tables, requests)
    result_sets = write_result_sets(
        spark, output_dir, riders=riders, sessions=sessions, bikes=bikes
    )
    return union_with_label("result_set", result_sets)


def class_info_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the status and result row counts of each drill-down call in `report_requests`."""
    tables = open_tables(spark, store_dir or data_dir)
    return evaluate_info_calls(tables, read_table(spark, data_dir, "report_requests"))
