"""Compute full results for every report call. Calls with the same query share result sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, isnull, lit, struct, when

from ridelog.messages import CLASS_INFO, CLASS_SUMMARY, OK
from ridelog.model import RIDER_COLUMNS, SESSION_COLUMNS, Tables
from ridelog.operators.joins import (
    flag_present,
    lookup_join,
    union_by_name,
    union_with_label,
)
from ridelog.relations import canonical_class_ids, with_class_key
from ridelog.reports.calls import select_report_calls
from ridelog.reports.class_summary import (
    summarize_all_riders,
    summarize_riders,
    summary_return_code,
)
from ridelog.reports.output import write_result_sets
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import open_tables

QUERY_KEY = ["report", "asked_class", "asked_rider"]


def get_call_statuses(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each call's query key, `seq`, `return_code` and `message`."""
    calls = select_report_calls(requests, "info", "summary")
    flagged = flag_present(calls, tables.riders, "rider_id", "rider_known")
    flagged = flag_present(
        flagged, canonical_class_ids(tables.classes), "class_key", "class_known", calls
    )
    is_info = col("report") == "info"
    info_code = when(isnull("class_key"), -1).otherwise(OK)
    summary_code = summary_return_code(col("class_known"), col("rider_known"))
    return flagged.withColumn(
        "return_code", when(is_info, info_code).otherwise(summary_code)
    ).select(
        "report",
        col("class_key").alias("asked_class"),
        col("rider_id").alias("asked_rider"),
        "seq",
        "return_code",
        when(is_info, CLASS_INFO.message())
        .otherwise(CLASS_SUMMARY.message())
        .alias("message"),
    )


def build_result_sets(tables: Tables, queries: DataFrame) -> dict[str, DataFrame]:
    """Build the four result sets for materialized, distinct queries, tagging rows by query key."""
    info_riders = materialize(
        _select_riders(tables.riders, queries.filter(col("report") == "info"))
    )
    # A rider matches at most two drill-down queries: one by class and one by rider.
    queries_by_rider = info_riders.groupBy("rider_id").agg(
        collect_list(struct(*QUERY_KEY)).alias("questions")
    )

    def explode_by_query(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, queries_by_rider, "rider_id", "inner", skewed_like=tables.sessions
        )
        return joined.select(inline("questions"), *df.columns)

    rider_bikes = explode_by_query(
        tables.sessions.select("rider_id", "bike_id").distinct()
    )
    query_bikes = rider_bikes.drop("rider_id").distinct()
    bikes = lookup_join(
        query_bikes, tables.bikes, "bike_id", "inner", skewed_like=tables.sessions
    )
    return {
        "riders": info_riders,
        "sessions": explode_by_query(tables.sessions.select(SESSION_COLUMNS)),
        "bikes": bikes.select(*QUERY_KEY, *tables.bikes.columns),
        "summary": _build_summaries(tables, queries.filter(col("report") == "summary")),
    }


def _select_riders(riders: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the riders matching each query of one report type, skipping unfiltered queries."""
    keyed_riders = with_class_key(riders)
    in_class = isnull("asked_class") | (col("asked_class") == col("class_key"))
    by_rider = keyed_riders.join(
        queries, (col("rider_id") == col("asked_rider")) & in_class
    )
    class_queries = queries.filter(isnull("asked_rider"))
    class_members = keyed_riders.withColumnRenamed("class_key", "asked_class")
    by_class = lookup_join(class_members, class_queries, "asked_class", "inner")
    return union_by_name([by_rider, by_class]).select(*QUERY_KEY, *RIDER_COLUMNS)


def _build_summaries(tables: Tables, queries: DataFrame) -> DataFrame:
    matched_riders = _select_riders(tables.riders, queries).select(
        *QUERY_KEY, "rider_id"
    )
    if queries.filter(isnull("asked_class") & isnull("asked_rider")).isEmpty():
        summaries = summarize_riders(
            matched_riders.select("rider_id").distinct(), tables.sessions
        )
        unfiltered = summaries.limit(0)
    else:
        summaries = unfiltered = materialize(
            summarize_all_riders(tables.riders, tables.sessions)
        )
    parts = [
        matched_riders.join(summaries, "rider_id"),
        unfiltered.withColumn("report", lit("summary")),
    ]
    return union_by_name(parts).select(*QUERY_KEY, *summaries.columns)


def write_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a status for each call in `report_requests` and result sets for each distinct query.

    Outputs are written separately to `status`, `riders`, `sessions`, `bikes` and `summary` in
    `output_dir`, and returned as a labeled union.
    """
    tables = open_tables(spark, store_dir or data_dir)
    requests = read_table(spark, data_dir, "report_requests")
    result_sets = write_result_sets(
        spark, output_dir, status=get_call_statuses(tables, requests)
    )
    queries = (
        result_sets["status"]
        .filter(col("return_code") == OK)
        .select(QUERY_KEY)
        .distinct()
    )
    result_sets |= write_result_sets(
        spark, output_dir, **build_result_sets(tables, materialize(queries))
    )
    combined = union_with_label("result_set", result_sets)
    return combined.select(*QUERY_KEY, *combined.drop(*QUERY_KEY).columns)
