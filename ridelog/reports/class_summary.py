"""Summary report: each rider's session count and minimum, maximum and mean laps.

Sessions are pre-aggregated to one row per rider before joining to riders, so the join is
one-to-one and riders with many sessions cause no skew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, isnotnull, isnull, lit, when

from ridelog.functions.guards import first_match
from ridelog.functions.measures import nulls_to_zero, truncated_mean
from ridelog.functions.text import match_key
from ridelog.messages import CLASS_SUMMARY, OK, Status
from ridelog.model import Tables
from ridelog.operators.joins import (
    flag_present,
    lookup_join,
    materialize_if_large,
    prefilter_by_keys,
    apply_bloom_filter,
)
from ridelog.relations import canonical_class_ids, session_counts
from ridelog.reports.calls import (
    DEFAULT_CLASS,
    apply_report_filters,
    select_report_calls,
)
from ridelog.reports.output import write_result_sets, report_status
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import open_tables

METRIC_COLUMNS = ["sessions", "min_laps", "max_laps", "avg_laps"]


class Summary(NamedTuple):
    """A call's status and its result rows."""

    status: Status
    rows: DataFrame


def lap_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate session and lap totals per `rider_id`. Also supports streaming DataFrames."""
    return sessions.groupBy("rider_id").agg(
        F.count("*").alias("sessions"),
        F.min("laps").alias("min_laps"),
        F.max("laps").alias("max_laps"),
        F.sum("laps").alias("total_laps"),
        F.count("laps").alias("lap_counts"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that merge several rows of `lap_totals` into one."""
    agg_funcs = {"min_laps": F.min, "max_laps": F.max}
    columns = ["sessions", "min_laps", "max_laps", "total_laps", "lap_counts"]
    return [agg_funcs.get(name, F.sum)(name).alias(name) for name in columns]


def metric_exprs() -> list[Column]:
    """Return the four metric expressions over `lap_totals`, replacing nulls with 0."""
    mean = coalesce(truncated_mean(col("total_laps"), col("lap_counts")), lit(0))
    return [*nulls_to_zero("sessions", "min_laps", "max_laps"), mean.alias("avg_laps")]


def summarize_riders(riders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarize only the given riders, including those with no sessions."""
    rider_ids = materialize_if_large(riders.select("rider_id"))
    totals = lap_totals(apply_bloom_filter(sessions, rider_ids))
    return rider_ids.join(totals, "rider_id", "left").select(
        "rider_id", *metric_exprs()
    )


def summarize_all_riders(riders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarize all riders, grouping orphaned sessions into one row with a null `rider_id`."""
    totals = lap_totals(sessions).withColumnRenamed("rider_id", "ridden_by")
    joined = riders.join(totals, col("rider_id") == col("ridden_by"), "full")
    return (
        joined.groupBy("rider_id")
        .agg(*merge_totals_exprs())
        .select("rider_id", *metric_exprs())
    )


def class_summary(
    tables: Tables, class_id: str | None = None, rider_id: int | None = None
) -> Summary:
    """Summarize all riders, or filter by a class, a rider or both, each of which must exist."""
    if class_id is None and rider_id is None:
        return Summary(
            CLASS_SUMMARY.status(), summarize_all_riders(tables.riders, tables.sessions)
        )
    riders = apply_report_filters(tables.riders, class_id, rider_id)
    summaries = summarize_riders(
        riders, apply_report_filters(tables.sessions, rider_id=rider_id)
    )
    if (
        class_id is not None
        and apply_report_filters(tables.classes, class_id).isEmpty()
    ):
        return Summary(CLASS_SUMMARY.status(-1, class_id=class_id), summaries.limit(0))
    if (
        rider_id is not None
        and apply_report_filters(tables.riders, rider_id=rider_id).isEmpty()
    ):
        return Summary(CLASS_SUMMARY.status(-2, rider_id=rider_id), summaries.limit(0))
    return Summary(CLASS_SUMMARY.status(), summaries)


def summary_return_code(class_exists: Column, rider_exists: Column) -> Column:
    """Build a call's `return_code`, checking that any given class exists, then any given rider."""
    return first_match(
        (isnotnull("class_key") & ~class_exists, -1),
        (isnotnull("rider_id") & ~rider_exists, -2),
        otherwise=OK,
    )


def _with_status(
    calls: DataFrame, classes: DataFrame, rider_exists: Column
) -> DataFrame:
    flagged = flag_present(
        calls, canonical_class_ids(classes), "class_key", "class_known"
    )
    validated_calls = flagged.withColumn(
        "return_code", summary_return_code(col("class_known"), rider_exists)
    )
    return validated_calls.withColumn("message", CLASS_SUMMARY.message())


def evaluate_rider_calls(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the status and metrics of each call that specifies a rider.

    `has_row` is false for failed calls, and for a rider outside the given class (not an error).
    """
    calls = select_report_calls(requests, "summary").filter(isnotnull("rider_id"))
    totals = lap_totals(prefilter_by_keys(tables.sessions, calls, ["rider_id"]))
    rider_metrics = tables.riders.join(totals, "rider_id", "left").select(
        "rider_id", match_key("class_id").alias("own_class"), *metric_exprs()
    )
    joined = lookup_join(calls, rider_metrics, "rider_id")
    validated_calls = _with_status(
        joined, tables.classes, rider_exists=isnotnull("sessions")
    )
    in_class = isnull("class_key") | col("class_key").eqNullSafe(col("own_class"))
    has_row = ((col("return_code") == OK) & in_class).alias("has_row")
    return validated_calls.select(
        "seq", "return_code", "message", has_row, "rider_id", *METRIC_COLUMNS
    )


def _group_sizes(tables: Tables) -> DataFrame:
    """Roll up `result_rows` and `session_count` by `class_key`; the null key is the grand total."""
    riders = tables.riders.select(
        "rider_id", match_key("class_id").alias("class_key"), lit(True).alias("known")
    )
    unknown_riders_row = F.max(isnull("known").cast("long"))
    return (
        riders.join(session_counts(tables.sessions), "rider_id", "full")
        .rollup("class_key")
        .agg(
            (F.count("known") + unknown_riders_row).alias("result_rows"),
            F.sum("session_count").alias("session_count"),
            grouping("class_key").cast("boolean").alias("everyone"),
        )
        .filter(col("everyone") | isnotnull("class_key"))
        .drop("everyone")
    )


def evaluate_summary_calls(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each call's status, result row count and underlying session count."""

    def build_results(
        calls: DataFrame, has_result: Column, row_count: Column, sessions_column: str
    ) -> DataFrame:
        counts = {"result_rows": row_count, "session_count": col(sessions_column)}
        results = calls.withColumns(
            {name: when(has_result, count) for name, count in counts.items()}
        )
        return results.select("seq", "return_code", "message", *nulls_to_zero(*counts))

    group_calls = select_report_calls(requests, "summary").filter(isnull("rider_id"))
    groups = lookup_join(group_calls, _group_sizes(tables), "class_key", null_safe=True)
    groups = _with_status(groups, tables.classes, rider_exists=lit(True))
    group_results = build_results(
        groups, col("return_code") == OK, col("result_rows"), "session_count"
    )
    rider_calls = evaluate_rider_calls(tables, requests)
    return group_results.unionByName(
        build_results(rider_calls, col("has_row"), lit(1), "sessions")
    )


def class_summary_all(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None = None,
    rider_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main report, summarizing all riders or those matching the given filters.

    The call's return code and message are written to `status` in `output_dir`.
    """
    status, summaries = class_summary(open_tables(spark, data_dir), class_id, rider_id)
    report_status(spark, output_dir, status)
    return summaries


def class_summary_by_class(
    spark: SparkSession,
    data_dir: str,
    class_id: str = DEFAULT_CLASS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize the riders of one class. An unknown class returns no rows and `status` -1."""
    return class_summary_all(spark, data_dir, class_id, output_dir=output_dir)


def _rider_summary_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    output_dir: str | None,
    request_filter: Column,
) -> DataFrame:
    requests = read_table(spark, data_dir, "report_requests").filter(request_filter)
    results = materialize(
        evaluate_rider_calls(open_tables(spark, store_dir or data_dir), requests)
    )
    write_result_sets(
        spark, output_dir, statuses=results.select("seq", "return_code", "message")
    )
    return results.filter("has_row").select("seq", "rider_id", *METRIC_COLUMNS)


def class_summary_by_rider(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the summary row for each call that specifies a known rider and no class.

    Every call's return code and message are written to `statuses` in `output_dir`: -2 for an
    unknown rider.
    """
    return _rider_summary_rows(
        spark, data_dir, store_dir, output_dir, isnull("class_id")
    )


def class_summary_by_both(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the summary row for each call that specifies a known class and one of its riders.

    Every call's return code and message are written to `statuses` in `output_dir`: -1 for an
    unknown class, otherwise -2 for an unknown rider, and 0 for a rider in another class.
    """
    return _rider_summary_rows(
        spark, data_dir, store_dir, output_dir, isnotnull("class_id")
    )


def class_summary_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the status and result size of each summary call in `report_requests`."""
    tables = open_tables(spark, store_dir or data_dir)
    return evaluate_summary_calls(
        tables, read_table(spark, data_dir, "report_requests")
    )
