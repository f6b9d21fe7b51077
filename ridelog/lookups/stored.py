"""Simple queries over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, to_date

from ridelog.functions.bike_ids import bike_id_parts, compose_bike_id
from ridelog.functions.dates import date_label, midnight
from ridelog.functions.measures import nulls_to_zero, truncated_mean
from ridelog.integrity.rules import SESSION_DATE, SESSION_LAPS
from ridelog.model import BOOKED_LAPS, SEASON_CLOSE, SESSION_KEY
from ridelog.relations import (
    get_rider_bikes,
    enrolled_riders,
    session_counts,
    get_rider_sessions,
)
from ridelog.reports.calls import DEFAULT_CLASS, apply_report_filters
from ridelog.reports.class_summary import lap_totals
from ridelog.store import open_tables


def table_rows(
    spark: SparkSession, data_dir: str, table_name: str = "sessions"
) -> DataFrame:
    """Return all rows of a table, read with its declared schema."""
    return open_tables(spark, data_dir)[table_name]


def rider_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riders with columns renamed for the printed roster."""
    return open_tables(spark, data_dir).riders.toDF(
        "rider_number", "rider_name", "riding_class"
    )


def find_riders(
    spark: SparkSession,
    data_dir: str,
    class_id: str | None = DEFAULT_CLASS,
    rider_id: int | None = None,
) -> DataFrame:
    """Return the riders matching the optional class and rider filters."""
    return apply_report_filters(open_tables(spark, data_dir).riders, class_id, rider_id)


def sessions_with_laps(
    spark: SparkSession, data_dir: str, laps: int = BOOKED_LAPS
) -> DataFrame:
    """Return sessions with exactly `laps` laps, which defaults to the count set at booking."""
    return open_tables(spark, data_dir).sessions.filter(col("laps") == laps)


def sessions_without_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of sessions with a null lap count."""
    return (
        open_tables(spark, data_dir).sessions.filter(isnull("laps")).select(SESSION_KEY)
    )


def completed_sessions(
    spark: SparkSession, data_dir: str, run_date: date = SEASON_CLOSE
) -> DataFrame:
    """Return sessions between the opening day and the run date that have a valid lap count."""
    is_before_run_date = col("session_date") < midnight(run_date)
    return open_tables(spark, data_dir).sessions.filter(
        SESSION_DATE.holds() & is_before_run_date & SESSION_LAPS.holds()
    )


def lap_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions, replacing null lap counts with 0."""
    return open_tables(spark, data_dir).sessions.select(
        *SESSION_KEY, *nulls_to_zero("laps")
    )


def track_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and add a date label in the format used by status messages."""
    sessions = open_tables(spark, data_dir).sessions
    by_day = sessions.groupBy(to_date("session_date").alias("session_day"))
    daily_counts = by_day.agg(count("*").alias("session_count"))
    return daily_counts.withColumn("day_label", date_label("session_day"))


def standard_bike_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct bike ID in sessions and add its standard form, or null if malformed."""
    parts = bike_id_parts("bike_id")
    bikes = (
        open_tables(spark, data_dir)
        .sessions.select("bike_id")
        .distinct()
        .withColumns(parts)
    )
    return bikes.withColumn("standard_id", compose_bike_id(*map(col, parts)))


def riders_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders who have sessions and can therefore only be removed by a forced delete."""
    tables = open_tables(spark, data_dir)
    session_rider_ids = tables.sessions.select("rider_id").distinct()
    return tables.riders.join(session_rider_ids, "rider_id", "left_semi")


def class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of riders enrolled in a current class."""
    tables = open_tables(spark, data_dir)
    return get_rider_sessions(enrolled_riders(tables), tables.sessions)


def class_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bikes used by riders enrolled in a current class."""
    tables = open_tables(spark, data_dir)
    return get_rider_bikes(enrolled_riders(tables), tables.sessions, tables.bikes)


def rider_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration status and session count of each rider ID in riders or sessions."""
    tables = open_tables(spark, data_dir)
    accounts = tables.riders.join(session_counts(tables.sessions), "rider_id", "full")
    is_registered = isnotnull("name").alias("registered")
    return accounts.select("rider_id", is_registered, *nulls_to_zero("session_count"))


def rider_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count per rider, with 0 for riders who have no sessions."""
    tables = open_tables(spark, data_dir)
    rider_counts = tables.riders.join(
        session_counts(tables.sessions), "rider_id", "left"
    )
    return rider_counts.select("rider_id", *nulls_to_zero("session_count"))


def rider_lap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max laps per rider ID in sessions, or null if all its counts are null."""
    totals = lap_totals(open_tables(spark, data_dir).sessions)
    return totals.select("rider_id", "min_laps", "max_laps")


def rider_mean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean laps per rider ID in sessions, truncated to an integer."""
    avg_laps = truncated_mean(col("total_laps"), col("lap_counts")).alias("avg_laps")
    return lap_totals(open_tables(spark, data_dir).sessions).select(
        "rider_id", avg_laps
    )
