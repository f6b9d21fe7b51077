"""Export the drill-down for all classes, partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ridelog.functions.dates import midnight, month_start
from ridelog.model import SESSION_COLUMNS, Tables
from ridelog.operators.joins import lookup_join
from ridelog.sources.partitioned import write_partitions
from ridelog.sources.scratch import create_scratch_dir
from ridelog.sources.tables import read_parquet
from ridelog.store import open_tables


def session_details(tables: Tables, sessions: DataFrame) -> DataFrame:
    """Left join each session to its rider, class and bike, leaving nulls where unmatched."""
    riders = lookup_join(tables.riders, tables.classes, "class_id")
    with_rider = lookup_join(sessions, riders, "rider_id")
    return lookup_join(
        with_rider, tables.bikes, "bike_id", skewed_like=sessions
    ).select(
        *SESSION_COLUMNS,
        "name",
        "class_id",
        "class_description",
        "stable_date",
        month_start("session_date").alias("session_month"),
    )


def export_session_details(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Export all months, or overwrite only the given month's partition, and read the export back.

    `export_dir` holds plain Parquet partitioned by `session_month`, so any reader can consume it.
    """
    tables = open_tables(spark, data_dir)
    sessions, partition_values = tables.sessions, None
    if month is not None:
        first_day = month.replace(day=1)
        start = midnight(first_day)
        session_date = col("session_date")
        sessions = sessions.filter(
            (session_date >= start) & (session_date < start + expr("INTERVAL 1 MONTH"))
        )
        partition_values = [first_day.isoformat()]
    target_dir = export_dir or create_scratch_dir(spark)
    details = session_details(tables, sessions)
    write_partitions(details, target_dir, "session_month", partition_values)
    return read_parquet(spark, details.schema, [target_dir])
