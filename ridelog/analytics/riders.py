"""Rider reports: personal bests, track visits and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    months_between,
    when,
)

from ridelog.functions.dates import epoch_micros, month_start
from ridelog.functions.measures import sum_or_zero
from ridelog.integrity.rules import SESSION_DATE
from ridelog.model import SESSION_COLUMNS
from ridelog.operators.intervals import sessionize
from ridelog.operators.ordered import OrderedGroups, running_max
from ridelog.store import open_tables

VISIT_GAP = timedelta(hours=2)


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with more laps than any of the rider's strictly earlier sessions.

    Timestamp ties are ordered by bike so that they too can be split across partitions. All tied
    sessions are compared against the previous best of the first one.
    """
    sessions = open_tables(spark, data_dir).sessions.filter(isnotnull("laps"))
    events = sessions.withColumn("at", epoch_micros("session_date"))
    is_new_timestamp = col("previous_at") < col("at")
    return (
        OrderedGroups.of(events, ["rider_id"], ["at", "bike_id"])
        .before(previous_at=running_max("at"), best=running_max("laps"))
        .through(previous_best=running_max(when(is_new_timestamp, col("best"))))
        .rows()
        .filter(isnull("previous_best") | (col("laps") > col("previous_best")))
        .select(*SESSION_COLUMNS, "previous_best")
    )


def rider_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rider's sessions into visits, splitting on gaps of more than two hours."""
    events = open_tables(spark, data_dir).sessions.withColumn(
        "at", epoch_micros("session_date")
    )
    gap_micros = VISIT_GAP // timedelta(microseconds=1)
    visits = sessionize(
        events, ["rider_id"], "at", "at", gap_micros, tiebreak="bike_id"
    ).aggregate(
        "run",
        F.min("session_date").alias("visit_start"),
        F.max("session_date").alias("visit_end"),
        count("*").alias("session_count"),
        count_distinct("bike_id").alias("bike_count"),
        sum_or_zero("laps").alias("total_laps"),
    )
    return visits.drop("run")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for rider cohorts, defined by the month of their first session."""
    tables = open_tables(spark, data_dir)
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Each collected set is bounded by the number of calendar months, regardless of session count.
    activity = (
        tables.sessions.filter(SESSION_DATE.holds())
        .groupBy("rider_id")
        .agg(collect_set(month_start("session_date")).alias("months"))
        .join(tables.riders.select("rider_id"), "rider_id")
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_riders"))
    )
    cohort_size = F.max("active_riders").over(Window.partitionBy("cohort_month"))
    cohorts = activity.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("retention", col("active_riders") / col("cohort_size"))
