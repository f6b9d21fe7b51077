"""Bike usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from ridelog.functions.bike_ids import bike_id_parts
from ridelog.functions.measures import nulls_to_zero, sum_or_zero
from ridelog.model import SLOT_KEY
from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.relations import with_bike_key
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe
from ridelog.store import open_tables

_NOON = 12


def bike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, distinct riders and the latest session per bike, including unused bikes.

    Riders and days are counted in separate aggregations, each of which reduces the sessions
    before its shuffle. Two distinct counts in one aggregation would triple the rows instead.
    """
    tables = open_tables(spark, data_dir)
    # Bitwise NOT reverses the order of rider ids and, unlike negation, cannot overflow.
    recency_key = struct("last_session", bitwise_not("rider_id"))
    rider_stats = (
        tables.sessions.groupBy("bike_id", "rider_id")
        .agg(F.max("session_date").alias("last_session"))
        .groupBy("bike_id")
        .agg(
            count("*").alias("rider_count"),
            F.max("last_session").alias("last_session"),
            max_by("rider_id", recency_key).alias("last_rider_id"),
        )
    )
    sessions_before_stable_date = when(col("day") < col("stable_date"), col("sessions"))
    usage = (
        tables.sessions.groupBy("bike_id", to_date("session_date").alias("day"))
        .agg(count("*").alias("sessions"), F.sum("laps").alias("laps"))
        .join(tables.bikes, "bike_id")
        .groupBy("bike_id")
        .agg(
            F.sum("sessions").alias("session_count"),
            count("*").alias("days_used"),
            F.sum("laps").alias("total_laps"),
            F.sum(sessions_before_stable_date).alias("before_stabled"),
        )
    )
    counts = nulls_to_zero(
        "session_count", "rider_count", "days_used", "total_laps", "before_stabled"
    )
    fleet = tables.bikes.join(rider_stats, "bike_id", "left").join(
        usage, "bike_id", "left"
    )
    return fleet.select("bike_id", *counts, "last_session", "last_rider_id")


def brand_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet size and usage by the bike id's brand and time code, with all subtotals."""
    tables = open_tables(spark, data_dir)
    usage = tables.sessions.groupBy("bike_id").agg(
        count("*").alias("session_count"),
        count_if(hour("session_date") < _NOON).alias("morning_sessions"),
        F.sum("laps").alias("total_laps"),
    )
    dimensions = ["brand", "time_code"]
    measures = ("bike_count", "session_count", "morning_sessions", "total_laps")
    sums = [sum_or_zero(name).alias(name) for name in measures]
    totals = (
        tables.bikes.withColumns({**bike_id_parts("bike_id"), "bike_count": lit(1)})
        .fillna("other", dimensions)
        .join(usage, "bike_id", "left")
        .cube(dimensions)
        .agg(*sums)
    )
    # The cube of an empty fleet has no rows, but the report must always include a grand total.
    overall = create_small_dataframe(spark, [(0,)], "bike_count bigint")
    return (
        union_by_name([totals, overall])
        .fillna("all", dimensions)
        .groupBy(dimensions)
        .agg(*sums)
    )


def double_booked_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with multiple riders, which the session key allows but booking rules forbid.

    A slot is double-booked if its min and max rider ids differ. That takes one shuffle of narrow
    rows, and only sessions in those slots go through the two shuffles a distinct count needs.
    """
    sessions = with_bike_key(open_tables(spark, data_dir).sessions).drop("laps")
    slots = sessions.groupBy(SLOT_KEY).agg(
        (F.min("rider_id") < F.max("rider_id")).alias("shared")
    )
    return (
        lookup_join(
            sessions, materialize(slots.filter("shared")), SLOT_KEY, "left_semi"
        )
        .groupBy(SLOT_KEY)
        .agg(
            F.min("bike_id").alias("bike_id"),
            count_distinct("rider_id").alias("rider_count"),
            F.min("rider_id").alias("first_rider_id"),
            F.max("rider_id").alias("last_rider_id"),
        )
        .select(
            "bike_id", "session_date", "rider_count", "first_rider_id", "last_rider_id"
        )
    )
