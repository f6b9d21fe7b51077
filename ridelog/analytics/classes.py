"""Class reports: usage over time, leaderboards and removal impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
    year,
)

from ridelog.functions.dates import midnight, month_start
from ridelog.functions.measures import nulls_to_zero, sum_or_zero, truncated_mean
from ridelog.integrity.rules import SESSION_DATE
from ridelog.model import SEASON_CLOSE
from ridelog.operators.joins import flag_present, lookup_join, union_with_label
from ridelog.relations import (
    canonical_class_ids,
    enrolled_riders,
    with_class_key,
    with_rider_class,
)
from ridelog.sources.scratch import materialize
from ridelog.store import open_tables

_WEEK = 7


def class_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, active riders and laps by class and month, by class, and overall.

    Each rider has one class and one first month, so counting first months gives the distinct
    rider count at the two coarser grains without rescanning the sessions.
    """
    tables = open_tables(spark, data_dir)
    rider_months = tables.sessions.groupBy(
        "rider_id", month_start("session_date").alias("session_month")
    ).agg(
        count("*").alias("session_count"),
        F.sum("laps").alias("total_laps"),
        count("laps").alias("lap_counts"),
    )
    first_month = F.min("session_month").over(Window.partitionBy("rider_id"))
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("session_count", "total_laps", "lap_counts")
    ]
    monthly_totals = materialize(
        rider_months.withColumn("is_first", col("session_month") == first_month)
        .join(tables.riders, "rider_id", "left")
        .groupBy("class_id", "session_month")
        .agg(
            *sums,
            count("*").alias("rider_count"),
            count_if("is_first").alias("newcomers")
        )
    )
    rollup_aggs = [*sums, sum_or_zero("newcomers").alias("rider_count")]
    grains = {
        "month": monthly_totals,
        "class": monthly_totals.groupBy("class_id").agg(*rollup_aggs),
        "all": monthly_totals.agg(*rollup_aggs),
    }
    avg_laps = coalesce(truncated_mean(col("total_laps"), col("lap_counts")), lit(0))
    return union_with_label("grain", grains).select(
        "grain",
        "class_id",
        "session_month",
        "session_count",
        "rider_count",
        "total_laps",
        avg_laps.alias("avg_laps"),
    )


def class_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top riders by total laps for each class and year, including ties.

    Distinct totals are ranked instead of riders, and Spark also applies the rank limit before
    the shuffle, so no single task receives an entire class or all of its tied riders.
    """
    tables = open_tables(spark, data_dir)
    rider_years = (
        tables.sessions.filter(isnotnull("laps"))
        .groupBy("rider_id", year("session_date").alias("session_year"))
        .agg(F.sum("laps").alias("total_laps"), count("*").alias("session_count"))
    )
    columns = ["class_id", "session_year", "rider_id", "total_laps", "session_count"]
    totals = materialize(
        rider_years.join(enrolled_riders(tables), "rider_id").select(columns)
    )
    rank_keys = ["class_id", "session_year", "total_laps"]
    rank_window = Window.partitionBy("class_id", "session_year").orderBy(
        desc("total_laps")
    )
    rider_rank = F.sum("count").over(rank_window) - col("count") + 1
    top_totals = (
        totals.groupBy(rank_keys)
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= places)
        .select(*rank_keys, rider_rank.cast("int").alias("place"))
        .filter(col("place") <= places)
    )
    return lookup_join(totals, top_totals, rank_keys, "inner").select(*columns, "place")


def class_daily_trend(
    spark: SparkSession, data_dir: str, run_date: date = SEASON_CLOSE
) -> DataFrame:
    """Return gap-filled daily session counts per class, with a 7-day mean and running total."""
    tables = open_tables(spark, data_dir)
    in_season = SESSION_DATE.holds() & (col("session_date") < midnight(run_date))
    active_days = (
        with_rider_class(
            tables.sessions.filter(in_season).drop("laps"), enrolled_riders(tables)
        )
        .groupBy("class_id", to_date("session_date").alias("busy_day"))
        .agg(count("*").alias("sessions"))
    )
    # From here the grain is one row per class and day. Explode each active day to fill its gap.
    by_class = Window.partitionBy("class_id")
    days_to_next = datediff(
        lead("busy_day").over(by_class.orderBy("busy_day")), "busy_day"
    )
    daily_counts = (
        active_days.withColumn("quiet_days", coalesce(days_to_next - 1, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            "class_id",
            date_add("busy_day", "offset").alias("session_day"),
            when(col("offset") == 0, col("sessions"))
            .otherwise(0)
            .alias("session_count"),
        )
    )
    date_window = by_class.orderBy("session_day")
    return daily_counts.withColumns(
        {
            "mean_7d": F.sum("session_count").over(
                date_window.rowsBetween(1 - _WEEK, 0)
            )
            / _WEEK,
            "running_total": F.sum("session_count").over(date_window),
        }
    )


def class_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the removal of each class separately, counting deleted data and bikes left unused."""
    tables = open_tables(spark, data_dir)
    riders = with_class_key(tables.riders).select("rider_id", "class_key")
    members = lookup_join(
        riders, canonical_class_ids(tables.classes), "class_key", "left_semi"
    )
    rider_counts = members.groupBy("class_key").agg(count("*").alias("rider_count"))

    # Sessions with no class are grouped under the null key, adding at most one row per bike.
    class_bikes = (
        lookup_join(tables.sessions.drop("session_date"), members, "rider_id")
        .groupBy("class_key", "bike_id")
        .agg(count("*").alias("sessions"), F.sum("laps").alias("laps"))
        .withColumn("sole_user", count("*").over(Window.partitionBy("bike_id")) == 1)
    )
    usage = (
        flag_present(class_bikes, tables.bikes, "bike_id", "in_fleet")
        .groupBy("class_key")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("laps").alias("total_laps"),
            count_if("in_fleet").alias("bikes_used"),
            count_if(col("in_fleet") & col("sole_user")).alias("bikes_left_unused"),
        )
    )
    classes = with_class_key(tables.classes)
    impact = classes.join(rider_counts, "class_key", "left").join(
        usage, "class_key", "left"
    )
    return impact.select(
        "class_id", *nulls_to_zero("rider_count", *usage.drop("class_key").columns)
    )
