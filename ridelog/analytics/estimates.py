"""Summaries built from sketches and counts, whose size does not grow with the session count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    month,
    when,
    year,
)

from ridelog.functions.dates import month_start
from ridelog.model import SLOT_KEY, Changes, Tables
from ridelog.operators.bloom import build_filter, probe_filter
from ridelog.relations import with_bike_key, with_rider_class
from ridelog.sources.tables import read_table
from ridelog.store import Run, Store, open_tables
from ridelog.writes.bookings import get_requested_slots

CLASH_FILTER_RESULT = "clash_screen"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50_laps": 0.5, "p90_laps": 0.9, "p99_laps": 0.99}


def _rider_sketch() -> Column:
    return hll_sketch_agg("rider_id", _HLL_LG_CONFIG_K)


def approx_riders_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact session count and approximate distinct rider count for each bike."""
    approx_riders = hll_sketch_estimate(_rider_sketch()).alias("approx_riders")
    by_bike = open_tables(spark, data_dir).sessions.groupBy("bike_id")
    return by_bike.agg(count("*").alias("session_count"), approx_riders)


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per class over a rolling three months, using monthly sketches."""
    tables = open_tables(spark, data_dir)
    riders = tables.riders.filter(isnotnull("class_id"))
    monthly_sketches = (
        with_rider_class(tables.sessions.select("rider_id", "session_date"), riders)
        .groupBy("class_id", month_start("session_date").alias("session_month"))
        .agg(count("*").alias("session_count"), _rider_sketch().alias("sketch"))
    )
    month_number = year("session_month") * 12 + month("session_month")
    rolling_window = (
        Window.partitionBy("class_id").orderBy(month_number).rangeBetween(-2, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return monthly_sketches.withColumn("approx_riders_3m", estimate).drop("sketch")


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of laps per class from a histogram."""
    tables = open_tables(spark, data_dir)
    riders = tables.riders.filter(isnotnull("class_id"))
    per_rider = (
        tables.sessions.filter(isnotnull("laps")).groupBy("rider_id", "laps").count()
    )
    lap_groups = per_rider.join(riders, "rider_id").groupBy("class_id", "laps")
    by_class = Window.partitionBy("class_id")
    cdf = F.sum("count").over(by_class.orderBy("laps")) / F.sum("count").over(by_class)
    quantiles = [
        F.min(when(col("reached") >= probability, col("laps"))).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return (
        lap_groups.agg(F.sum("count").alias("count"))
        .withColumn("reached", cdf)
        .groupBy("class_id")
        .agg(F.sum("count").alias("lap_count"), *quantiles)
    )


def approx_heavy_riders(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the riders who account for at least `share` of all sessions.

    Sessions are pre-aggregated per rider before the shuffle. This parallelizes better than merging
    one sketch per input split, and gives exact counts.
    """
    sessions = open_tables(spark, data_dir).sessions
    counts = sessions.groupBy("rider_id").agg(count("*").alias("approx_sessions"))
    return counts.filter(col("approx_sessions") >= share * sessions.count())


def build_clash_bloom_filter(tables: Tables) -> Changes:
    """Build a Bloom filter of the stored slots (two bytes per session) as a result to commit."""
    return Changes(
        results={
            CLASH_FILTER_RESULT: build_filter(with_bike_key(tables.sessions), SLOT_KEY)
        }
    )


def approx_clash_screen(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag booking requests whose slot may already be booked, with no false negatives.

    Until the sessions change, later batches reuse the cached Bloom filter instead of reading them.
    """
    store = Store(spark, store_dir, start_from=data_dir)
    cache = Run(store.aside(CLASH_FILTER_RESULT), store.digest("sessions"))
    if not cache.has(CLASH_FILTER_RESULT):
        cache.store.commit(
            cache.run_id, build_clash_bloom_filter(store.tables()), afresh=True
        )
    slots = get_requested_slots(read_table(spark, data_dir, "session_requests"))
    return probe_filter(
        slots, cache.result(CLASH_FILTER_RESULT), SLOT_KEY, "may_clash"
    ).select("seq", "may_clash")
