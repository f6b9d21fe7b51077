"""Sample a store while preserving referential integrity between sessions and riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ridelog.functions.measures import nulls_to_zero
from ridelog.model import RIDER_COLUMNS, SESSION_COLUMNS, Tables
from ridelog.operators.joins import lookup_join
from ridelog.operators.ordered import OrderedGroups, total
from ridelog.plans.setup import write_snapshot
from ridelog.relations import session_counts
from ridelog.sources.scratch import materialize
from ridelog.store import Store, open_tables


def sample_riders(tables: Tables, one_in: int, seed: int) -> Tables:
    """Sample one in `one_in` riders from each class, rounded up, along with their sessions.

    Riders in a class are ordered by a hash of the seed and rider id, which is unique per id. Every
    `one_in`-th rider is selected, starting with the first, so input row order has no effect.
    """
    hashed = tables.riders.withColumn("lot", xxhash64(lit(seed), "rider_id"))
    ranked = (
        OrderedGroups.of(hashed, ["class_id"], "lot")
        .through(place=total(lit(1)))
        .rows()
    )
    riders = materialize(
        ranked.filter((col("place") - 1) % one_in == 0).select(RIDER_COLUMNS)
    )
    sessions = lookup_join(
        tables.sessions, riders.select("rider_id"), "rider_id", "left_semi"
    )
    return Tables.of(
        classes=tables.classes,
        bikes=tables.bikes,
        riders=riders,
        sessions=sessions.select(SESSION_COLUMNS),
        next_rider_id=tables.next_rider_id,
    )


def sample_store(
    spark: SparkSession,
    data_dir: str,
    sample_dir: str | None = None,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic sample, stratified by class, to its own store and return its riders."""
    sample = Store(spark, sample_dir)
    write_snapshot(
        sample_riders(open_tables(spark, data_dir), one_in, seed),
        sample,
        clustered=False,
    )
    riders = sample.read("riders").join(
        session_counts(sample.read("sessions")), "rider_id", "left"
    )
    return riders.select("rider_id", "class_id", *nulls_to_zero("session_count"))
