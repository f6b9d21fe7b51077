"""Seed a new store with the default classes and bikes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, substring

from ridelog.functions.bike_ids import BIKE_NUMBERS, BRANDS, TIME_CODES, compose_bike_id
from ridelog.loads.inserts import append_rows, fill_defaults
from ridelog.messages import (
    OK,
    POPULATE_BIKES,
    POPULATE_CLASS,
    CONSTRAINT_VIOLATION,
    Status,
)
from ridelog.model import SCHEMAS, SEASON_CLOSE, Changes, Edit, Tables
from ridelog.operators.joins import flag_present, union_by_name
from ridelog.relations import canonical_bike_ids, with_bike_key
from ridelog.sources.tables import create_small_dataframe
from ridelog.store import Store, open_tables

# Ids and descriptions of the seed classes. The spelling matches the data in existing stores.
STOCK_CLASSES = (
    ("moto_3", "Default Classis, custom 125cc engine"),
    ("moto_2", "Common 600cc engine and electronics, Custom Chassis"),
    ("motogp", "1000cc Full Factory Spec, common electronics"),
)
STOCK_BIKE_NUMBERS = 20


def build_bike_ids(spark: SparkSession, numbers: int) -> DataFrame:
    """Build all ids for the first `numbers` bike numbers, with components and issue `ordinal`."""
    if not 0 <= numbers <= BIKE_NUMBERS:
        raise ValueError(
            f"three digits allow up to {BIKE_NUMBERS} bike numbers, not {numbers}"
        )
    ids_per_number = len(BRANDS) * len(TIME_CODES)
    index = col("id").cast("int")
    number = floor(index / ids_per_number).cast("int")
    brand = substring(
        lit(BRANDS), floor(index % ids_per_number / len(TIME_CODES)) + 1, 1
    )
    time_code = substring(lit(TIME_CODES), index % len(TIME_CODES) + 1, 1)
    return spark.range(numbers * ids_per_number, numPartitions=1).select(
        compose_bike_id(number, brand, time_code).alias("bike_id"),
        (index + 1).alias("ordinal"),
        number.alias("bike_number"),
        brand.alias("brand"),
        time_code.alias("time_code"),
    )


def flag_bike_ids_in_use(bikes: DataFrame, numbers: int) -> DataFrame:
    """Return `build_bike_ids` rows with `in_fleet` true where the normalized id is in `bikes`."""
    candidates = with_bike_key(build_bike_ids(bikes.sparkSession, numbers))
    return flag_present(
        candidates, canonical_bike_ids(bikes), "bike_key", "in_fleet"
    ).drop("bike_key")


def stock_classes(tables: Tables) -> tuple[Changes, Status]:
    """Insert the three seed classes, or none of them if any already exists."""
    seed_df = create_small_dataframe(
        tables.classes.sparkSession, STOCK_CLASSES, SCHEMAS["classes"]
    )
    changes, violations = append_rows(tables, "classes", seed_df.coalesce(1))
    return changes, POPULATE_CLASS.status(
        CONSTRAINT_VIOLATION if any(violations.values()) else OK
    )


def stock_bikes(
    tables: Tables, run_date: date | None = None, numbers: int = STOCK_BIKE_NUMBERS
) -> tuple[Changes, Status]:
    """Insert the seed bikes in order, stopping before the first id that is already in use.

    `stable_date` is set to `run_date`, or today if that is not given.
    """
    candidates = flag_bike_ids_in_use(tables.bikes, numbers)
    first_conflict = candidates.filter("in_fleet").agg(F.min("ordinal")).first()[0]
    if first_conflict is not None:
        candidates = candidates.filter(col("ordinal") < first_conflict)
    added = fill_defaults("bikes", candidates.select("bike_id"), run_date)
    return Changes({"bikes": Edit(add=added)}), POPULATE_BIKES.status(
        OK if first_conflict is None else -1
    )


def populate_classes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, calls: int = 2
) -> DataFrame:
    """Try to load the seed classes `calls` times; return the classes and status after each call."""
    store = Store(spark, store_dir, start_from=data_dir)
    snapshots = []
    for call_no in range(1, calls + 1):
        changes, status = stock_classes(store.tables())
        store.commit("stock_classes", changes)
        classes = store.read("classes").select(
            lit(call_no).alias("call_no"), "class_id"
        )
        snapshots.append(classes.withColumns(status.columns()))
    return union_by_name(snapshots)


def populate_bikes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Load the seed bikes and return all bikes with an `added` flag and the call's status.

    New bikes get `run_date` as their `stable_date`, or today if that is not given.
    """
    store = Store(spark, store_dir, start_from=data_dir)
    changes, status = stock_bikes(store.tables(), run_date)
    run = store.commit(
        "stock_bikes", Changes(changes.edits, {"added": changes.edits["bikes"].add})
    )
    fleet = flag_present(store.read("bikes"), run.result("added"), "bike_id", "added")
    return fleet.withColumns(status.columns())


def populate_bikes_at_season_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `populate_bikes` as of `SEASON_CLOSE`, regardless of the current date."""
    return populate_bikes(spark, data_dir, store_dir, run_date=SEASON_CLOSE)


def generate_bike_ids(
    spark: SparkSession, data_dir: str, numbers: int = BIKE_NUMBERS
) -> DataFrame:
    """Return every possible bike id in issue order, flagging those already in use."""
    return flag_bike_ids_in_use(open_tables(spark, data_dir).bikes, numbers)
