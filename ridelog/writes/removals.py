"""Remove riders and classes. A cascading delete updates all affected tables in one commit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from ridelog.batches import apply_batch, apply_calls
from ridelog.functions.guards import first_match
from ridelog.functions.measures import nulls_to_zero
from ridelog.functions.text import argument_key
from ridelog.messages import OK, REMOVE_CLASS, REMOVE_RIDER, CONSTRAINT_VIOLATION
from ridelog.model import Changes, Edit, Tables
from ridelog.operators.joins import lookup_join, prefilter_by_keys, union_with_label
from ridelog.relations import session_counts, with_class_key
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import Store


def rider_removal_code(rider_exists: Column, succeeds: Column) -> Column:
    """Return a rider removal's `return_code`. Only sessions block removing an existing rider."""
    return first_match(
        (isnull("rider_id"), -1),
        (~rider_exists, -2),
        (succeeds, OK),
        (isnull("force_delete"), CONSTRAINT_VIOLATION),
        otherwise=-3,
    )


def class_removal_code(succeeds: Column) -> Column:
    """Return a class removal's `return_code`."""
    return first_match((isnull("class_key"), -1), (succeeds, OK), otherwise=-2)


def first_removal_calls(requests: DataFrame) -> DataFrame:
    """Return each rider's earliest seq (`first_call`) and earliest forced seq (`first_forced`)."""
    forced_seq = when(col("force_delete"), col("seq"))
    return requests.groupBy("rider_id").agg(
        F.min("seq").alias("first_call"), F.min(forced_seq).alias("first_forced")
    )


def removable_riders(tables: Tables, calls: DataFrame) -> DataFrame:
    """Filter `first_removal_calls` to existing riders and add each rider's `session_count`."""
    counts = session_counts(prefilter_by_keys(tables.sessions, calls, ["rider_id"]))
    matched = calls.join(tables.riders.select("rider_id"), "rider_id")
    return matched.join(counts, "rider_id", "left").select(
        *calls.columns, *nulls_to_zero("session_count")
    )


def removing_seq() -> Column:
    """Return the removal seq: `first_forced` if the rider has sessions, else `first_call`."""
    return when(col("session_count") > 0, col("first_forced")).otherwise(
        col("first_call")
    )


def _deleted_count(count_col: str, alias: str) -> Column:
    return coalesce(when(col("return_code") == OK, col(count_col)), lit(0)).alias(alias)


def delete_riders(tables: Tables, requests: DataFrame) -> Changes:
    """Remove riders. A rider with sessions requires `force_delete`, which also deletes them.

    `force_delete` defaults to false if the column is missing. Removed ids are never reused.
    """
    if "force_delete" not in requests.columns:
        requests = requests.withColumn("force_delete", lit(False))
    candidates = removable_riders(tables, first_removal_calls(requests))
    removal_plan = materialize(
        candidates.select("rider_id", "session_count", removing_seq().alias("gone"))
    )

    seq, removed_seq = col("seq"), col("gone")
    rider_exists = isnotnull("session_count") & (
        removed_seq.isNull() | (seq <= removed_seq)
    )
    outcomes = (
        lookup_join(requests, removal_plan, "rider_id")
        .withColumn("return_code", rider_removal_code(rider_exists, seq == removed_seq))
        .select(
            "seq",
            "return_code",
            REMOVE_RIDER.message(),
            _deleted_count("session_count", "sessions_deleted"),
        )
    )
    removed = removal_plan.filter(removed_seq.isNotNull())
    edits = {
        "riders": Edit(remove=removed.select("rider_id")),
        "sessions": Edit(
            remove=removed.filter(col("session_count") > 0).select("rider_id")
        ),
    }
    return Changes(edits, {"outcomes": outcomes})


def delete_idle_riders(tables: Tables, requests: DataFrame) -> Changes:
    """Remove only riders without sessions. Ignores `force_delete`, so no session is deleted."""
    changes = delete_riders(tables, requests.drop("force_delete"))
    outcomes = changes.results["outcomes"].drop("sessions_deleted")
    return Changes({"riders": changes.edits["riders"]}, {"outcomes": outcomes})


def class_removal_calls(requests: DataFrame) -> DataFrame:
    """Return each request's `seq` and normalized `class_key`."""
    return requests.select("seq", argument_key("class_id").alias("class_key"))


def get_classes_to_remove(classes: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each requested `class_key` that exists, with its earliest removal seq as `gone`."""
    first_calls = calls.groupBy("class_key").agg(F.min("seq").alias("gone"))
    return first_calls.join(with_class_key(classes), "class_key", "left_semi")


def get_removed_class_ids(
    classes: DataFrame, classes_to_remove: DataFrame
) -> DataFrame:
    """Return every stored `class_id` variant matching a key from `get_classes_to_remove`."""
    return (
        with_class_key(classes)
        .join(classes_to_remove, "class_key", "left_semi")
        .select("class_id")
    )


def delete_classes(tables: Tables, requests: DataFrame) -> Changes:
    """Remove classes, cascading to their riders and those riders' sessions, but not to bikes."""
    calls = class_removal_calls(requests)
    classes_to_remove = materialize(get_classes_to_remove(tables.classes, calls))
    riders = with_class_key(tables.riders).select("rider_id", "class_key")
    riders_to_remove = materialize(
        lookup_join(riders, classes_to_remove, "class_key", "left_semi")
    )

    counts = session_counts(
        prefilter_by_keys(tables.sessions, riders_to_remove, ["rider_id"])
    )
    deletion_counts = (
        riders_to_remove.join(counts, "rider_id", "left")
        .groupBy("class_key")
        .agg(
            count("*").alias("rider_count"),
            F.sum("session_count").alias("session_count"),
        )
    )
    outcomes = (
        lookup_join(
            calls,
            classes_to_remove.join(deletion_counts, "class_key", "left"),
            "class_key",
        )
        .withColumn("return_code", class_removal_code(col("seq") == col("gone")))
        .select(
            "seq",
            "return_code",
            REMOVE_CLASS.message(),
            _deleted_count("rider_count", "riders_deleted"),
            _deleted_count("session_count", "sessions_deleted"),
        )
    )
    edits = {
        "classes": Edit(
            remove=get_removed_class_ids(tables.classes, classes_to_remove)
        ),
        "riders": Edit(remove=riders_to_remove.select("rider_id")),
        "sessions": Edit(remove=riders_to_remove.select("rider_id")),
    }
    return Changes(edits, {"outcomes": outcomes})


def _read_remaining_rows(store: Store, *table_names: str) -> DataFrame:
    return union_with_label(
        "table_name", {name: store.read(name) for name in table_names}
    )


def remove_riders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `rider_removals` without force, rejecting riders with sessions; return the outcomes."""
    requests = read_table(spark, data_dir, "rider_removals")
    unforced = requests.withColumn("force_delete", lit(False))
    store = Store(spark, store_dir, start_from=data_dir)
    return apply_calls(store, delete_idle_riders, {"rider_removals": unforced}).result()


def remove_riders_force(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `rider_removals`, cascading to sessions where forced; return the outcomes."""
    return apply_batch(
        spark, data_dir, store_dir, delete_riders, "rider_removals"
    ).result()


def store_after_rider_removals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `rider_removals` and return the riders and sessions that remain."""
    run = apply_batch(spark, data_dir, store_dir, delete_riders, "rider_removals")
    return _read_remaining_rows(run.store, "riders", "sessions")


def remove_classes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `class_removals` and return each request's outcome and deleted row counts."""
    return apply_batch(
        spark, data_dir, store_dir, delete_classes, "class_removals"
    ).result()


def store_after_class_removals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `class_removals` and return the classes, riders and sessions that remain."""
    run = apply_batch(spark, data_dir, store_dir, delete_classes, "class_removals")
    return _read_remaining_rows(run.store, "classes", "riders", "sessions")
