"""Quarantine rows that violate check or foreign key constraints."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, when

from ridelog.functions.guards import first_match
from ridelog.integrity import rules
from ridelog.integrity.audit import audit, require_no_violations
from ridelog.model import RIDER_COLUMNS, SESSION_COLUMNS, Changes, Edit, Tables
from ridelog.operators.edits import apply_changes
from ridelog.operators.joins import lookup_join, union_with_label
from ridelog.relations import canonical_class_ids, with_bike_key, with_class_key
from ridelog.sources.scratch import materialize
from ridelog.store import Store


def _validate_riders(tables: Tables) -> DataFrame:
    riders = lookup_join(
        with_class_key(tables.riders), canonical_class_ids(tables.classes), "class_key"
    )
    reason = first_match(
        (rules.NAME_LENGTH.broken(), "short_name"),
        (isnotnull("class_id") & isnull("stored_class_id"), "unknown_class"),
    )
    return riders.select(*RIDER_COLUMNS, reason.alias("reason"))


def _validate_sessions(
    sessions: DataFrame, riders: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Add a quarantine `reason`. Joining only the few invalid riders usually avoids a shuffle."""
    is_valid = isnull("reason")
    rider_error = first_match(
        (isnull("name"), "unknown_rider"), (~is_valid, "rider_quarantined")
    )
    session_riders = (
        sessions.select("rider_id").distinct().join(riders, "rider_id", "left")
    )
    invalid_riders = materialize(
        session_riders.select("rider_id", rider_error.alias("rider_fault")).dropna()
    )
    bike_status = (
        with_bike_key(bikes)
        .groupBy("bike_key")
        .agg(bool_or(is_valid).alias("bike_stays"))
    )
    keyed = with_bike_key(sessions)
    joined = lookup_join(keyed, invalid_riders, "rider_id")
    joined = lookup_join(joined, bike_status, "bike_key", skewed_like=keyed)
    reason = first_match(
        (rules.SESSION_DATE.broken(), "too_early"),
        (rules.SESSION_LAPS.broken(), "low_laps"),
        (col("rider_fault") == "unknown_rider", "unknown_rider"),
        (isnull("bike_stays"), "unknown_bike"),
        (isnotnull("rider_fault"), col("rider_fault")),
        (~col("bike_stays"), "bike_quarantined"),
    )
    return joined.select(*SESSION_COLUMNS, reason.alias("reason"))


def quarantine_violations(tables: Tables) -> Changes:
    """Quarantine rows that violate a check or foreign key, along with their dependent sessions.

    The remaining rows are audited first, so a repair that leaves violations is never committed.
    """
    riders = _validate_riders(tables)
    bikes = tables.bikes.withColumn(
        "reason", when(rules.BIKE_PATTERN.broken(), "bad_id")
    )
    sessions = materialize(_validate_sessions(tables.sessions, riders, bikes))
    checked = {"riders": riders, "bikes": bikes, "sessions": sessions}

    valid = {
        name: df.filter(isnull("reason")).drop("reason") for name, df in checked.items()
    }
    valid["classes"] = tables.classes
    changes = Changes({name: Edit(df, replace=True) for name, df in valid.items()})
    repaired = apply_changes(tables, changes)
    audit_df = materialize(audit(repaired, (*rules.CHECKS, *rules.FOREIGN_KEYS)))
    require_no_violations(audit_df)
    quarantine = union_with_label("table_name", checked).filter(isnotnull("reason"))
    results = {"quarantine": quarantine, "audit": audit_df}
    return replace(changes, results=results, next_rider_id=repaired.next_rider_id)


def repair_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair the store and return the quarantined rows, each with its first failure reason."""
    store = Store(spark, store_dir, start_from=data_dir)
    run = store.run_once(f"repair-{store.version}", quarantine_violations)
    return run.result("quarantine").select(
        "table_name", "rider_id", "bike_id", "session_date", "reason"
    )
