"""Persist the rider summary in the store and update it incrementally."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnotnull, isnull, lit

from ridelog.batches import apply_batch
from ridelog.model import Changes, Edit, Tables
from ridelog.operators.edits import apply_edit
from ridelog.operators.joins import prefilter_by_keys, union_by_name
from ridelog.reports.class_summary import metric_exprs, lap_totals, merge_totals_exprs
from ridelog.sources.scratch import materialize
from ridelog.store import Store
from ridelog.writes.laps import record_laps

SUMMARY = "rider_summary"

# The summary aggregates unknown riders into one row. Per-rider totals allow incremental updates.
_UNKNOWN_RIDER_TOTALS = "unknown_rider_totals"
_LAP_METRICS = ["min_laps", "max_laps", "avg_laps"]


def _summary_rows(known_totals: DataFrame, unknown_totals: DataFrame) -> DataFrame:
    unknown_row = unknown_totals.agg(*merge_totals_exprs()).filter(
        isnotnull("sessions")
    )
    return union_by_name([known_totals, unknown_row]).select(
        "rider_id", *metric_exprs()
    )


def save_summary(riders: DataFrame, sessions: DataFrame) -> Changes:
    """Return the changes that fully rebuild the summary from the given sessions."""
    totals = materialize(lap_totals(sessions))
    unknown_totals = totals.join(riders, "rider_id", "left_anti")
    rows = _summary_rows(
        riders.select("rider_id").join(totals, "rider_id", "left"), unknown_totals
    )
    return Changes(
        {
            SUMMARY: Edit(rows, replace=True),
            _UNKNOWN_RIDER_TOTALS: Edit(unknown_totals, replace=True),
        }
    )


def update_summary(tables: Tables, totals: DataFrame) -> Changes:
    """Upsert the complete, current `lap_totals` of a subset of riders into the saved summary."""
    known_riders = tables.riders.select("rider_id", lit(True).alias("known"))
    flagged = materialize(
        totals.join(
            prefilter_by_keys(known_riders, totals, ["rider_id"]), "rider_id", "left"
        )
    )
    unknown_totals = flagged.filter(isnull("known"))
    unknown_edit = Edit(add=unknown_totals, remove=unknown_totals.select("rider_id"))
    rows = materialize(
        _summary_rows(
            flagged.filter("known"),
            apply_edit(tables[_UNKNOWN_RIDER_TOTALS], unknown_edit),
        )
    )
    summary_edit = Edit(add=rows, remove=rows.select("rider_id"), primary=True)
    return Changes({SUMMARY: summary_edit, _UNKNOWN_RIDER_TOTALS: unknown_edit})


def _recompute_riders(affected: DataFrame, tables: Tables) -> Changes:
    """Recompute the affected riders' metrics from their sessions and report `changed_riders`."""
    # If many riders are affected, aggregating all sessions by rider is cheaper than filtering first.
    sessions = prefilter_by_keys(tables.sessions, affected, ["rider_id"])
    summary_changes = update_summary(
        tables, lap_totals(sessions).join(affected, "rider_id", "left_semi")
    )

    old_columns = [f"old_{name}" for name in _LAP_METRICS]
    old_metrics = (
        tables[SUMMARY].select("rider_id", *_LAP_METRICS).toDF("rider_id", *old_columns)
    )
    comparison = old_metrics.join(
        summary_changes.edits[SUMMARY].add.drop("sessions"), "rider_id"
    )
    changed_riders = comparison.filter(array(*old_columns) != array(*_LAP_METRICS))
    return Changes(summary_changes.edits, {"changed_riders": changed_riders})


def refresh_summary(tables: Tables, requests: DataFrame) -> Changes:
    """Record laps and, in the same commit, recompute only the riders whose sessions changed."""
    lap_changes = record_laps(tables, requests)
    affected = lap_changes.edits["sessions"].remove.select("rider_id").distinct()
    return Changes(
        edits=lap_changes.edits,
        results={"outcomes": lap_changes.results["outcomes"]},
        follow_up=partial(_recompute_riders, affected),
    )


def refresh_class_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `lap_requests` to sessions and the saved summary, and return the changed riders.

    The summary is rebuilt first if it is missing or another job has modified its source tables.
    """
    store = Store(spark, store_dir, start_from=data_dir)
    if not store.is_current(SUMMARY, "riders", "sessions"):
        store.commit(
            "save_summary", save_summary(store.read("riders"), store.read("sessions"))
        )
    run = apply_batch(spark, data_dir, store.root, refresh_summary, "lap_requests")
    return run.result("changed_riders")
