"""Nightly close job: apply the day's calls in phases, one per call type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelog.batches import apply_batch
from ridelog.functions.measures import nulls_to_zero
from ridelog.model import STORE_TABLES, Tables
from ridelog.reports.class_summary import lap_totals
from ridelog.sources.scratch import create_scratch_dir
from ridelog.store import Store
from ridelog.writes.bookings import book_sessions
from ridelog.writes.laps import record_laps
from ridelog.writes.registrations import register_riders
from ridelog.writes.removals import delete_classes, delete_riders

PHASES = {
    "rider_requests": register_riders,
    "session_requests": book_sessions,
    "lap_requests": record_laps,
    "rider_removals": delete_riders,
    "class_removals": delete_classes,
}


def closing_report(tables: Tables) -> DataFrame:
    """Return each rider's session count and total laps."""
    joined_df = tables.riders.join(lap_totals(tables.sessions), "rider_id", "left")
    return joined_df.select("rider_id", *nulls_to_zero("sessions", "total_laps"))


def nightly_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply registrations, bookings, laps and removals as five phases and report on the result.

    Each phase commits its tables and outcomes atomically; a rerun resumes at the first uncommitted
    phase. The store ends up with its own copy of all four tables, so the input can be deleted.
    """
    store_dir = store_dir or create_scratch_dir(spark)
    for request_table, procedure in PHASES.items():
        apply_batch(spark, data_dir, store_dir, procedure, request_table)
    store = Store(spark, store_dir)
    store_prefix = f"{store.root}/"
    paths = store.paths()
    store.gather(
        {
            name: [p for p in paths[name] if not p.startswith(store_prefix)]
            for name in STORE_TABLES
        }
    )
    return closing_report(store.tables())
