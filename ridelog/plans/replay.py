"""Rebuild the store from a mixed log of write calls, as if they had run sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ridelog.batches import apply_batch
from ridelog.messages import ADD_SESSION, REMOVE_CLASS, REMOVE_RIDER, UPDATE_SESSION
from ridelog.model import RIDER_COLUMNS, SESSION_KEY, Changes, Edit, Tables
from ridelog.operators.edits import delete_by_key, update_by_key
from ridelog.operators.joins import lookup_join, union_with_label
from ridelog.plans.history import (
    CallLog,
    History,
    is_active,
    original_seq,
    build_history,
)
from ridelog.plans.nightly import closing_report
from ridelog.writes import removals
from ridelog.writes.bookings import booked_sessions
from ridelog.writes.laps import accepted_lap_calls, final_laps


def build_call_results(history: History) -> dict[str, DataFrame]:
    """Return each distinct call's outcome and the other results the standalone procedures save."""
    is_removal_call = col("seq") == col("gone")
    lifetimes = history.riders.select("rider_id", "born", "gone")
    rider_calls = lookup_join(
        history.log.rider_removals, lifetimes, "rider_id"
    ).withColumn(
        "return_code", removals.rider_removal_code(is_active(), is_removal_call)
    )
    class_calls = removals.class_removal_calls(history.log.class_removals)
    class_calls = lookup_join(class_calls, history.classes, "class_key").withColumn(
        "return_code", removals.class_removal_code(is_removal_call)
    )
    outcomes = CallLog(
        history.registrations.drop("rider_id"),
        history.bookings.select("seq", "return_code", ADD_SESSION.message()),
        history.lap_calls.select("seq", "return_code", UPDATE_SESSION.message()),
        rider_calls.select("seq", "return_code", REMOVE_RIDER.message()),
        class_calls.select("seq", "return_code", REMOVE_CLASS.message()),
    )
    results = {
        "outcomes": union_with_label("call_table", outcomes._asdict()),
        "bookings": booked_sessions(history.bookings).drop("laps"),
        "accepted": accepted_lap_calls(history.lap_calls),
    }
    return {name: df.withColumn("seq", original_seq()) for name, df in results.items()}


def replay(tables: Tables, *log: DataFrame) -> Changes:
    """Replay the calls to rebuild the four tables and the counter. `log` is in `CallLog` order."""
    history = build_history(tables, CallLog(*log))
    is_retained = col("gone") == history.turns.never
    removed_class_ids = removals.get_removed_class_ids(
        tables.classes, history.classes.filter(~is_retained)
    )
    sessions = tables.sessions.unionByName(
        booked_sessions(history.bookings).drop("seq")
    )
    lap_updates = final_laps(history.lap_calls).select(*SESSION_KEY, "laps")
    updated_sessions = update_by_key(sessions, lap_updates, SESSION_KEY, primary=True)
    removed_rider_ids = history.riders.filter(~is_retained).select("rider_id")
    rebuilt_tables = {
        "classes": delete_by_key(tables.classes, removed_class_ids),
        "bikes": tables.bikes,
        "riders": history.riders.filter(is_retained).select(RIDER_COLUMNS),
        "sessions": delete_by_key(
            updated_sessions, removed_rider_ids, skewed_like=sessions
        ),
    }
    issued_id_count = history.registrations.filter(isnotnull("rider_id")).count()
    return Changes(
        edits={name: Edit(df, replace=True) for name, df in rebuilt_tables.items()},
        results=build_call_results(history),
        next_rider_id=tables.next_rider_id + issued_id_count,
    )


def replay_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all five write call types in global seq order and report on the remaining riders."""
    batch = apply_batch(spark, data_dir, store_dir, replay, *CallLog._fields)
    return closing_report(batch.store.tables())


def replay_call_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all five write call types in global seq order and return each call's outcome."""
    batch = apply_batch(spark, data_dir, store_dir, replay, *CallLog._fields)
    outcome_columns = ["seq", col("return_code").cast("long"), "message"]
    return union_with_label(
        "call_table",
        {
            name: batch.result(table=name).select(outcome_columns)
            for name in CallLog._fields
        },
    )
