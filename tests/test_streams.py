"""Tests that streams reach the same final state regardless of arrival order or restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ridelog import Store
from ridelog.settings import MICRO_BATCH_BYTES
from ridelog.streaming import monitors, writes
from ridelog.writes import bookings, laps, registrations, removals
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    sql_file,
    sql_rows,
    write_part,
    write_tables,
)

SOURCES = {
    writes.stream_add_riders: ["rider_requests"],
    writes.stream_add_sessions: ["session_requests"],
    writes.stream_update_sessions: ["lap_requests"],
    writes.stream_remove_riders: ["rider_removals"],
    monitors.stream_class_summary: ["sessions"],
    monitors.stream_booking_demand: ["session_requests"],
    monitors.stream_retry_bursts: ["session_requests"],
    monitors.stream_booking_lap_match: ["session_requests", "lap_requests"],
}


@pytest.fixture
def roughly(spark, tmp_path, monkeypatch):
    """Run a job on three out-of-order batches, with a crash and restart after its first commit."""

    def run_with_restart(job):
        tables = generate_edge_case_tables(seed=4, calls=300)
        source_rows = {name: tables.pop(name) for name in SOURCES[job]}
        for rows in source_rows.values():
            Random(0).shuffle(rows)
        first_batch = {name: rows[0::3] for name, rows in source_rows.items()}
        data_dir = write_tables(tmp_path / "data", **tables, **first_batch)
        store_dir = str(tmp_path / "store")
        original_commit = Store.commit

        def commit_then_fail(store, run_id, *args):
            original_commit(store, run_id, *args)
            if run_id.startswith("take_"):
                raise ConnectionError(
                    "stopped before Spark could note the batch as done"
                )

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "commit", commit_then_fail)
            job(spark, data_dir, store_dir)
        for name, rows in source_rows.items():
            write_part(data_dir, name, rows[1::3])
            write_part(data_dir, name, rows[2::3])
        with settings(spark, {MICRO_BATCH_BYTES: "1"}):
            result_df = job(spark, data_dir, store_dir)
        store = Store(spark, store_dir)
        assert store.version >= 3
        return result_df, store, data_dir

    return run_with_restart


def run_batch_sql(job, data_dir):
    return sql_rows(data_dir, sql_file(job).read_text(encoding="utf-8"))


def test_registrations_assign_each_id_exactly_once(roughly):
    result_df, store, data_dir = roughly(writes.stream_add_riders)
    stream_rows = collect_rows(result_df)
    batch_rows = run_batch_sql(registrations.add_riders, data_dir)
    expected_outcomes = [
        (seq, code if code < 0 else None, *rider) for seq, code, _, *rider in batch_rows
    ]
    assert_same_rows([row[:4] for row in stream_rows], expected_outcomes)
    added = [
        (rider_id, name, class_id)
        for _, _, name, class_id, rider_id in stream_rows
        if rider_id is not None
    ]
    assert sorted(row[0] for row in added) == sorted(
        row[1] for row in batch_rows if row[1] > 0
    )
    assert_same_rows(store.read("riders"), sql_rows(data_dir, "FROM riders") + added)


def test_removals_cascade_to_stored_tables(roughly):
    result_df, store, data_dir = roughly(writes.stream_remove_riders)
    assert_matches_sql(result_df, writes.stream_remove_riders, data_dir)
    remaining_rows = run_batch_sql(removals.store_after_rider_removals, data_dir)
    assert_same_rows(
        store.read("riders"), [row[1:4] for row in remaining_rows if row[0] == "riders"]
    )
    expected_sessions = [
        (row[4], row[1], *row[5:]) for row in remaining_rows if row[0] == "sessions"
    ]
    assert_same_rows(store.read("sessions"), expected_sessions)


def test_stream_can_start_with_empty_source_dir(spark, tmp_path):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    (data_dir / "rider_requests.parquet").mkdir(parents=True)
    write_part(data_dir, "classes", [("vet", "Veterans")])
    write_part(data_dir, "riders", [])
    assert writes.stream_add_riders(spark, str(data_dir), store_dir).isEmpty()
    write_part(data_dir, "rider_requests", [(1, "Some Rider", "vet")])
    result_df = writes.stream_add_riders(spark, str(data_dir), store_dir)
    assert_same_rows(result_df, [(1, None, "Some Rider", "vet", 10)])
