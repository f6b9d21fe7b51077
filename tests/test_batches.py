"""Test that calls and loads are applied exactly once, regardless of file staging or job."""

import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from ridelog import Store
from ridelog.loads.staged_sessions import load_sessions
from ridelog.model import STORE_TABLES
from ridelog.plans.nightly import nightly_close
from ridelog.plans.replay import replay_call_outcomes, replay_calls
from ridelog.writes.laps import lap_history, update_sessions
from ridelog.writes.registrations import add_riders
from ridelog.writes.removals import remove_riders, remove_riders_force
from tests.support.tables import assert_same_rows, write_part, write_tables

START = datetime(2020, 1, 1)
FIRST = (1, 11, "SPAddRider:OK", "Same Name", "vet")
SECOND = (2, 12, "SPAddRider:OK", "Same Name", "vet")


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "first",
        classes=[("vet", "Veterans")],
        bikes=[("001H-A", date(2019, 1, 1))],
        riders=[(10, "Stored Rider", "vet")],
        sessions=[(START, 10, "001H-A", 12)],
        rider_requests=[(1, "Same Name", "vet"), (2, "Same Name", "vet")],
        lap_requests=[(5, 10, "001H-A", START, 20, None)],
        session_imports=[(1, 1, datetime(2020, 2, 2), 10, "001H-A", 15)],
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def copy_input_dir(data_dir):
    """Copy the input to a new path with different file timestamps."""
    copy_dir = shutil.copytree(data_dir, f"{data_dir} again")
    for path in Path(copy_dir).rglob("*"):
        os.utime(path, (0, 0))
    return copy_dir


@pytest.mark.parametrize("job", [add_riders, nightly_close, replay_calls])
def test_restaged_input_applies_only_new_calls(spark, data_dir, store_dir, job):
    job(spark, data_dir, store_dir)
    version = Store(spark, store_dir).version
    restaged_dir = copy_input_dir(data_dir)
    job(spark, restaged_dir, store_dir)
    assert Store(spark, store_dir).version == version

    write_part(restaged_dir, "rider_requests", [(3, "One More", "vet")])
    job(spark, restaged_dir, store_dir)
    assert_same_rows(
        Store(spark, store_dir).read("riders").select("rider_id"), zip(range(10, 14))
    )
    third_outcome = (3, 13, "SPAddRider:OK", "One More", "vet")
    assert_same_rows(
        add_riders(spark, restaged_dir, store_dir), [FIRST, SECOND, third_outcome]
    )


def test_reused_seq_with_different_arguments_is_a_new_call(
    spark, data_dir, store_dir, tmp_path
):
    add_riders(spark, data_dir, store_dir)
    calls = [(1, "Other Name", "vet"), (2, "Same Name", "vet")]
    next_batch_dir = write_tables(tmp_path / "later", rider_requests=calls)
    outcomes_df = replay_call_outcomes(spark, next_batch_dir, store_dir).select(
        "seq", "return_code"
    )
    assert_same_rows(outcomes_df, [(1, 13), (2, 12)])


def test_rejected_removal_can_be_retried_with_force(spark, data_dir, store_dir):
    write_part(data_dir, "rider_removals", [(7, 10, True)])
    assert remove_riders(spark, data_dir, store_dir).first().return_code == -3
    assert remove_riders_force(spark, data_dir, store_dir).first().return_code == 0


def test_restaged_load_returns_original_statuses(spark, data_dir, store_dir):
    for input_dir in data_dir, copy_input_dir(data_dir):
        assert_same_rows(
            load_sessions(spark, input_dir, store_dir), [(1, "loaded", "001H-A")]
        )
    assert Store(spark, store_dir).version == 1


def test_lap_history_orders_applied_calls_before_pending_calls(
    spark, data_dir, store_dir
):
    update_sessions(spark, data_dir, store_dir)
    write_part(data_dir, "lap_requests", [(4, 10, "001H-A", START, 30, None)])
    history_df = lap_history(spark, data_dir, store_dir)
    assert_same_rows(
        history_df.select("version_no", "laps", "from_seq", "to_seq"),
        [(0, 12, None, 5), (1, 20, 5, 4), (2, 30, 4, None)],
    )
    assert Store(spark, store_dir).read("sessions").first().laps == 20


def test_store_references_no_input_files_after_nightly_close(
    spark, data_dir, store_dir
):
    nightly_close(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert all(path.startswith(f"{store.root}/") for path in store.live_paths())
    assert [store.read(name).count() for name in STORE_TABLES] == [1, 1, 3, 1]
