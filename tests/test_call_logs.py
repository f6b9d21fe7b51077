"""Test that the nightly close and replay match sequential execution of their calls."""

from datetime import date, datetime, timedelta

import pytest

from ridelog import Store
from ridelog.batches import apply_batch
from ridelog.model import STORE_TABLES
from ridelog.operators import intervals
from ridelog.plans import nightly
from ridelog.plans.history import CallLog
from ridelog.plans.replay import replay_call_outcomes, replay_calls
from ridelog.plans.reports_as_of import replay_reports_as_of
from ridelog.settings import BLOCK_ROWS
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.one_by_one import (
    ReferenceStore,
    order_calls_by_seq,
    order_calls_by_table,
)
from tests.support.tables import assert_same_rows, read_tables, settings, write_tables


def assert_store_equals(store, reference, report_df):
    for name in STORE_TABLES:
        assert_same_rows(store.read(name), reference.rows(name))
    assert store.tables().next_rider_id == reference.next_rider_id
    laps_by_rider = {rider_id: [] for rider_id in reference.riders}
    for (_, rider_id, _), lap_count in reference.sessions.items():
        laps_by_rider.get(rider_id, []).append(lap_count or 0)
    assert_same_rows(
        report_df,
        [(rider_id, len(laps), sum(laps)) for rider_id, laps in laps_by_rider.items()],
    )


def check_replay(spark, data_dir, store_dir):
    tables = read_tables(data_dir)
    reference = ReferenceStore(tables)
    expected_outcomes = [
        (name, row[0], *reference.call(name, row))
        for name, row in order_calls_by_seq(tables)
    ]

    report_df = replay_calls(spark, data_dir, store_dir)
    assert_same_rows(
        replay_call_outcomes(spark, data_dir, store_dir), expected_outcomes
    )
    store = Store(spark, store_dir)
    assert store.version == 1
    assert_store_equals(store, reference, report_df)
    return reference


def test_replay_of_typical_calls(spark, tiny_dir, tmp_path):
    check_replay(spark, tiny_dir, str(tmp_path))


def test_replay_of_edge_case_calls_with_shuffle_joins(
    spark, odd_dir, tmp_path, as_if_large
):
    check_replay(spark, odd_dir, str(tmp_path))


def test_replay_of_dense_call_log(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **generate_edge_case_tables(seed=2, calls=400)
    )
    check_replay(spark, data_dir, str(tmp_path / "store"))


def write_dependent_removal_chain(data_dir, length):
    """Write a call log where each removal's outcome depends on the previous removal.

    A rider is retained only if the previous rider was deleted and so could not book their slot.
    """
    rider_ids = range(10, 10 + length)
    bookings = []
    removals = []
    for i, rider_id in enumerate(rider_ids):
        slot, next_slot = (
            datetime(2021, 10, 1) + timedelta(hours=i + offset) for offset in (0, 1)
        )
        bookings += [(3 * i, rider_id, "001H-A", slot, None)]
        removals += [(3 * i + 1, rider_id, False)]
        bookings += [(3 * i + 2, rider_id, "001H-A", next_slot, None)]
    return write_tables(
        data_dir,
        bikes=[("001H-A", date(2020, 1, 1))],
        riders=[(rider_id, "Some Rider", None) for rider_id in rider_ids],
        session_requests=bookings,
        rider_removals=removals,
    )


def test_replay_resolves_long_removal_chain_with_bounded_job_count(spark, tmp_path):
    data_dir = write_dependent_removal_chain(tmp_path / "data", 1000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "long chain")
    try:
        reference = check_replay(spark, data_dir, str(tmp_path / "store"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert set(reference.riders) == set(range(10, 1010, 2))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("long chain")) < 250


def test_replay_resolves_dependent_removals_across_blocks(spark, tmp_path):
    data_dir = write_dependent_removal_chain(tmp_path / "data", 20)
    with settings(spark, {BLOCK_ROWS: "15"}):
        reference = check_replay(spark, data_dir, str(tmp_path / "store"))
    assert set(reference.riders) == set(range(10, 30, 2))


def check_reports(spark, data_dir):
    tables, expected = read_tables(data_dir), []
    reference = ReferenceStore(tables)
    for name, row in order_calls_by_seq(tables, (*CallLog._fields, "report_requests")):
        if name != "report_requests":
            reference.call(name, row)
        elif row[1] in ("info", "summary"):
            expected.append((*row[:2], *reference.report(*row[1:])))
    assert_same_rows(replay_reports_as_of(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_reports_use_point_in_time_state(spark, request, folder):
    check_reports(spark, request.getfixturevalue(folder))


def write_interleaved_corrections(data_dir, num_corrections, first_seq=0):
    """Write lap corrections for one rider, interleaved with report requests.

    Every session is corrected except those with the minimum and maximum lap counts.
    """
    timestamps = [
        datetime(2020, 5, 1) + timedelta(hours=i) for i in range(num_corrections + 2)
    ]
    seqs = range(first_seq, first_seq + num_corrections)
    report_filters = [(None, None), ("club_a", None), (None, 10)]
    return write_tables(
        data_dir,
        classes=[("club_a", "Club riders")],
        bikes=[("001H-A", date(2020, 1, 1))],
        riders=[(10, "Some Rider", "club_a")],
        sessions=[
            (ts, 10, "001H-A", laps)
            for ts, laps in zip(timestamps, [*[20] * num_corrections, 10, 90])
        ],
        lap_requests=[
            (seq, 10, "001H-A", ts, 80, None) for seq, ts in zip(seqs, timestamps)
        ],
        report_requests=[(seq, "summary", *report_filters[seq % 3]) for seq in seqs],
    )


def test_lap_intervals_not_affecting_min_or_max_are_pruned(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_tiles = intervals._tiles
    monkeypatch.setattr(
        intervals,
        "_tiles",
        lambda df: input_counts.append(df.count()) or original_tiles(df),
    )
    check_reports(spark, write_interleaved_corrections(tmp_path, 60))
    assert input_counts == [3]


def test_reports_preserve_call_order_up_to_max_int64_seq(spark, tmp_path):
    check_reports(
        spark, write_interleaved_corrections(tmp_path, 6, first_seq=2**63 - 6)
    )


def test_nightly_close_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    def record_laps(*_):
        raise ConnectionError("the cluster went away")

    store_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(nightly.PHASES, "lap_requests", record_laps)
        nightly.nightly_close(spark, odd_dir, store_dir)
    assert Store(spark, store_dir).version == 2

    report_df = nightly.nightly_close(spark, odd_dir, store_dir)
    tables = read_tables(odd_dir)
    reference = ReferenceStore(tables)
    expected_outcomes = {name: [] for name in nightly.PHASES}
    for name, row in order_calls_by_table(tables):
        expected_outcomes[name].append((row[0], *reference.call(name, row)))
    for name, procedure in nightly.PHASES.items():
        saved_df = apply_batch(spark, odd_dir, store_dir, procedure, name).result()
        assert_same_rows(
            saved_df.select("seq", "return_code", "message"), expected_outcomes[name]
        )
    # Five phase commits, plus one that copies the tables no phase had to write.
    assert Store(spark, store_dir).version == 6
    assert_store_equals(Store(spark, store_dir), reference, report_df)
