"""Test the procedures on small datasets with hard-coded expected results."""

from datetime import date, datetime

import pytest

from ridelog import Store
from ridelog.integrity.audit import audit, require_no_violations
from ridelog.messages import Status
from ridelog.operators.edits import apply_changes
from ridelog.plans.nightly import PHASES
from ridelog.plans.setup import reset_store
from ridelog.reports.class_info import class_info
from ridelog.reports.class_summary import evaluate_rider_calls, class_summary
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    make_store_state,
)

START_TIME = datetime(2018, 10, 1)
LATER_TIME = datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return make_store_state(
        spark,
        classes=[("motogp", "Fast"), ("vet", "Veterans")],
        bikes=[("001H-A", date(2017, 1, 1)), ("002H-A", date(2017, 1, 1))],
        riders=[
            (10, "First Rider", "motogp"),
            (11, "Idle Rider", "vet"),
            (12, "No Class", None),
        ],
        sessions=[
            (START_TIME, 10, "001H-A", 10),
            (START_TIME.replace(hour=1), 10, "001H-A", 11),
            (START_TIME.replace(hour=2), 10, "001H-A", 11),
            (START_TIME.replace(hour=3), 12, "001H-A", None),
            (START_TIME.replace(hour=4), 98, "001H-A", 2**31 - 1),
            (START_TIME.replace(hour=5), 99, "001H-A", 2**31 - 1),
        ],
    )


def call(spark, tables, name, *request_rows):
    """Assign each request a seq, run the phase and return its changes and ordered return codes."""
    requests_df = make_dataframe(
        spark, name, [(seq, *row) for seq, row in enumerate(request_rows)]
    )
    changes = PHASES[name](tables, requests_df)
    return changes, [
        row[1] for row in sorted(collect_rows(changes.results["outcomes"]))
    ]


def test_procedures_end_to_end_from_empty_store(spark):
    store = Store(spark)
    reset_store(store)

    def run_phase(name, *request_rows):
        changes, codes = call(spark, store.tables(), name, *request_rows)
        store.commit(name, changes)
        return codes

    def make_key(rider_id):
        return rider_id, "001H-A", START_TIME

    assert run_phase(
        "rider_requests", ("Some Rider", "abcdef"), ("Some Rider", "motogp")
    ) == [-2, 10]
    assert run_phase(
        "session_requests", (*make_key(10), None), (*make_key(10), None)
    ) == [0, -6]
    assert run_phase(
        "lap_requests", (*make_key(10), 0, None), (*make_key(10), 20, None)
    ) == [-5, 0]
    assert_same_rows(store.read("sessions"), [(START_TIME, 10, "001H-A", 20)])
    assert run_phase("rider_removals", (10, False), (10, True)) == [-3, 0]
    assert run_phase("rider_requests", ("Some Rider", "motogp")) == [11]
    assert run_phase("session_requests", (*make_key(11), None)) == [0]
    assert run_phase("class_removals", ("motogp",)) == [0]
    assert run_phase(
        "rider_requests", ("Some Rider", "moto_3"), ("Another", "moto_3")
    ) == [12, 13]
    assert run_phase("session_requests", (*make_key(12), None)) == [0]

    tables = store.tables()
    assert [df.count() for df in class_info(tables, "moto_3")[1:]] == [2, 1, 1]
    assert_same_rows(
        class_summary(tables).rows, [(12, 1, 10, 10, 10), (13, 0, 0, 0, 0)]
    )
    assert (tables.classes.count(), tables.bikes.count()) == (2, 120)
    require_no_violations(audit(tables))


def test_bookings(spark, tables):
    changes, codes = call(
        spark,
        tables,
        "session_requests",
        (10, "001H-A", datetime(2017, 9, 1, 12), None),
        (10, "001H-A", datetime(2017, 9, 2), None),
        (77, "001H-A", LATER_TIME, None),
        (10, "001h-a/x", LATER_TIME, None),
        (11, "001H-A", LATER_TIME, None),
        (10, "002H-A", LATER_TIME, None),
        (10, "002H-A", None, None),
        (10, "9", LATER_TIME, None),
    )
    assert codes == [-3, 0, -4, 0, -6, 0, -100, -5]
    messages = [row[2] for row in sorted(collect_rows(changes.results["outcomes"]))]
    assert messages[0] == "SPAddSession:Error - SessionDate [Sep  1 2017] is too early"
    assert messages[-1] == "SPAddSession:Error - BikeID [9     ] does not exists"
    assert (LATER_TIME, 10, "001H-A", 10) in collect_rows(
        apply_changes(tables, changes).sessions
    )


def test_lower_lap_count_is_accepted_after_null_update(spark, tables):
    updates = [
        (10, "001H-A", START_TIME, laps, None) for laps in (20, 20, 15, None, 5, 12)
    ]
    changes, codes = call(spark, tables, "lap_requests", *updates)
    assert codes == [0, 0, -5, 0, -100, 0]
    assert (START_TIME, 10, "001H-A", 12) in collect_rows(
        apply_changes(tables, changes).sessions
    )


def test_rider_delete_cascades_only_when_force_flag_is_true(spark, tables):
    requests = [(10, False), (10, None), (10, True), (10, True), (11, None), (99, True)]
    changes, codes = call(spark, tables, "rider_removals", *requests)
    assert codes == [-3, -100, 0, -2, 0, -2]
    after = apply_changes(tables, changes)
    assert_same_rows(after.sessions.select("rider_id"), [(12,), (98,), (99,)])


def test_summary_truncates_averages_and_groups_unknown_riders(tables):
    status, df = class_summary(tables)
    assert status == Status(0, "SPClassSummary:OK")
    unknown_row = (None, 2, *[2**31 - 1] * 3)
    assert_same_rows(
        df, [(10, 3, 10, 11, 10), (11, 0, 0, 0, 0), (12, 1, 0, 0, 0), unknown_row]
    )


@pytest.mark.parametrize(
    ("class_id", "rider_id", "code", "text", "riders"),
    [
        ("MOTOGP_x", None, 0, "OK", [10]),
        (None, 11, 0, "OK", [11]),
        ("vet", 10, 0, "OK", []),
        ("no", 99, -1, "Error - ClassID [no    ] does not exists", []),
        ("vet", 99, -2, "Error - RiderID [99] does not exists", []),
    ],
)
def test_summary_filters_by_class_and_rider(
    spark, tables, class_id, rider_id, code, text, riders
):
    status, df = class_summary(tables, class_id, rider_id)
    assert status == (code, f"SPClassSummary:{text}")
    assert [row[0] for row in collect_rows(df)] == riders
    if rider_id is not None:
        request_df = make_dataframe(
            spark, "report_requests", [(1, "summary", class_id, rider_id)]
        )
        assert evaluate_rider_calls(tables, request_df).first()[1:4] == (
            *status,
            bool(riders),
        )


@pytest.mark.parametrize(
    ("class_id", "rider_id", "code", "sizes"),
    [
        ("MotoGP", 10, 0, [1, 3, 1]),
        ("vet", 10, 0, [0, 0, 0]),
        ("no", None, 0, [0, 0, 0]),
        (None, 10, -1, [0, 0, 0]),
    ],
)
def test_class_info_filters_by_class_and_rider(tables, class_id, rider_id, code, sizes):
    status, *result_sets = class_info(tables, class_id, rider_id)
    assert (status.return_code, [df.count() for df in result_sets]) == (code, sizes)
    for df, name in zip(result_sets, ("riders", "sessions", "bikes")):
        assert df.columns == tables[name].columns
