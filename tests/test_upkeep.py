"""Tests for store state after constraint audits, repairs and summary refreshes."""

from datetime import datetime

import pytest

from ridelog import Changes, Store, open_tables
from ridelog.integrity.audit import (
    ConstraintViolation,
    audit_constraints,
    require_no_violations,
)
from ridelog.integrity.repair import quarantine_violations
from ridelog.reports.class_summary import class_summary
from ridelog.reports.saved_summary import SUMMARY, refresh_class_summary
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    write_tables,
)


def test_audit_registers_only_satisfied_constraints(spark, odd_dir, tmp_path):
    findings_df = audit_constraints(spark, odd_dir, str(tmp_path))
    constraints_df = Store(spark, str(tmp_path)).aside("audit").read("constraints")
    assert_same_rows(constraints_df, [("PK_Riders_RidersID", "riders")])
    with pytest.raises(ConstraintViolation, match="CHK_Bikes_BikeID: 3 rows"):
        require_no_violations(findings_df)


def test_audit_does_not_conflict_with_open_writer(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    writer = Store(spark, store_dir, start_from=data_dir)
    audit_constraints(spark, data_dir, store_dir)
    writer.commit("next", Changes())
    assert Store(spark, store_dir).version == 1


def test_repair_quarantines_all_violations_without_data_loss(spark, odd_dir):
    store = Store(spark, start_from=odd_dir)
    quarantine_df = store.run_once("repair", quarantine_violations).result("quarantine")
    original_tables = read_tables(odd_dir)
    for name in ("riders", "bikes", "sessions"):
        valid_df = store.read(name)
        invalid_df = quarantine_df.filter(quarantine_df.table_name == name).select(
            valid_df.columns
        )
        assert_same_rows(valid_df.union(invalid_df), original_tables[name])
    assert store.tables().next_rider_id == open_tables(spark, odd_dir).next_rider_id
    assert quarantine_violations(store.tables()).results["quarantine"].isEmpty()


def test_refreshed_summary_matches_full_recompute(spark, tmp_path):
    session_start = datetime(2020, 1, 1)
    store_dir = str(tmp_path / "store")
    first_batch_dir = write_tables(
        tmp_path / "first",
        riders=[(rider_id, "Some Rider", None) for rider_id in (10, 11, 12)],
        sessions=[
            (session_start, rider_id, "001H-A", 20) for rider_id in (10, 11, 98, 99)
        ],
        lap_requests=[
            (1, 10, "001H-A", session_start, 30, None),
            (2, 99, "001H-A", session_start, 40, None),
        ],
    )
    second_batch_dir = write_tables(
        tmp_path / "second",
        lap_requests=[
            (3, 11, "001H-A", session_start, None, None),
            (4, 99, "001H-A", session_start, None, None),
        ],
    )
    expected_changes = {
        first_batch_dir: (10, 20, 20, 20, 30, 30, 30),
        second_batch_dir: (11, 20, 20, 20, 0, 0, 0),
    }
    for batch_dir, expected_row in expected_changes.items():
        for _ in range(2):
            assert_same_rows(
                refresh_class_summary(spark, batch_dir, store_dir), [expected_row]
            )
        store = Store(spark, store_dir)
        assert_same_rows(
            store.read(SUMMARY), collect_rows(class_summary(store.tables()).rows)
        )
    assert store.version == 3
