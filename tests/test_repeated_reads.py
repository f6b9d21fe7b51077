"""Test that full-store jobs limit scans of the sessions table and still handle edge-case rows."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ridelog import Store
from ridelog.model import SESSION_KEY, Edit
from ridelog.operators import skew
from ridelog.operators.edits import apply_changes, apply_edit, update_by_key
from ridelog.plans.diff import diff_store_versions, diff_table
from ridelog.plans.nightly import nightly_close
from ridelog.reports import saved_summary
from ridelog.reports.class_summary import class_summary
from ridelog.reports.saved_summary import (
    SUMMARY,
    refresh_class_summary,
    refresh_summary,
)
from ridelog.sources.tables import read_table, create_small_dataframe
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    write_tables,
)

BIKE_ID = "001H-A"
HOURLY_TIMESTAMPS = [datetime(2020, 1, 1) + timedelta(hours=n) for n in range(6)]


@pytest.fixture
def session_scans(spark, monkeypatch):
    """Record one entry per scan of the stored sessions table in each action's query plan."""
    scans = []

    def spy_on(cls, name, get_df):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            leaves = get_df(self)._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                files = (
                    leaf.relation().inputFiles()
                    if leaf.nodeName() == "LogicalRelation"
                    else []
                )
                if any(re.search(r"/sessions(\.parquet)?/", file) for file in files):
                    scans.append(name)
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("count", "collect"):
        spy_on(type(spark.range(0)), name, lambda df: df)
    monkeypatch.setattr(skew, "_hot_keys", {})
    return scans


@pytest.fixture
def day_dir(tmp_path):
    """Write one day of test data in which each request type modifies the sessions table."""
    return write_tables(
        tmp_path / "day",
        classes=[("vet", "Veterans"), ("open", "Everyone")],
        bikes=[(BIKE_ID, date(2019, 1, 1))],
        riders=[
            (10, "Some Rider", "open"),
            (11, "Some Rider", "open"),
            (12, "Some Rider", "vet"),
        ],
        sessions=[
            (ts, rider, BIKE_ID, 20)
            for ts, rider in zip(HOURLY_TIMESTAMPS, [10, 10, 11, 12])
        ],
        session_requests=[
            (1, 10, BIKE_ID, HOURLY_TIMESTAMPS[4], None),
            (2, 11, BIKE_ID, HOURLY_TIMESTAMPS[0], None),
        ],
        lap_requests=[
            (3, 10, "001h-a", HOURLY_TIMESTAMPS[0], 30, None),
            (4, 10, BIKE_ID, HOURLY_TIMESTAMPS[1], 15, None),
        ],
        rider_removals=[(5, 11, True)],
        class_removals=[(6, "vet")],
    )


def test_diff_store_versions_limits_session_scans(
    spark, day_dir, as_if_large, session_scans
):
    diff_df = diff_store_versions(spark, day_dir).filter("table_name = 'sessions'")
    assert_same_rows(
        diff_df.select("change_kind", "session_date", "laps", "old_laps"),
        [
            ("update", HOURLY_TIMESTAMPS[0], 30, 20),
            ("delete", HOURLY_TIMESTAMPS[2], 20, None),
            ("delete", HOURLY_TIMESTAMPS[3], 20, None),
            ("insert", HOURLY_TIMESTAMPS[4], 10, None),
        ],
    )
    assert len(session_scans) <= 10


def test_diff_handles_null_and_duplicate_keys_with_single_sort(spark, tmp_path, capsys):
    def make_snapshot(name, *sessions):
        return read_table(
            spark, write_tables(tmp_path / name, sessions=sessions), "sessions"
        )

    null_row = (None, None, None, None)
    duplicate = (HOURLY_TIMESTAMPS[0], 10, BIKE_ID, 12)
    updated_key = (HOURLY_TIMESTAMPS[1], None, BIKE_ID)
    before_df = make_snapshot(
        "before", null_row, duplicate, duplicate, (*updated_key, 20), (*updated_key, 25)
    )
    after_df = make_snapshot(
        "after",
        null_row,
        null_row,
        duplicate,
        (*updated_key, None),
        (None, 11, BIKE_ID, None),
    )
    diff_df = diff_table(before_df, after_df, SESSION_KEY)
    diff_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert_same_rows(
        diff_df,
        [("update", *updated_key, None, 25), ("insert", None, 11, BIKE_ID, None, None)],
    )
    assert diff_table(
        make_snapshot("empty"), make_snapshot("still empty"), SESSION_KEY
    ).isEmpty()


def test_update_by_primary_key_preserves_null_and_duplicate_keys(spark, as_if_large):
    df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (2, 6), (None, 7)], "key int, value int"
    )
    updates_df = create_small_dataframe(
        spark, [(1, None), (None, 9)], "key int, value int"
    )
    result_df = update_by_key(df, updates_df, ["key"], primary=True)
    assert_same_rows(result_df, [(1, None), (1, None), (2, 6), (None, 7)])


def test_nightly_close_updates_laps_without_probing_sessions(
    spark, day_dir, as_if_large, session_scans
):
    assert_same_rows(nightly_close(spark, day_dir), [(10, 3, 60)])
    assert len(session_scans) <= 15


@pytest.mark.parametrize("removed", [[], [(1,)], [(1,), (None,)]])
def test_delete_by_primary_key_handles_null_and_duplicate_keys(
    spark, as_if_large, removed
):
    rows = [(1, 5), (1, 5), (1, 6), (2, 6), (None, 7)]
    df = create_small_dataframe(spark, rows, "key int, value int")
    edit = Edit(remove=create_small_dataframe(spark, removed, "key int"), primary=True)
    assert_same_rows(
        apply_edit(df, edit), [row for row in rows if row[:1] not in removed]
    )


def test_summary_refresh_updates_sessions_only_once(
    spark, day_dir, as_if_large, session_scans
):
    assert_same_rows(
        refresh_class_summary(spark, day_dir), [(10, 20, 20, 20, 20, 30, 25)]
    )
    assert len(session_scans) <= 5


def test_failed_refresh_with_edge_case_rows_commits_nothing(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    duplicate = (HOURLY_TIMESTAMPS[0], 10, BIKE_ID, 20)
    unchanged = (HOURLY_TIMESTAMPS[1], 10, BIKE_ID, 12)
    orphans = [(HOURLY_TIMESTAMPS[2], None, BIKE_ID, 15), (None, 99, None, None)]
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "data",
        riders=[(10, "Some Rider", None), (11, "Idle Rider", None)],
        sessions=[duplicate, duplicate, unchanged, *orphans],
        lap_requests=[
            (1, 10, BIKE_ID, HOURLY_TIMESTAMPS[0], 30, None),
            (2, None, BIKE_ID, HOURLY_TIMESTAMPS[2], 40, None),
        ]
        * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(saved_summary, "update_summary", raise_connection_error)
        refresh_class_summary(spark, data_dir, store_dir)
    assert_same_rows(
        Store(spark, store_dir).read("sessions"),
        [duplicate, duplicate, unchanged, *orphans],
    )

    changed_df = refresh_class_summary(spark, data_dir, store_dir)
    assert_same_rows(changed_df, [(10, 12, 20, 17, 12, 30, 21)])
    tables = Store(spark, store_dir).tables()
    for requests in [], [(3, 10, BIKE_ID, HOURLY_TIMESTAMPS[1], None, None)]:
        after = apply_changes(
            tables,
            refresh_summary(tables, make_dataframe(spark, "lap_requests", requests)),
        )
        assert_same_rows(after[SUMMARY], collect_rows(class_summary(after).rows))
