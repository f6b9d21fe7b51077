"""Tests that commits are atomic, idempotent and incremental, and never modify existing files."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ridelog import Changes, Edit, Store, open_tables
from ridelog.model import STORE_TABLES
from ridelog.plans.reclaim import superseded_paths
from ridelog.plans.setup import compact_store, rebuild_store, snapshot_store
from ridelog.reports.export import export_session_details
from ridelog.sources.scratch import materialize, create_scratch_dir, scratch_scope
from ridelog.sources.tables import create_small_dataframe
from ridelog.writes.registrations import add_riders
from ridelog.writes.removals import remove_riders_force
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    write_part,
    write_tables,
)

RIDERS = [(10, "First Rider", "vet"), (11, "Second Rider", "vet")]
MAY_SESSION = (datetime(2020, 5, 31, 23, 59), 10, "001H-A", 12)
JUNE_SESSION = (datetime(2020, 6, 1), 11, "001H-A", None)


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.fixture
def data_dir(tmp_path):
    input_dir = write_tables(
        tmp_path / "in put [é] 100%",
        classes=[("vet", "Veterans")],
        riders=RIDERS,
        sessions=[MAY_SESSION],
        rider_requests=[(1, "Third Rider", "VET")],
        rider_removals=[(2, 11, True)],
    )
    write_part(input_dir, "sessions", [JUNE_SESSION])
    return input_dir


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "the store {1}")


def test_removal_rewrites_only_affected_files(spark, data_dir, store_dir):
    files_before = snapshot_files(data_dir)
    remove_riders_force(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert_same_rows(store.read("sessions"), [MAY_SESSION])
    assert f"file:{data_dir}/sessions.parquet/part-000.parquet" in store.live_paths()
    assert snapshot_files(data_dir) == files_before


def test_removed_id_is_not_reused_and_rerun_is_idempotent(spark, data_dir, store_dir):
    remove_riders_force(spark, data_dir, store_dir)
    for _ in range(2):
        outcomes_df = add_riders(spark, data_dir, store_dir)
        assert_same_rows(outcomes_df, [(1, 12, "SPAddRider:OK", "Third Rider", "vet")])
    tables = open_tables(spark, store_dir)
    assert_same_rows(tables.riders, [RIDERS[0], (12, "Third Rider", "vet")])
    assert tables.next_rider_id == 13


def test_next_batch_continues_from_stored_state(spark, data_dir, store_dir, tmp_path):
    add_riders(spark, data_dir, store_dir)
    next_batch_dir = write_tables(
        tmp_path / "next", rider_requests=[(1, "Fourth Rider", "vet")]
    )
    assert add_riders(spark, next_batch_dir, store_dir).first().return_code == 13


def test_failed_write_commits_no_changes(spark, data_dir, store_dir):
    store = Store(spark, store_dir, start_from=data_dir)
    store.commit("start", Changes())
    failing_df = store.read("sessions").withColumn(
        "laps", raise_error("disk full").cast("int")
    )
    all_rider_ids_df = store.read("riders").select("rider_id")
    edits = {"riders": Edit(remove=all_rider_ids_df), "sessions": Edit(add=failing_df)}
    with pytest.raises(PySparkException):
        store.commit("broken", Changes(edits))
    assert_same_rows(open_tables(spark, store_dir).riders, RIDERS)


def test_concurrent_commit_is_rejected(spark, data_dir, store_dir):
    first_writer, second_writer = [
        Store(spark, store_dir, start_from=data_dir) for _ in range(2)
    ]
    first_writer.commit("one", Changes())
    with pytest.raises(FileExistsError):
        second_writer.commit("other", Changes())


def test_run_results_remain_readable_after_later_commits(spark):
    store = Store(spark)
    runs = [
        store.commit(
            f"run{n}",
            Changes(
                results={"outcomes": create_small_dataframe(spark, [(n,)], "n int")}
            ),
        )
        for n in range(3)
    ]
    assert [run.result().first().n for run in runs] == [0, 1, 2]
    assert len(store.paths()) == 1


def test_open_snapshot_is_isolated_from_later_commits(spark, data_dir, store_dir):
    store = Store(spark, store_dir, start_from=data_dir)
    snapshot = store.tables()
    store.commit(
        "clear",
        Changes({"riders": Edit(make_dataframe(spark, "riders", []), replace=True)}),
    )
    assert_same_rows(snapshot.riders, RIDERS)


def test_snapshot_overwrites_existing_store_contents(spark, data_dir, store_dir):
    add_riders(spark, data_dir, store_dir)
    for _ in range(2):
        assert_matches_sql(
            snapshot_store(spark, data_dir, store_dir), snapshot_store, data_dir
        )
    assert all(store_dir in path for path in Store(spark, store_dir).live_paths())


def test_compaction_drops_input_references_and_preserves_run_history(
    spark, data_dir, store_dir
):
    for job in (add_riders, compact_store, add_riders):
        job(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert store.read("riders").count() == len(RIDERS) + 1
    assert all(store_dir in path for path in store.live_paths())


def test_repeated_appends_do_not_fragment_small_table(spark):
    store = Store(spark)
    for n in range(35):
        store.commit(
            "append",
            Changes({"log": Edit(add=create_small_dataframe(spark, [(n,)], "n int"))}),
        )
    assert_same_rows(Store(spark, store.root).read("log"), [(n,) for n in range(35)])
    assert len(store.live_paths()) < 5


def test_compaction_merges_log_files_and_supersedes_old_paths(
    spark, data_dir, store_dir
):
    store = Store(spark, store_dir, start_from=data_dir)
    for n in range(3):
        store.commit(
            "append",
            Changes({"log": Edit(add=create_small_dataframe(spark, [(n,)], "n int"))}),
        )
    assert superseded_paths(spark, store_dir).isEmpty()
    compact_store(spark, data_dir, store_dir)
    compacted_store = Store(spark, store_dir)
    assert len(compacted_store.paths()["log"]) == 1
    assert_same_rows(compacted_store.read("log"), zip(range(3)))
    assert_same_rows(
        superseded_paths(spark, store_dir).select("path"), zip(store.paths()["log"])
    )


def test_interrupted_rebuild_can_be_retried(spark, data_dir, store_dir):
    add_riders(spark, data_dir, store_dir)
    Store(spark, store_dir).drop("sessions")
    counts_df = rebuild_store(spark, None, store_dir).select(
        "table_name", "rows_after", "next_id"
    )
    assert_same_rows(
        counts_df, zip(STORE_TABLES, [3, 120, 0, 0], [None, None, 10, None])
    )


def test_monthly_export_overwrites_only_target_partition(spark, data_dir, tmp_path):
    export_dir = str(tmp_path / "export")
    export_session_details(spark, data_dir, export_dir)
    partitions = sorted(path.name for path in Path(export_dir).glob("session_month=*"))
    assert partitions == ["session_month=2020-05-01", "session_month=2020-06-01"]

    corrected = (*MAY_SESSION[:3], 30)
    july = (datetime(2020, 7, 1), *MAY_SESSION[1:])
    updated_dir = write_tables(tmp_path / "newer", sessions=[corrected, july])
    for month, expected in (date(2020, 5, 20), [corrected, JUNE_SESSION]), (
        date(2020, 6, 1),
        [corrected],
    ):
        exported_rows = collect_rows(
            export_session_details(spark, updated_dir, export_dir, month)
        )
        assert_same_rows([row[:4] for row in exported_rows], expected)
        assert_same_rows(spark.read.parquet(export_dir), exported_rows)

    export_session_details(spark, updated_dir, export_dir)
    exported_rows = collect_rows(spark.read.parquet(export_dir))
    assert_same_rows([row[:4] for row in exported_rows], [corrected, july])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    scratch_dir = create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_dir
    with scratch_scope(spark):
        files = materialize(create_small_dataframe(spark, [(1,)], "n int")).inputFiles()
        scratch_file = Path(files[0].removeprefix("file:"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark)
