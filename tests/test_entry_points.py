"""Test store-wide jobs: imports, reports, version diffs and storage reclamation."""

from datetime import date, datetime
from pathlib import Path

from ridelog import Store
from ridelog.loads.all_lines import import_store
from ridelog.model import SCHEMAS, STORE_TABLES
from ridelog.plans.diff import diff_store_versions
from ridelog.plans.reclaim import reclaim_store, superseded_paths
from ridelog.plans.setup import snapshot_store
from ridelog.reports.answers import QUERY_KEY, write_reports
from ridelog.writes.removals import remove_riders_force
from tests.support.one_by_one import (
    ReferenceStore,
    order_calls_by_seq,
    key,
    to_fixed_width_id,
)
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    settings,
    write_tables,
)


def test_imported_sessions_can_reference_parents_from_later_lines(spark, tmp_path):
    cases = [
        (
            "sessions",
            "2020-1-2,20,001h-a,12",
            "loaded",
            20,
            "001H-A",
            datetime(2020, 1, 2),
        ),
        ("sessions", "2020-1-2,21,001H-A,12", "unknown_rider", None, None, None),
        ("sessions", None, "malformed", None, None, None),
        ("riders", "20,New Rider,", "loaded", 20, None, None),
        ("riders", "21,Abc,", "short_name", None, None, None),
        ("bikes", "001H-A", "loaded", None, "001H-A", None),
        ("Riders", "22,Other Rider,", "unknown_table", None, None, None),
    ]
    import_lines = [(i, "day.csv", *case[:2]) for i, case in enumerate(cases)]
    data_dir = write_tables(tmp_path / "in", import_lines=import_lines)
    store_dir = f"{tmp_path}/store"
    for _ in range(2):
        outcomes_df = import_store(
            spark, data_dir, store_dir, run_date=date(2022, 1, 1)
        )
        assert_same_rows(
            outcomes_df, [(i, case[0], *case[2:]) for i, case in enumerate(cases)]
        )
    tables = Store(spark, store_dir).tables()
    assert_same_rows(tables.bikes, [("001H-A", date(2022, 1, 1))])
    assert_same_rows(tables.sessions, [(datetime(2020, 1, 2), 20, "001H-A", 12)])
    assert (tables.riders.count(), tables.next_rider_id) == (1, 21)
    assert spark.read.parquet(f"{store_dir}/runs/*/quarantine/*").count() == 4


def test_batched_reports_match_individual_calls(spark, odd_dir, tmp_path):
    write_reports(spark, odd_dir, output_dir=str(tmp_path))
    result_names = ["status", "riders", "sessions", "bikes", "summary"]
    result_sets = {
        name: spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in result_names
    }
    assert (
        list(result_sets["bikes"][0].asDict())
        == QUERY_KEY + SCHEMAS["bikes"].fieldNames()
    )

    tables = read_tables(odd_dir)
    expected_statuses = []
    reference = ReferenceStore(tables)
    for seq, report_type, class_id, rider_id in tables["report_requests"]:
        if report_type in ("info", "summary"):
            code, message, rider_count, session_count, bike_count, row_count, *_ = (
                reference.report(report_type, class_id, rider_id)
            )
            query_key = (report_type, key(to_fixed_width_id(class_id)), rider_id)
            expected_statuses.append((*query_key, seq, code, message))
            query_results = [
                [row for row in result_sets[name] if row[:3] == query_key]
                for name in result_names[1:]
            ]
            expected_counts = (
                [rider_count, session_count, bike_count, 0]
                if report_type == "info"
                else [0, 0, 0, row_count]
            )
            assert list(map(len, query_results)) == expected_counts
            assert (
                report_type == "info"
                or sum(row.sessions for row in query_results[-1]) == session_count
            )
    assert_same_rows(result_sets["status"], expected_statuses)


def test_version_diff_reports_inserts_deletes_and_updates(spark, odd_dir, tmp_path):
    tables = read_tables(odd_dir)
    reference = ReferenceStore(tables)
    for name, row in order_calls_by_seq(tables):
        reference.call(name, row)
    diff_store_versions(spark, odd_dir, output_dir=str(tmp_path))
    for name in STORE_TABLES:
        num_key_columns = 3 if name == "sessions" else 1
        old, new = (
            {row[:num_key_columns]: row for row in rows}
            for rows in (tables[name], reference.rows(name))
        )
        expected = [
            *(("insert", *new[pk], None) for pk in new.keys() - old),
            *(("delete", *old[pk], None) for pk in old.keys() - new),
            *(
                ("update", *new[pk], old[pk][-1])
                for pk in old.keys() & new
                if old[pk] != new[pk]
            ),
        ]
        actual_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_same_rows(actual_df, [row[: len(actual_df.columns)] for row in expected])


def test_reclaim_leaves_no_deleted_rows_in_retained_files(spark, odd_dir):
    tables = read_tables(odd_dir)
    reference = ReferenceStore(tables)
    for name, row in order_calls_by_seq(tables, ("class_removals",)):
        reference.call(name, row)
    reclaim_stats = collect_rows(reclaim_store(spark, odd_dir))
    assert len(reclaim_stats) == 8
    for stage, name, live_rows, retained_rows, file_count, size_bytes in reclaim_stats:
        expected = (
            0 if (stage, name) == ("dropped", "sessions") else len(reference.rows(name))
        )
        assert live_rows == retained_rows == expected
        assert (file_count > 0) == (size_bytes > 0) == (name != "bikes")


def test_superseded_paths_include_rewritten_files_and_aborted_writes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        riders=[(rider_id, "Some Rider", None) for rider_id in (10, 11)],
        sessions=[
            (datetime(2020, 1, 1), rider_id, "001H-A", 10) for rider_id in (10, 11)
        ],
        rider_removals=[(1, 11, True)],
    )
    store_dir = str(tmp_path / "the store [1]")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        snapshot_store(spark, data_dir, store_dir)
    remove_riders_force(spark, data_dir, store_dir)
    aborted_write_dir = Path(store_dir, "bikes", f"3-{'0' * 32}", "_temporary")
    aborted_write_dir.mkdir(parents=True)
    (aborted_write_dir / "part-0.parquet").write_bytes(b"half")

    superseded = superseded_paths(spark, store_dir).collect()
    by_table = {row.table_name: row for row in superseded}
    assert len(superseded) == 3 and set(by_table) == {"bikes", "riders", "sessions"}
    assert by_table["bikes"][1:] == (f"file:{aborted_write_dir.parent}", 1, 4)
    assert by_table["sessions"].path.endswith(".parquet")
    assert by_table["sessions"].path not in Store(spark, store_dir).live_paths()
