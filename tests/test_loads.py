"""Test the data that loads write to the store, in addition to their returned statuses."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import current_date

from ridelog import open_tables
from ridelog.batches import apply_load
from ridelog.loads import raw_lines, stock
from ridelog.loads.inserts import append_rows
from ridelog.loads.staged_sessions import (
    append_all_staged,
    append_session_batches,
    load_rows,
    merge_rows,
)
from ridelog.loads.text_files import read_text_files
from ridelog.operators.edits import apply_changes
from ridelog.sources.tables import read_table, create_small_dataframe
from tests.support.one_by_one import key
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    settings,
    make_store_state,
    write_tables,
)

RUN_DATE = date(2021, 9, 1)


def test_insert_is_atomic_and_defaults_only_omitted_dates(spark):
    tables = make_store_state(spark, bikes=[("001H-A", RUN_DATE)])
    rows = [(None, "002H-A"), (RUN_DATE, "001h-a")]
    invalid_df = create_small_dataframe(spark, rows, "stable_date date, bike_id string")
    changes, violations = append_rows(tables, "bikes", invalid_df)
    assert not changes.edits
    violated_rules = {rule for rule, count in violations.items() if count}
    assert violated_rules == {"NN_Bikes_StableDate", "PK_Bikes_BikeID"}

    changes, _ = append_rows(
        tables, "bikes", create_small_dataframe(spark, [("002H-A",)], "bike_id string")
    )
    today = spark.range(1).select(current_date()).first()[0]
    bikes_df = apply_changes(tables, changes).bikes
    assert_same_rows(bikes_df, [("001H-A", RUN_DATE), ("002H-A", today)])


def test_inserting_riders_advances_next_rider_id(spark):
    tables = make_store_state(spark)
    rider_df = create_small_dataframe(
        spark, [(50, "Abcde")], "rider_id int, name string"
    )
    changes, _ = append_rows(tables, "riders", rider_df)
    after = apply_changes(tables, changes)
    assert (collect_rows(after.riders), after.next_rider_id) == (
        [(50, "Abcde", None)],
        51,
    )


def test_valid_staged_rows_are_inserted_in_one_statement(spark, tmp_path):
    start = datetime(2020, 1, 1)
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "data",
        riders=[(10, "Some Rider", None)],
        bikes=[("001H-A", RUN_DATE)],
        session_imports=[(1, 1, start, 10, "001h-a  ", None)],
    )
    assert all(
        inserted
        for *_, inserted in collect_rows(append_all_staged(spark, data_dir, store_dir))
    )
    assert_same_rows(
        open_tables(spark, store_dir).sessions, [(start, 10, "001H-A", None)]
    )


def test_stock_classes_rejects_all_rows_on_duplicate_key(spark):
    changes, status = stock.stock_classes(
        make_store_state(spark, classes=[("MOTO_2", "Taken")])
    )
    assert (status.return_code, changes.edits) == (-100, {})


def test_stock_bikes_stops_at_first_existing_id(spark):
    changes, status = stock.stock_bikes(
        make_store_state(spark, bikes=[("001h-a", RUN_DATE)]), RUN_DATE
    )
    assert status == (-1, "SPPopulateBikes:Error - BikeID already exists")
    expected = [(f"000{brand}-{code}", RUN_DATE) for brand in "HYS" for code in "AP"]
    assert_same_rows(changes.edits["bikes"].add, expected)


def test_build_bike_ids_rejects_numbers_over_three_digits(spark):
    with pytest.raises(ValueError, match="1001"):
        stock.build_bike_ids(spark, 1001)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_batch_appends_match_sequential_execution(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    tables = read_tables(data_dir)
    rider_ids = {row[0] for row in tables["riders"]}
    canonical_ids = {
        key(bike): bike for bike, _ in sorted(tables["bikes"], reverse=True)
    }
    stored_keys = {(ts, rider, key(bike)) for ts, rider, bike, _ in tables["sessions"]}
    batches = {}
    appended_keys = set()
    sessions = tables["sessions"]
    expected = []
    for _, batch, ts, rider, bike, laps in tables["session_imports"]:
        batches.setdefault(batch, []).append((ts, rider, key(bike), laps))

    def is_valid(ts, rider, bike, laps):
        in_range = ts and ts > datetime(2017, 9, 1) and (laps is None or laps >= 10)
        return (
            in_range and rider in rider_ids and bike in canonical_ids and len(bike) <= 6
        )

    for batch, rows in sorted(batches.items()):
        keys = {row[:3] for row in rows}
        invalid_count = sum(not is_valid(*row) for row in rows)
        violations = {
            "bad_row": invalid_count,
            "repeated_key": len(keys) < len(rows),
            "stored_key": keys & stored_keys,
            "earlier_batch": keys & appended_keys,
        }
        status = next(
            (reason for reason, violated in violations.items() if violated), "appended"
        )
        expected.append((batch, len(rows), invalid_count, status))
        if status == "appended":
            appended_keys |= keys
            sessions += [
                (ts, rider, canonical_ids[bike], laps) for ts, rider, bike, laps in rows
            ]

    assert_same_rows(append_session_batches(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(open_tables(spark, str(tmp_path)).sessions, sessions)


def test_every_staged_row_is_loaded_once_or_quarantined(spark, tiny_dir, tmp_path):
    for _ in range(2):
        run = apply_load(spark, tiny_dir, str(tmp_path), load_rows, "session_imports")
    tables = read_tables(tiny_dir)
    statuses = {import_id: rest for import_id, *rest in collect_rows(run.result())}
    loaded, rejected = [], []
    for row in tables["session_imports"]:
        status, canonical_bike_id = statuses[row[0]]
        if status == "loaded":
            loaded.append((*row[2:4], canonical_bike_id, row[5]))
        else:
            rejected.append((*row, status))
    assert_same_rows(run.store.read("sessions"), tables["sessions"] + loaded)
    assert_same_rows(run.result("quarantine"), rejected)


def test_merge_is_idempotent(spark, odd_dir):
    run = apply_load(spark, odd_dir, None, merge_rows, "session_imports")
    rerun = merge_rows(
        run.store.tables(), read_table(spark, odd_dir, "session_imports")
    )
    assert not run.result("actions").isEmpty()
    assert rerun.results["actions"].isEmpty()


def test_rider_import_uses_canonical_class_ids_and_advances_next_rider_id(
    spark, odd_dir
):
    run = apply_load(spark, odd_dir, None, raw_lines.load_rider_lines, "import_lines")
    tables = run.store.tables()
    assert_same_rows(
        tables.riders.exceptAll(read_table(spark, odd_dir, "riders")),
        [
            (1, "Abcde", "CLUB_A"),
            (2, 'Last, First "Nick"', None),
            (3, "No Class", None),
            (15, "Two\nLines", ""),
            (123456789012345678, "Most Digits", "élan_1"),
            (13, "x" * 50 + "   ", "vet"),
        ],
    )
    assert tables.next_rider_id == 123456789012345679
    rejected = collect_rows(run.result("quarantine").drop("line_id"))
    assert ("riders.csv", "4,Lost Class,nosuch", "unknown_class") in rejected


def test_lines_are_numbered_in_read_order_across_splits(spark, tmp_path):
    contents = {"a+b 1.csv": [f"line {n}" for n in range(500)], "b.csv": ["", "last"]}
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_text_files(spark, str(tmp_path), "bikes")
    expected = [
        (name, "bikes", line) for name, lines in contents.items() for line in lines
    ]
    assert_same_rows(lines_df, [(n, *rest) for n, rest in enumerate(expected, start=1)])


def test_reads_nested_files_and_logs_skipped_hidden_files(spark, tmp_path, caplog):
    (tmp_path / "sub").mkdir()
    for name in ("a.csv", "_b.csv", "sub/c.csv"):
        (tmp_path / name).write_text(name)
    lines_df = read_text_files(spark, str(tmp_path), "bikes")
    assert_same_rows(
        lines_df.select("line_id", "line"), [(1, "a.csv"), (2, "sub/c.csv")]
    )
    assert "skipped 1 hidden files" in caplog.text


def test_reads_session_files_from_directory(spark, odd_dir, tmp_path):
    (tmp_path / "raw").mkdir()
    text = "session_date,rider_id,bike_id,laps\n2018-10-1,10,001H-A,\n"
    (tmp_path / "raw" / "day.csv").write_text(text)
    store_dir = str(tmp_path / "store")
    df = raw_lines.read_session_files(
        spark, odd_dir, store_dir, text_dir=str(tmp_path / "raw")
    )
    parsed_row = (2, datetime(2018, 10, 1), 10, "001H-A", None)
    assert_same_rows(df, [(1, None, None, None, None, True), (*parsed_row, False)])
    assert_same_rows(spark.read.parquet(f"{store_dir}/runs/*/staged/*"), [parsed_row])
