"""Test that query plans retain the optimizations needed for large tables."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from ridelog import Store, open_tables
from ridelog.analytics.classes import class_leaderboard
from ridelog.analytics.riders import personal_bests, rider_visits
from ridelog.integrity.violations import check_session_rules
from ridelog.lookups.pending import bookings_of_stored_slots
from ridelog.lookups.stored import class_bikes
from ridelog.model import Edit
from ridelog.operators import skew
from ridelog.operators.edits import apply_edit
from ridelog.operators.joins import lookup_join
from ridelog.operators.ordered import assign_identity
from ridelog.reports.class_info import class_info, class_info_bikes, class_info_sessions
from ridelog.reports.class_summary import class_summary
from ridelog.settings import TASK_ROWS
from ridelog.streaming import writes
from tests.support.tables import (
    assert_matches_sql,
    make_dataframe,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_summary_prunes_columns_and_aggregates_before_shuffle(spark, tiny_dir, plan_of):
    summary_df = class_summary(open_tables(spark, tiny_dir)).rows
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(summary_df, "formatted"))
    assert sorted(read_schemas) == [
        "struct<rider_id:bigint,laps:int>",
        "struct<rider_id:bigint>",
    ]
    assert re.search(r"Join.*Exchange.*partial_count", plan_of(summary_df), re.DOTALL)


def test_rider_filter_is_pushed_down_to_both_scans(spark, tiny_dir, plan_of):
    tables = open_tables(spark, tiny_dir)
    for df in (
        class_summary(tables, rider_id=10).rows,
        class_info(tables, "club_a", 10).sessions,
    ):
        pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of(df, "formatted"))
        assert len(pushed_filters) >= 2
        assert all("EqualTo(rider_id,10)" in filters for filters in pushed_filters)


def test_row_rules_are_pushed_down_to_single_scan(spark, tiny_dir, plan_of):
    plan = plan_of(check_session_rules(spark, tiny_dir), "formatted")
    assert plan.count("ReadSchema") == 1
    assert "LessThan(laps,10)" in plan


def test_leaderboard_applies_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(class_leaderboard(spark, tiny_dir))
    )


def test_small_batch_filters_sessions_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(bookings_of_stored_slots(spark, tiny_dir))
    assert re.search(
        r"Exchange hash.*\n.*HashAggregate.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark, small_dir, plan_of):
    tables = open_tables(spark, small_dir)
    rider_join_pattern = r"(\w+Join) \[rider_id"
    joined_df = lookup_join(tables.sessions, tables.riders, "rider_id")
    assert re.findall(rider_join_pattern, plan_of(joined_df)) == ["BroadcastHashJoin"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(tables.sessions, tables.riders, "rider_id")
        assert re.findall(rider_join_pattern, plan_of(joined_df)) == ["SortMergeJoin"]


def test_small_class_in_large_table_is_broadcast(spark, small_dir, plan_of):
    riders_df = open_tables(spark, small_dir).riders
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert not skew.is_broadcastable(riders_df)
        assert "Exchange hash" not in plan_of(class_info_sessions(spark, small_dir))


def test_large_class_applies_bloom_filter_before_shuffle(
    spark, small_dir, plan_of, as_if_large
):
    plan = plan_of(class_info_sessions(spark, small_dir))
    plan_above_scan = plan.partition("FileScan parquet [session_date")[0]
    assert "_screen_word" in plan_above_scan.rpartition("Exchange hash")[2]


@pytest.mark.parametrize("job", [class_info_bikes, class_bikes])
def test_bike_lookup_prunes_session_columns(
    spark, small_dir, plan_of, as_if_large, job
):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(job(spark, small_dir), "formatted")
    )
    assert "struct<rider_id:bigint,bike_id:string>" in read_schemas
    assert not re.search("laps|session_date", " ".join(read_schemas))


@pytest.mark.parametrize(
    "take, table, call, pushed",
    [
        (writes.take_bookings, "session_requests", (None,), "session_date,2019-05-05"),
        (
            writes.take_lap_updates,
            "lap_requests",
            (20, None),
            "session_date,2019-05-05",
        ),
        (writes.take_rider_removals, "rider_removals", None, "rider_id,10"),
    ],
)
def test_micro_batch_range_filter_is_pushed_down_to_sessions_scan(
    spark, tiny_dir, plan_of, monkeypatch, take, table, call, pushed
):
    dfs, materialize = [], writes.materialize
    monkeypatch.setattr(
        writes, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    store = Store(spark, start_from=tiny_dir)
    session = (1, 10, store.read("bikes").first().bike_id, datetime(2019, 5, 5))
    take(
        store, make_dataframe(spark, table, [session + call if call else (1, 10, True)])
    )
    plans = " ".join(plan_of(df, "formatted") for df in dfs)
    filters = re.findall(r"/sessions.parquet.*\nPushedFilters: (.*)", plans)
    assert filters and all(
        f"LessThanOrEqual({pushed}" in predicates for predicates in filters
    )


def test_skew_probe_is_cached_per_table_and_join_key(
    spark, small_dir, as_if_large, monkeypatch
):
    def join_riders(*columns):
        tables = open_tables(spark, small_dir)
        lookup_join(tables.sessions.select(*columns), tables.riders, "rider_id")

    join_riders("rider_id", "laps")
    monkeypatch.setattr(skew, "_probe", pytest.fail)
    join_riders("rider_id", "session_date")


def test_assign_identity_avoids_single_partition(spark, small_dir, plan_of):
    riders_df = open_tables(spark, small_dir).riders
    plan = plan_of(
        assign_identity(riders_df, "rider_id", "number", 1, isnotnull("class_id"))
    )
    assert "SinglePartition" not in plan
    assert "NestedLoop" not in plan


def test_tied_timestamps_are_spread_across_partitions(
    spark, as_if_large, uncoalesced, tmp_path
):
    earlier_ts, tied_ts, later_ts = (datetime(2020, 3, day) for day in (1, 2, 3))
    sessions = [
        (earlier_ts, 10, "first", 11),
        *[(tied_ts, 10, f"{n:04}", 11 + n % 3) for n in range(900)],
        (later_ts, 10, "level", 13),
        (later_ts, 10, "better", 14),
    ]
    df = personal_bests(spark, write_tables(tmp_path, sessions=sessions))
    previous, partition_ids = zip(
        *collect_rows(df.select("previous_best", spark_partition_id()))
    )
    assert Counter(previous) == {None: 1, 11: 600, 13: 1}
    assert max(Counter(partition_ids).values()) < 60


@pytest.mark.parametrize("count", [2000, 8000])
def test_rider_visits_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, count
):
    start = datetime(2020, 3, 1)
    hour = timedelta(hours=1)
    sessions = [(start + n * hour, 11 + n // 4, f"{n % 3}", 12) for n in range(count)]
    sessions += [
        (start + (n + n // 50 * 2) * hour, 10, f"{n % 7}", None) for n in range(1000)
    ]
    data_dir = write_tables(tmp_path, sessions=sessions)
    with settings(spark, {TASK_ROWS: "300", "spark.sql.shuffle.partitions": "2"}):
        visits_df = rider_visits(spark, data_dir)
        assert_matches_sql(visits_df, rider_visits, data_dir)
        partition_sizes = Counter()
        for rider_id, session_count, partition_id in collect_rows(
            visits_df.select("rider_id", "session_count", spark_partition_id())
        ):
            partition_sizes[partition_id] += session_count if rider_id != 10 else 0
    assert max(partition_sizes.values()) < 600


def test_large_delete_avoids_shuffling_most_remaining_rows(spark, as_if_large):
    df = spark.range(0, 4000, numPartitions=4).withColumn("home", spark_partition_id())
    remaining_df = apply_edit(df, Edit(remove=spark.range(0, 4000, 4)))
    rows = collect_rows(remaining_df.select("id", col("home") == spark_partition_id()))
    assert sorted(key for key, _ in rows) == [key for key in range(4000) if key % 4]
    assert sum(same_partition for _, same_partition in rows) >= 0.98 * len(rows)
