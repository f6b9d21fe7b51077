"""Test that sketches stay within error bounds and that sampling and duplicate groups are exact."""

import math
from collections import Counter
from datetime import datetime
from random import Random

import pytest

from ridelog import Changes, Store, open_tables
from ridelog.analytics import estimates
from ridelog.analytics.duplicates import group_duplicates
from ridelog.analytics.sampling import sample_store
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    read_tables,
    collect_rows,
    sql_rows,
    write_part,
    write_tables,
)

CLASS_SESSIONS = (
    "(FROM sessions JOIN riders USING (rider_id) WHERE class_id IS NOT NULL)"
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_is_close(approx_df, exact_rows):
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    approx_counts = {row[:-1]: row[-1] for row in collect_rows(approx_df)}
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - n) <= max(2, 0.05 * n)
        for key, n in exact_counts.items()
    )


def test_approx_riders_per_bike_within_tolerance(spark, data_dir):
    query = (
        "SELECT bike_id, count(*), count(DISTINCT rider_id) FROM sessions GROUP BY 1"
    )
    approx_df = estimates.approx_riders_per_bike(spark, data_dir)
    assert_last_column_is_close(approx_df, sql_rows(data_dir, query))


def test_approx_active_riders_within_tolerance(spark, data_dir):
    query = f"""
        WITH rides AS (SELECT *, date_trunc('month', session_date)::DATE AS m FROM {CLASS_SESSIONS})
        SELECT class_id, m, count(*), (
            SELECT count(DISTINCT rider_id) FROM rides q
            WHERE q.class_id = r.class_id AND date_diff('month', q.m, r.m) BETWEEN 0 AND 2
        )
        FROM rides r GROUP BY class_id, m
    """
    approx_df = estimates.approx_active_riders(spark, data_dir)
    assert_last_column_is_close(approx_df, sql_rows(data_dir, query))


def test_approx_lap_quantiles_within_tolerance(spark, data_dir):
    query = f"SELECT class_id, list(laps) FROM {CLASS_SESSIONS} WHERE laps IS NOT NULL GROUP BY 1"
    laps_by_class = dict(sql_rows(data_dir, query))
    for class_id, count, *quantiles in collect_rows(
        estimates.approx_lap_quantiles(spark, data_dir)
    ):
        laps = laps_by_class.pop(class_id)
        assert count == len(laps)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in laps
            assert sum(n <= value for n in laps) >= (probability - 0.005) * count
            assert sum(n < value for n in laps) <= (probability + 0.005) * count
    assert not laps_by_class


def test_approx_heavy_riders_within_tolerance(spark, data_dir):
    exact_counts = dict(
        sql_rows(data_dir, "SELECT rider_id, count(*) FROM sessions GROUP BY 1")
    )
    total_sessions = sum(exact_counts.values())
    approx_counts = dict(collect_rows(estimates.approx_heavy_riders(spark, data_dir)))
    assert {
        rider_id for rider_id, n in exact_counts.items() if n >= 0.005 * total_sessions
    } <= approx_counts.keys()
    for rider_id, estimate in approx_counts.items():
        assert (
            exact_counts[rider_id]
            >= 0.0025 * total_sessions
            >= abs(estimate - exact_counts[rider_id])
        )


def test_clash_filter_is_persisted_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    query = """
        SELECT DISTINCT seq, session_date, lower(rtrim(bike_id[:6], ' ')) AS bike, EXISTS (
            FROM sessions s
            WHERE s.session_date = q.session_date
              AND lower(rtrim(s.bike_id, ' ')) = lower(rtrim(q.bike_id[:6], ' '))
        )
        FROM session_requests q WHERE bike_id IS NOT NULL AND session_date IS NOT NULL
    """
    exact_rows = sql_rows(data_dir, query)
    for _ in range(2):
        flags_by_seq = dict(
            collect_rows(estimates.approx_clash_screen(spark, data_dir, str(tmp_path)))
        )
    assert Store(spark, str(tmp_path)).aside(estimates.CLASH_FILTER_RESULT).version == 1
    assert len(flags_by_seq) == len(exact_rows)
    assert all(
        flags_by_seq[seq] for seq, *_, has_conflict in exact_rows if has_conflict
    )
    free_slot_flags = {
        tuple(slot): flags_by_seq[seq]
        for seq, *slot, has_conflict in exact_rows
        if not has_conflict
    }
    assert sum(free_slot_flags.values()) <= max(5, 0.02 * len(free_slot_flags))


@pytest.mark.parametrize("has_version", [False, True])
def test_clash_filter_matches_store_after_input_append(spark, tmp_path, has_version):
    session_date = datetime(2020, 1, 1)
    store_dir = str(tmp_path / "store")
    input_dir = write_tables(
        tmp_path / "in", session_requests=[(1, 10, "001H-A", session_date, None)]
    )
    if has_version:
        Store(spark, store_dir, start_from=input_dir).commit("start", Changes())
    estimates.approx_clash_screen(spark, input_dir, store_dir)
    write_part(input_dir, "sessions", [(session_date, 10, "001H-A", 10)])
    is_stored = (
        not Store(spark, store_dir, start_from=input_dir).read("sessions").isEmpty()
    )
    assert is_stored != has_version
    assert collect_rows(estimates.approx_clash_screen(spark, input_dir, store_dir)) == [
        (1, is_stored)
    ]


def test_stratified_sample_is_deterministic_ten_percent_per_class(
    spark, data_dir, tmp_path
):
    tables = read_tables(data_dir)
    sampled_riders = collect_rows(
        sample_store(spark, data_dir, str(tmp_path / "sample"))
    )
    class_sizes = Counter(class_id for *_, class_id in tables["riders"])
    assert Counter(row[1] for row in sampled_riders) == {
        c: math.ceil(n / 10) for c, n in class_sizes.items()
    }

    session_counts = Counter(row[1] for row in tables["sessions"])
    assert all(
        count == session_counts[rider_id] for rider_id, _, count in sampled_riders
    )
    sample = open_tables(spark, str(tmp_path / "sample"))
    sampled_ids = {row[0] for row in sampled_riders}
    assert_same_rows(
        sample.sessions, [row for row in tables["sessions"] if row[1] in sampled_ids]
    )
    assert_same_rows(sample.bikes, tables["bikes"])

    reversed_tables = {name: rows[::-1] for name, rows in tables.items()}
    reordered_dir = write_tables(tmp_path / "reordered", **reversed_tables)
    assert_same_rows(sample_store(spark, reordered_dir), sampled_riders)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_duplicate_groups_match_all_pairs_comparison(spark):
    # Generate names from a tiny alphabet so that many differ by a single edit or transposition.
    rng = Random(11)
    names = ["".join(rng.choices("aAbé🏁 ", k=rng.randrange(8))) for _ in range(250)]
    names += ["x" * 70 + suffix for suffix in ("", "y", "yz", "qqq")] + [
        "x" * 64,
        "x" * 65,
    ]
    riders = [
        (i, name, None if i % 3 == 0 or i >= 250 else "vet")
        for i, name in enumerate(names)
    ]
    normalized_names = [" ".join(name.lower().split()) for name in names]
    groups = [{i} for i in range(len(riders))]
    for i, _, class_id in riders:
        for j in range(i):
            if riders[j][2] == class_id and is_one_edit_apart(
                normalized_names[i], normalized_names[j]
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    expected = [(i, min(group), len(group)) for i, group in enumerate(groups)]
    assert_same_rows(
        group_duplicates(make_dataframe(spark, "riders", riders)), expected
    )
