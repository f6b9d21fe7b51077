"""Test lookups, checks and analytics against hand-computed results on a small dataset."""

from datetime import date, datetime

import pytest

from ridelog.cli import discover_jobs
from tests.support.tables import assert_same_rows, write_tables

MONDAY = datetime(2020, 3, 2, 9)
TUESDAY = datetime(2020, 3, 3, 9)
TOO_EARLY = datetime(2017, 9, 1)
HONDA = "001H-A"
YAMAHA = "002Y-P"
IDLE = "003S-A"
MALFORMED = "04X-A"

# Test cases as (job name, columns to compare, expected rows).
EXPECTED = [
    ("riders_with_sessions", "rider_id", [10, 11, 13]),
    ("class_sessions", "rider_id laps", [(10, 10), (10, 11), (10, 11), (11, None)]),
    ("class_bikes", "bike_id", [HONDA, YAMAHA]),
    ("sessions_without_laps", "rider_id", [11]),
    ("sessions_without_classless_riders", "rider_id", [10, 10, 10, 11, 99]),
    ("riders_staying", "rider_id", [10, 12, 13]),
    ("bookings_without_rider", "seq", [2, 3]),
    ("bookings_of_stored_slots", "seq", [1]),
    ("lowering_lap_requests", "seq", [5]),
    ("rider_session_counts", "*", [(10, 3), (11, 1), (12, 0), (13, 1)]),
    ("rider_mean_laps", "*", [(10, 10), (11, None), (13, 9), (99, 40)]),
    (
        "rider_lap_ranges",
        "*",
        [(10, 10, 11), (11, None, None), (13, 9, 9), (99, 40, 40)],
    ),
    ("check_name_length", "rider_id", [12]),
    (
        "check_bike_pattern",
        "*",
        [
            ("bikes", MALFORMED, 1),
            ("sessions", MALFORMED, 1),
            ("session_imports", f"{HONDA}X", 1),
        ],
    ),
    ("check_session_date", "rider_id", [99]),
    ("check_min_laps", "rider_id laps", [(13, 9)]),
    ("double_booked_slots", "*", [(HONDA, MONDAY, 2, 10, 11)]),
    (
        "bike_summary",
        "bike_id session_count rider_count days_used",
        [(HONDA, 4, 3, 3), (YAMAHA, 1, 1, 1), (IDLE, 0, 0, 0), (MALFORMED, 1, 1, 1)],
    ),
    (
        "class_removal_impact",
        "class_id rider_count session_count total_laps bikes_used bikes_left_unused",
        [("vet", 1, 3, 32, 2, 1), ("kids", 1, 1, 0, 1, 0), ("none", 0, 0, 0, 0, 0)],
    ),
    ("approx_lap_quantiles", "*", [("vet", 3, 11, 11, 11)]),
    ("table_rows", "rider_id", [10, 10, 10, 11, 13, 99]),
    ("rider_roster", "riding_class", ["vet", "kids", "gone", None]),
    ("sessions_with_laps", "session_date rider_id", [(MONDAY, 10)]),
    ("completed_sessions", "rider_id laps", [(10, 10), (10, 11), (10, 11)]),
    ("lap_sheet", "laps", [10, 11, 11, 0, 9, 40]),
    (
        "track_days",
        "session_day session_count",
        [(MONDAY.date(), 3), (TUESDAY.date(), 2), (TOO_EARLY.date(), 1)],
    ),
    ("standard_bike_ids", "standard_id", [HONDA, YAMAHA, None]),
    (
        "rider_accounts",
        "*",
        [(10, True, 3), (11, True, 1), (12, True, 0), (13, True, 1), (99, False, 1)],
    ),
    ("reserved_rider_ids", "*", [(8, 14), (9, 15)]),
    (
        "bike_line_dates",
        "*",
        [(1, "005H-A", date(2021, 9, 1)), (2, "006H-A", MONDAY.date())],
    ),
    ("session_line_times", "*", [(3, MONDAY), (4, None)]),
    ("booking_prechecks", "*", [(1, None), (2, -4), (3, -1)]),
    ("booking_refusal_notices", "seq", [2, 3]),
    ("sessions_with_staged_laps", "laps", [12, 11, 11, None, 9, 40]),
    ("check_not_null", "*", [(3, "session_date", 2), (3, "rider_id", 2)]),
    ("check_primary_key", "*", [(1, 2, 1, 1), (2, 2, 1, 1)]),
    (
        "check_foreign_key",
        "rule_name rider_id",
        [("FK_Riders_Class", 12), ("FK_Sessions_Riders", 99)],
    ),
    (
        "check_delete_restrict",
        "*",
        [
            *[("classes", "vet", 1), ("classes", "kids", 1)],
            *[("riders", "10", 3), ("riders", "11", 1), ("riders", "13", 1)],
            *[("bikes", HONDA, 4), ("bikes", YAMAHA, 1), ("bikes", MALFORMED, 1)],
        ],
    ),
    (
        "check_session_rules",
        "rule_name rider_id",
        [("CHK_Sessions_SessionDate", 99), ("CHK_Sessions_Laps", 13)],
    ),
    (
        "check_width",
        "row_id column_name text_length max_length",
        [(8, "name", 51, 50), (9, "class_id", 7, 6), (3, "bike_id", 7, 6)],
    ),
    (
        "brand_time_totals",
        "brand time_code bike_count total_laps",
        [
            *[
                ("H", "A", 1, 61),
                ("Y", "P", 1, 11),
                ("S", "A", 1, 0),
                ("other", "other", 1, 9),
            ],
            *[
                ("H", "all", 1, 61),
                ("Y", "all", 1, 11),
                ("S", "all", 1, 0),
                ("other", "all", 1, 9),
            ],
            *[("all", "A", 2, 61), ("all", "P", 1, 11), ("all", "other", 1, 9)],
            ("all", "all", 4, 81),
        ],
    ),
    (
        "class_month_rollup",
        "grain class_id session_count rider_count avg_laps",
        [
            *[("month", "vet", 3, 1, 10), ("class", "vet", 3, 1, 10)],
            *[("month", "kids", 1, 1, 0), ("class", "kids", 1, 1, 0)],
            *[
                ("month", None, 1, 1, 9),
                ("month", None, 1, 1, 40),
                ("class", None, 2, 2, 24),
            ],
            ("all", None, 6, 4, 16),
        ],
    ),
    (
        "class_daily_trend",
        "class_id session_count mean_7d running_total",
        [("vet", 1, 1 / 7, 1), ("vet", 2, 3 / 7, 3), ("kids", 1, 1 / 7, 1)],
    ),
    (
        "booking_outcomes_daily",
        "*",
        [(None, -6, 1, 1, 1 / 3), (None, -4, 1, 1, 1 / 3), (None, -1, 1, 0, 1 / 3)],
    ),
    (
        "normalize_keys",
        "match_key stored_id requests",
        [
            ("vet", "vet", 1),
            ("vetera", None, 1),
            ("001h-a", HONDA, 1),
            ("003s-a", IDLE, 2),
        ],
    ),
    (
        "reconcile_session_imports",
        "session_day only_stored other_laps",
        [(MONDAY.date(), 2, 1), (TUESDAY.date(), 2, 0), (TOO_EARLY.date(), 1, 0)],
    ),
    ("class_leaderboard", "*", [("vet", 2020, 10, 32, 3, 1)]),
    ("cohort_retention", "*", [(date(2020, 3, 1), 0, 3, 3, 1.0)]),
    (
        "rider_visits",
        "rider_id session_count bike_count total_laps",
        [(10, 1, 1, 10), (10, 2, 2, 22), (11, 1, 1, 0), (13, 1, 1, 9), (99, 1, 1, 40)],
    ),
    (
        "booking_bike_handover",
        "*",
        [(1, TOO_EARLY, 99, 40), (2, None, None, None), (3, None, None, None)],
    ),
    (
        "personal_bests",
        "rider_id laps previous_best",
        [(10, 10, None), (10, 11, 10), (10, 11, 10), (13, 9, None), (99, 40, None)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by hand"),
        classes=[("vet", "Veterans"), ("kids", "Children"), ("none", "Nobody yet")],
        bikes=[
            (bike_id, date(2019, 1, 1)) for bike_id in (HONDA, YAMAHA, IDLE, MALFORMED)
        ],
        riders=[
            (10, "Busy Rider", "vet"),
            (11, "Young Rider", "kids"),
            (12, "Abcd  ", "gone"),
            (13, "No Class", None),
        ],
        sessions=[
            (MONDAY, 10, HONDA, 10),
            (TUESDAY, 10, HONDA, 11),
            (TUESDAY, 10, YAMAHA, 11),
            (MONDAY, 11, HONDA, None),
            (MONDAY, 13, MALFORMED, 9),
            (TOO_EARLY, 99, HONDA, 40),
        ],
        session_requests=[
            (1, 10, HONDA.lower(), MONDAY, None),
            (2, 99, IDLE, MONDAY, None),
            (3, None, IDLE, TUESDAY, None),
        ],
        lap_requests=[
            (4, 10, HONDA, TUESDAY, 11, None),
            (5, 10, YAMAHA, TUESDAY, 10, None),
        ],
        rider_removals=[(6, 11, False), (7, None, True)],
        rider_requests=[(8, "x" * 51, "vet"), (9, "New Rider", "veteran")],
        session_imports=[
            (1, 1, MONDAY, 10, HONDA, 12),
            (2, 1, MONDAY, 10, f"{HONDA.lower()} ", 13),
            (3, 2, None, None, f"{HONDA}X", None),
        ],
        import_lines=[
            (1, "fleet.csv", "bikes", "005H-A"),
            (2, "fleet.csv", "bikes", "006H-A,2020-3-2"),
            (3, "rides.csv", "sessions", f"2020-03-02 09:00:00,10,{HONDA},12"),
            (4, "rides.csv", "sessions", f"2020-02-30,10,{HONDA},12"),
        ],
    )


@pytest.mark.parametrize(
    "job, columns, rows", EXPECTED, ids=[case[0] for case in EXPECTED]
)
def test_job_returns_expected_rows(spark, data_dir, job, columns, rows):
    actual_df = discover_jobs()[job](spark, data_dir).select(columns.split())
    assert_same_rows(
        actual_df, [row if isinstance(row, tuple) else (row,) for row in rows]
    )


@pytest.mark.parametrize(
    "class_id, rider_id, ids",
    [
        (None, None, [10, 11, 12, 13]),
        ("VET ", None, [10]),
        (None, 13, [13]),
        ("vet", 11, []),
    ],
)
def test_find_riders_applies_only_provided_filters(
    spark, data_dir, class_id, rider_id, ids
):
    actual_df = discover_jobs()["find_riders"](spark, data_dir, class_id, rider_id)
    assert_same_rows(
        actual_df.select("rider_id"), [(expected_id,) for expected_id in ids]
    )
