"""Tests that report jobs write their statuses and separate result sets as plain Parquet."""

from datetime import date, datetime

import pytest

from ridelog.reports.class_info import class_info_for_rider, class_info_sessions
from ridelog.reports.class_summary import (
    class_summary_by_both,
    class_summary_by_class,
    class_summary_by_rider,
)
from tests.support.tables import assert_same_rows, write_tables

RIDER = (10, "First Rider", "vet")
BIKE = ("001H-A", date(2019, 1, 1))
SESSION = (datetime(2020, 1, 1), 10, "001H-A", 12)
OK = "SPClassSummary:OK"
RIDER_NOT_FOUND_ERROR = "SPClassSummary:Error - RiderID [99] does not exists"
CLASS_NOT_FOUND_ERROR = "SPClassSummary:Error - ClassID [nosuch] does not exists"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        classes=[("vet", "Veterans"), ("kids", "Children")],
        bikes=[BIKE],
        riders=[RIDER, (11, "Second Rider", "kids")],
        sessions=[SESSION],
        report_requests=[
            (1, "summary", None, 10),
            (2, "summary", None, 99),
            (3, "summary", "VET", 10),
            (4, "summary", "nosuch", 99),
            (5, "summary", "vet", 99),
            (6, "summary", "kids", 10),
            (7, "info", "vet", 10),
            (8, "info", "vet", 11),
        ],
    )


@pytest.mark.parametrize(
    "job, answered, statuses",
    [
        (class_summary_by_rider, 1, [(1, 0, OK), (2, -2, RIDER_NOT_FOUND_ERROR)]),
        (
            class_summary_by_both,
            3,
            [
                (3, 0, OK),
                (4, -1, CLASS_NOT_FOUND_ERROR),
                (5, -2, RIDER_NOT_FOUND_ERROR),
                (6, 0, OK),
            ],
        ),
    ],
)
def test_class_summary_writes_status_per_request(
    spark, data_dir, tmp_path, job, answered, statuses
):
    summary_df = job(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(summary_df, [(answered, 10, 1, 12, 12, 12)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/statuses"), statuses)


def test_class_info_writes_result_sets_separately(spark, data_dir, tmp_path):
    assert class_info_for_rider(spark, data_dir, output_dir=str(tmp_path)).count() == 3
    for name, row in {
        "riders": RIDER,
        "sessions": SESSION,
        "bikes": (10, *BIKE),
    }.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), [row])


@pytest.mark.parametrize(
    "job, class_id, message",
    [
        (class_summary_by_class, "nosuch", CLASS_NOT_FOUND_ERROR),
        (class_info_sessions, None, "SPClassInfo:Error - ClassID can't be NULL"),
    ],
)
def test_failed_single_request_writes_error_status(
    spark, data_dir, tmp_path, job, class_id, message
):
    assert job(spark, data_dir, class_id, output_dir=str(tmp_path)).isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/status"), [(-1, message)])
