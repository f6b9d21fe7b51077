"""Tests that each job with a companion SQL file returns the same rows as that query."""

import pytest

from ridelog.cli import discover_jobs
from tests.support.tables import assert_matches_sql, sql_file

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if sql_file(job).exists()
}


def test_every_sql_file_belongs_to_a_job():
    sql_dirs = {sql_file(job).parent for job in discover_jobs().values()}
    assert {file.stem for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")} == set(
        JOBS_WITH_SQL
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_rows(spark, tiny_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, tiny_dir), JOBS_WITH_SQL[name], tiny_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, odd_dir), JOBS_WITH_SQL[name], odd_dir
    )
