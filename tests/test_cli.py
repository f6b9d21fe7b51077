"""Test running jobs by name from the command line."""

import pytest

from ridelog.cli import discover_jobs, main
from tests.support.tables import assert_same_rows, sql_rows


def test_every_job_is_listed_in_help_and_has_a_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_saves_result(spark, tiny_dir, tmp_path, caplog):
    output_dir = str(tmp_path / "result")
    options = ["--class-id", "CLUB_A", "--rider-id", "10", "--output", output_dir]
    main(["class_info_riders", tiny_dir, *options])
    expected = sql_rows(tiny_dir, "FROM riders WHERE rider_id = 10")
    assert_same_rows(spark.read.parquet(output_dir), expected)
    assert "0 SPClassInfo:OK" in caplog.text


def test_parses_date_options(spark, odd_dir, capsys):
    main(["populate_bikes", odd_dir, "--run-date", "2022-02-03"])
    assert "2022-02-03" in capsys.readouterr().out
