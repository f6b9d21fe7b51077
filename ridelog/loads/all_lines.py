"""Load raw rider, bike and session lines in one run, parent tables first."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ridelog.batches import apply_load
from ridelog.loads.inserts import LOADED, split_loaded
from ridelog.loads.raw_lines import (
    load_bike_lines,
    load_rider_lines,
    parse_session_lines,
)
from ridelog.loads.staged_sessions import assign_load_status
from ridelog.model import SESSION_COLUMNS, Changes, Edit, Tables
from ridelog.operators.edits import apply_changes
from ridelog.operators.joins import union_by_name, union_with_label
from ridelog.sources.scratch import materialize


def load_all_lines(
    tables: Tables, lines: DataFrame, run_date: date | None = None
) -> Changes:
    """Load riders and bikes, then sessions that may reference them. Every line gets a status."""
    riders = load_rider_lines(tables, lines)
    bikes = load_bike_lines(tables, lines, run_date)
    parent_changes = Changes(
        {**riders.edits, **bikes.edits}, next_rider_id=riders.next_rider_id
    )

    parsed = materialize(parse_session_lines(lines))
    staged = parsed.filter(~col("malformed")).withColumn("import_id", col("line_id"))
    outcomes = assign_load_status(apply_changes(tables, parent_changes), staged)
    malformed = parsed.filter("malformed").withColumn("status", lit("malformed"))
    sessions = union_by_name(
        [outcomes.withColumn("bike_id", col("stored_bike_id")), malformed]
    )
    loaded, rejected = split_loaded(sessions)

    def union_results(result_name: str, session_result: DataFrame) -> DataFrame:
        results_by_table = {
            "riders": riders.results[result_name],
            "bikes": bikes.results[result_name],
            "sessions": session_result,
        }
        unmatched = lines.filter(
            ~col("table_name").isin(*results_by_table).eqNullSafe(True)
        )
        unknown_table = unmatched.withColumn("status", lit("unknown_table"))
        return union_by_name(
            [union_with_label("table_name", results_by_table), unknown_table]
        )

    base_cols = ["line_id", "table_name", "status"]
    is_loaded = col("status") == LOADED
    key_cols = [
        when(is_loaded, col(c)).alias(c)
        for c in ("rider_id", "bike_id", "session_date")
    ]
    return replace(
        parent_changes,
        edits={
            **parent_changes.edits,
            "sessions": Edit(add=loaded.select(SESSION_COLUMNS)),
        },
        results={
            "outcomes": union_results("outcomes", sessions).select(
                *base_cols, *key_cols
            ),
            "quarantine": union_results("quarantine", rejected).select(
                *base_cols, "file_name", "line"
            ),
        },
    )


def import_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Load all of `import_lines` in one commit; return each line's status and, if loaded, its key.

    A bike's omitted `stable_date` defaults to `run_date`, or today if that is not given.
    """
    run = apply_load(
        spark, data_dir, store_dir, load_all_lines, "import_lines", run_date=run_date
    )
    return run.result()
