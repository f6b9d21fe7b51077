"""Shared load helpers: atomic inserts, column defaults and per-row load status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_date, isnull, lit

from ridelog.functions.dates import day_literal
from ridelog.integrity.rules import (
    COLUMN_RULES,
    CONSTRAINTS,
    PrimaryKey,
    count_violations,
)
from ridelog.model import SCHEMAS, Changes, Edit, Tables
from ridelog.operators.first_come import get_first_requests_for_free_keys
from ridelog.operators.joins import lookup_join
from ridelog.relations import (
    canonical_bike_ids,
    canonical_class_ids,
    with_bike_key,
    with_class_key,
)
from ridelog.sources.scratch import materialize

LOADED = "loaded"


def default_stable_date(run_date: date | None) -> Column:
    """Return the default date a bike joins the fleet: `run_date`, or today if it is None."""
    return current_date() if run_date is None else day_literal(run_date)


def fill_defaults(
    table_name: str, df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Conform rows to the table schema. Omitted columns get defaults; explicit nulls are kept."""
    if table_name == "bikes" and "stable_date" not in df.columns:
        df = df.withColumn("stable_date", default_stable_date(run_date))
    return df.to(SCHEMAS[table_name])


def _canonicalize_foreign_keys(
    tables: Tables, table_name: str, df: DataFrame
) -> DataFrame:
    """Replace text foreign keys with the parent's exact ids so stored tables join on equality."""
    if table_name == "riders":
        joined = lookup_join(
            with_class_key(df), canonical_class_ids(tables.classes), "class_key"
        )
        return joined.withColumn("class_id", col("stored_class_id"))
    if table_name == "sessions":
        joined = lookup_join(
            with_bike_key(df), canonical_bike_ids(tables.bikes), "bike_key"
        )
        return joined.withColumn("bike_id", col("stored_bike_id"))
    return df


def next_rider_id_after(tables: Tables, new_riders: DataFrame) -> int:
    """Return the next rider id after inserting riders with explicit ids."""
    max_id = new_riders.agg(F.max("rider_id")).first()[0]
    return (
        tables.next_rider_id
        if max_id is None
        else max(tables.next_rider_id, max_id + 1)
    )


def append_rows(
    tables: Tables, table_name: str, df: DataFrame, run_date: date | None = None
) -> tuple[Changes, dict[str, int]]:
    """Insert rows atomically by column name; any violation rejects the whole statement.

    Return the changes (empty if rejected) and the violation count for each rule.
    """
    df = fill_defaults(table_name, df, run_date)
    rules = [
        replace(rule, new_rows=True) if isinstance(rule, PrimaryKey) else rule
        for rule in (*COLUMN_RULES, *CONSTRAINTS)
        if rule.table == table_name
    ]
    violations = dict(
        count_violations(rules, df, tables).select("rule_name", "violations").collect()
    )
    if any(violations.values()):
        return Changes(), violations
    next_rider_id = next_rider_id_after(tables, df) if table_name == "riders" else None
    added = _canonicalize_foreign_keys(tables, table_name, df).select(df.columns)
    return (
        Changes({table_name: Edit(add=added)}, next_rider_id=next_rider_id),
        violations,
    )


def accept_first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, existing: DataFrame
) -> DataFrame:
    """Fill null statuses: the first valid row per new key is loaded; the rest are duplicates."""
    df = materialize(df)
    accepted = get_first_requests_for_free_keys(
        df.filter(isnull("status")), keys, order_col, taken=existing
    )
    joined = df.join(accepted.withColumn("admitted", lit(LOADED)), order_col, "left")
    status = coalesce("status", "admitted", lit("duplicate_key"))
    return materialize(joined.withColumn("status", status).select(df.columns))


def split_loaded(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by `status` into loaded and rejected DataFrames."""
    is_loaded = col("status") == LOADED
    return outcomes.filter(is_loaded), outcomes.filter(~is_loaded)
