"""Declarative definitions of the store's named constraints.

Key constraints validate rows with `judge`, which returns (`copies`, `broken`): a row count and a
violation flag per key. Rows are aggregated by key first, so a hot key is checked only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from ridelog.functions.bike_ids import is_well_formed
from ridelog.functions.dates import midnight
from ridelog.functions.measures import sum_or_zero
from ridelog.functions.text import text_length
from ridelog.model import (
    DESCRIPTION_WIDTH,
    ID_WIDTH,
    MIN_LAPS,
    MIN_NAME_LENGTH,
    NAME_WIDTH,
    OPENING_DAY,
    SESSION_KEY,
    Tables,
)
from ridelog.operators.constraints import key_counts, select_normalized_keys
from ridelog.operators.joins import prefilter_by_keys, union_by_name


@dataclass(frozen=True)
class Check:
    """A row-level check constraint. Only false is a violation; null passes."""

    name: str
    table: str
    holds: Callable[[], Column]

    def broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""
        return ~self.holds()


@dataclass(frozen=True)
class PrimaryKey:
    """A unique key constraint. With `new_rows`, keys already in the table are violations too."""

    name: str
    table: str
    columns: list[str]
    new_rows: bool = False

    def judge(self, df: DataFrame, tables: Tables) -> DataFrame:
        counts = key_counts(df, self.columns)
        is_duplicate = col("copies") > 1
        if self.new_rows:
            counts = _with_found_flag(counts, tables[self.table], self.columns)
            is_duplicate |= col("found")
        return counts.select("copies", is_duplicate.alias("broken"))


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of `column` must exist in the parent table."""

    name: str
    table: str
    column: str
    parent: str

    def judge(self, df: DataFrame, tables: Tables) -> DataFrame:
        counts = _with_found_flag(
            key_counts(df, [self.column]), tables[self.parent], [self.column]
        )
        is_orphan = col(self.column).isNotNull() & ~col("found")
        return counts.select("copies", is_orphan.alias("broken"))


Rule = Check | PrimaryKey | ForeignKey


def _with_found_flag(counts: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    existing_keys = prefilter_by_keys(
        select_normalized_keys(table, keys), counts, keys
    ).distinct()
    joined = counts.join(existing_keys.withColumn("found", lit(True)), keys, "left")
    return joined.withColumn("found", col("found").isNotNull())


def count_violations(rules: Iterable[Rule], df: DataFrame, tables: Tables) -> DataFrame:
    """Return one table's `rows_checked` and `violations` per `rule_name`. Checks share a scan."""

    def build_metrics(
        rule: Rule, rows_checked: Column, violations: Column
    ) -> list[Column]:
        name = lit(rule.name).alias("rule_name")
        return [
            name,
            rows_checked.alias("rows_checked"),
            violations.alias("violations"),
        ]

    checks, results = [], []
    for rule in rules:
        if isinstance(rule, Check):
            checks.append(
                struct(*build_metrics(rule, count("*"), count_if(rule.broken())))
            )
        else:
            violations = sum_or_zero(when(col("broken"), col("copies")))
            key_status = rule.judge(df, tables)
            results.append(
                key_status.agg(*build_metrics(rule, sum_or_zero("copies"), violations))
            )
    if checks:
        results.append(df.agg(array(*checks).alias("checks")).select(inline("checks")))
    return union_by_name(results)


# The eleven named constraints. These names appear in messages and audit results.
CLASS_KEY = PrimaryKey("PK_Class_ClassID", "classes", ["class_id"])
RIDER_KEY = PrimaryKey("PK_Riders_RidersID", "riders", ["rider_id"])
NAME_LENGTH = Check(
    "CHK_Riders_Name", "riders", lambda: text_length("name") >= MIN_NAME_LENGTH
)
RIDER_CLASS = ForeignKey("FK_Riders_Class", "riders", "class_id", "classes")
BIKE_KEY = PrimaryKey("PK_Bikes_BikeID", "bikes", ["bike_id"])
BIKE_PATTERN = Check("CHK_Bikes_BikeID", "bikes", lambda: is_well_formed("bike_id"))
SESSION_UNIQUE = PrimaryKey(
    "PK_Sessions_SessionsDate_RiderID_BikeID", "sessions", SESSION_KEY
)
SESSION_DATE = Check(
    "CHK_Sessions_SessionDate",
    "sessions",
    lambda: col("session_date") > midnight(OPENING_DAY),
)
SESSION_LAPS = Check("CHK_Sessions_Laps", "sessions", lambda: col("laps") >= MIN_LAPS)
SESSION_RIDER = ForeignKey("FK_Sessions_Riders", "sessions", "rider_id", "riders")
SESSION_BIKE = ForeignKey("FK_Sessions_Bikes", "sessions", "bike_id", "bikes")

PRIMARY_KEYS = (CLASS_KEY, RIDER_KEY, BIKE_KEY, SESSION_UNIQUE)
FOREIGN_KEYS = (RIDER_CLASS, SESSION_RIDER, SESSION_BIKE)
CHECKS = (NAME_LENGTH, BIKE_PATTERN, SESSION_DATE, SESSION_LAPS)
CONSTRAINTS = (*CHECKS, *PRIMARY_KEYS, *FOREIGN_KEYS)


def _not_null_check(name: str, table: str, column: str) -> Check:
    return Check(f"NN_{name}", table, lambda: col(column).isNotNull())


def _max_length_check(name: str, table: str, column: str, width: int) -> Check:
    return Check(f"LEN_{name}", table, lambda: text_length(column) <= width)


# The schema's not-null and maximum length constraints, which Parquet does not enforce.
COLUMN_RULES = (
    _not_null_check("Class_ClassID", "classes", "class_id"),
    _not_null_check("Class_ClassDescription", "classes", "class_description"),
    _not_null_check("Riders_RiderID", "riders", "rider_id"),
    _not_null_check("Riders_Name", "riders", "name"),
    _not_null_check("Bikes_BikeID", "bikes", "bike_id"),
    _not_null_check("Bikes_StableDate", "bikes", "stable_date"),
    _not_null_check("Sessions_SessionDate", "sessions", "session_date"),
    _not_null_check("Sessions_RiderID", "sessions", "rider_id"),
    _not_null_check("Sessions_BikeID", "sessions", "bike_id"),
    _max_length_check("Class_ClassID", "classes", "class_id", ID_WIDTH),
    _max_length_check(
        "Class_ClassDescription", "classes", "class_description", DESCRIPTION_WIDTH
    ),
    _max_length_check("Riders_Name", "riders", "name", NAME_WIDTH),
    _max_length_check("Riders_ClassID", "riders", "class_id", ID_WIDTH),
    _max_length_check("Bikes_BikeID", "bikes", "bike_id", ID_WIDTH),
    _max_length_check("Sessions_BikeID", "sessions", "bike_id", ID_WIDTH),
)
