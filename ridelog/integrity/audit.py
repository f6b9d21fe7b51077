"""Validate stored tables against constraints, like adding a constraint to a populated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelog.integrity.rules import CONSTRAINTS, Rule, count_violations
from ridelog.model import Changes, Edit, Tables
from ridelog.operators.joins import union_with_label
from ridelog.sources.scratch import materialize
from ridelog.store import Store


class ConstraintViolation(ValueError):
    """Raised when stored rows violate required constraints."""


def audit(tables: Tables, rules: Sequence[Rule] = CONSTRAINTS) -> DataFrame:
    """Return one row per rule with its row count, violation count and pass/fail status."""
    counts_by_table = {
        name: count_violations(
            [rule for rule in rules if rule.table == name], tables[name], tables
        )
        for name in dict.fromkeys(rule.table for rule in rules)
    }
    passed = (col("violations") == 0).alias("holds")
    return union_with_label("table_name", counts_by_table).select(
        "rule_name", "table_name", "rows_checked", "violations", passed
    )


def require_no_violations(audit_df: DataFrame) -> None:
    """Raise `ConstraintViolation` if any rule failed the audit."""
    failures = (
        audit_df.filter(~col("holds")).select("rule_name", "violations").collect()
    )
    if failures:
        raise ConstraintViolation(
            ", ".join(f"{name}: {n} rows" for name, n in sorted(failures))
        )


def adopt_constraints(tables: Tables, rules: Sequence[Rule] = CONSTRAINTS) -> Changes:
    """Return changes that overwrite the `constraints` table with the rules that pass the audit."""
    audit_df = materialize(audit(tables, rules))
    passing_rules = audit_df.filter("holds").select("rule_name", "table_name")
    return Changes(
        {"constraints": Edit(passing_rules, replace=True)}, {"audit": audit_df}
    )


def audit_constraints(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count violations of each of the eleven constraints and record the constraints that pass."""
    store = Store(spark, store_dir, start_from=data_dir)
    return (
        store.aside("audit")
        .commit("latest", adopt_constraints(store.tables()))
        .result("audit")
    )
