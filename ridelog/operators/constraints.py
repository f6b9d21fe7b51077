"""Constraint checks that return the violating rows. String keys ignore case and trailing spaces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from ridelog.functions.text import match_key, text_length
from ridelog.operators.joins import lookup_join
from ridelog.operators.skew import is_broadcastable
from ridelog.sources.scratch import materialize


def normalize_key(df: DataFrame, key: str) -> Column:
    """Return a key column normalized for comparison."""
    return (
        match_key(key) if isinstance(df.schema[key].dataType, StringType) else col(key)
    )


def select_normalized_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns, normalized for comparison."""
    return df.select(*[normalize_key(df, name).alias(name) for name in keys])


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each normalized key with its row count in `copies`."""
    return (
        select_normalized_keys(df, keys).groupBy(*keys).agg(count("*").alias("copies"))
    )


def check_violations(
    df: DataFrame, label_col: str, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per violation, named in `label_col`, using a single scan."""
    labels = array(
        *[when(condition, name) for name, condition in violation_conditions.items()]
    )
    invalid_df = df.filter(reduce(or_, violation_conditions.values()))
    return invalid_df.select(explode(labels).alias(label_col), "*").filter(
        col(label_col).isNotNull()
    )


def null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, named in `column_name`."""
    return check_violations(
        df, "column_name", {name: isnull(name) for name in required_cols}
    )


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return each row once per oversized value, with `column_name`, `text_length`, `max_length`."""
    exceeds_width = {name: text_length(name) > width for name, width in widths.items()}
    length_exprs = [
        when(
            col("column_name") == name,
            struct(
                text_length(name).alias("text_length"), lit(width).alias("max_length")
            ),
        )
        for name, width in widths.items()
    ]
    violations = check_violations(df, "column_name", exceeds_width)
    return violations.withColumn("_size", coalesce(*length_exprs)).select(
        *violations.columns, "_size.*"
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null foreign key is missing from the parent.

    A parent too large to broadcast is joined only to the distinct child keys. The few missing keys
    are then used to filter the child, so it is scanned twice but not shuffled.
    """
    keyed_df = child_df.filter(col(key).isNotNull()).withColumn(
        "_parent", normalize_key(child_df, key)
    )
    parent_keys = select_normalized_keys(parent_df, [key]).distinct().toDF("_parent")
    if is_broadcastable(parent_keys):
        return lookup_join(keyed_df, parent_keys, "_parent", "left_anti").select(
            child_df.columns
        )
    missing_keys = materialize(
        keyed_df.select("_parent").distinct().join(parent_keys, "_parent", "left_anti")
    )
    return lookup_join(keyed_df, missing_keys, "_parent", "left_semi").select(
        child_df.columns
    )


def find_blocked_deletes(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Return the parent keys referenced by child rows, with the reference count in `child_rows`."""
    child_counts = key_counts(child_df, [key]).toDF("_parent", "child_rows")
    parent_keys = parent_df.select(key, normalize_key(parent_df, key).alias("_parent"))
    return parent_keys.join(child_counts, "_parent").select(key, "child_rows")
