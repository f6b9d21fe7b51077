"""Inserts, updates and deletes by key, as transformations that do not modify their input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ridelog.model import Changes, Edit, Tables
from ridelog.operators.joins import lookup_join, materialize_if_large
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.operators.skew import is_broadcastable


def delete_by_key(
    df: DataFrame, keys_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Remove rows matching `keys_df`, using a null-safe anti join on all its columns."""
    remaining_df = lookup_join(
        df,
        keys_df,
        keys_df.columns,
        "left_anti",
        skewed_like=skewed_like,
        null_safe=True,
    )
    return remaining_df.select(df.columns)


def delete_by_subquery(
    df: DataFrame, keys_df: DataFrame, primary: bool = False
) -> DataFrame:
    """Delete rows matching keys filtered from another table. Most rows are not shuffled.

    `primary` skips skew detection, as a primary key cannot be skewed. Duplicates are still deleted.
    """
    keys_df = materialize_if_large(keys_df)
    if is_broadcastable(keys_df):
        return delete_by_key(df, keys_df)
    bloom_filter = BroadcastBloomFilter.of(keys_df, keys_df.columns)
    false_positives = delete_by_key(
        bloom_filter.passing(df), keys_df, df.limit(0) if primary else None
    )
    return bloom_filter.stopped(df).union(false_positives)


def update_by_key(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], primary: bool = False
) -> DataFrame:
    """Update matching rows with the non-key values of `updates` (one row per key), including nulls.

    `primary` skips skew detection, as a primary key cannot be skewed. Duplicates are still updated.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    packed_updates = updates.select(*keys, struct(*update_cols).alias("_new"))
    joined_df = lookup_join(
        df, packed_updates, keys, skewed_like=df.limit(0) if primary else None
    )
    new_values = col("_new")
    update_exprs = {
        name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).select(df.columns)


def apply_edit(df: DataFrame, edit: Edit) -> DataFrame:
    """Apply an edit to a table, resolving the columns of inserted rows by name.

    Rows ruled out by a Bloom filter of the deleted keys are not shuffled, so they stay clustered.
    """
    if edit.replace:
        return edit.add
    if edit.remove is not None:
        df = delete_by_subquery(df, edit.remove, edit.primary)
    if edit.add is None:
        return df
    cast_exprs = [col(field.name).cast(field.dataType) for field in df.schema]
    return df.unionByName(edit.add.select(*cast_exprs))


def apply_changes(tables: Tables, changes: Changes) -> Tables:
    """Return a snapshot with a procedure's changes applied, without writing it."""

    def load_table(name: str) -> DataFrame:
        return apply_edit(tables[name], changes.edits.get(name, Edit()))

    next_rider_id = changes.next_rider_id
    edited_tables = Tables(
        load_table, tables.next_rider_id if next_rider_id is None else next_rider_id
    )
    return (
        apply_changes(edited_tables, changes.follow_up(edited_tables))
        if changes.follow_up
        else edited_tables
    )
