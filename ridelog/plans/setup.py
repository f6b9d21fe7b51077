"""Snapshot, compact or reinitialize the store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from ridelog.loads.stock import stock_bikes, stock_classes
from ridelog.model import (
    FIRST_RIDER_ID,
    SCHEMAS,
    SESSION_ORDER,
    STORE_TABLES,
    Changes,
    Edit,
    Tables,
)
from ridelog.operators.joins import union_with_label
from ridelog.sources.tables import create_small_dataframe
from ridelog.store import Store, open_tables


def _build_overwrite_changes(tables: Tables, clustered: bool) -> Changes:
    table_dfs = {name: tables[name] for name in STORE_TABLES}
    if clustered:
        partitioned = tables.sessions.repartitionByRange(*SESSION_ORDER)
        table_dfs["sessions"] = partitioned.sortWithinPartitions(*SESSION_ORDER)
    edits = {name: Edit(df, replace=True) for name, df in table_dfs.items()}
    return Changes(edits, next_rider_id=tables.next_rider_id)


def write_snapshot(tables: Tables, store: Store, clustered: bool = True) -> None:
    """Overwrite the entire store with a copy of the tables and their rider counter."""
    store.commit("snapshot", _build_overwrite_changes(tables, clustered), afresh=True)


def reset_store(store: Store, run_date: date | None = None) -> None:
    """Drop existing tables, child tables first, then recreate them and load the seed data."""
    for name in reversed(STORE_TABLES):
        store.drop(name)
    empty_tables = {
        name: Edit(create_small_dataframe(store.spark, [], SCHEMAS[name]))
        for name in STORE_TABLES
    }
    store.commit(
        "create_tables",
        Changes(empty_tables, next_rider_id=FIRST_RIDER_ID),
        afresh=True,
    )
    class_changes, _ = stock_classes(store.tables())
    bike_changes, _ = stock_bikes(store.tables(), run_date)
    store.commit("stock", Changes({**class_changes.edits, **bike_changes.edits}))


def row_counts(store: Store, count_column: str = "row_count") -> DataFrame:
    """Count the rows in each of the four tables, returning 0 for a missing table."""
    counts = {
        table: store.read(table, or_empty=SCHEMAS[table]).agg(
            count("*").alias(count_column)
        )
        for table in STORE_TABLES
    }
    return union_with_label("table_name", counts)


def snapshot_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save the four tables and the rider counter as one snapshot, then read it back."""
    store = Store(spark, store_dir)
    write_snapshot(open_tables(spark, data_dir), store)
    snapshot = open_tables(spark, store.root)
    table_dfs = {
        name: snapshot[name] for name in ("classes", "riders", "bikes", "sessions")
    }
    table_dfs["next_rider_id"] = create_small_dataframe(
        spark, [(snapshot.next_rider_id,)], "rider_id bigint"
    )
    return union_with_label("table_name", table_dfs)


def compact_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the four tables, reclustering sessions, and return their row counts.

    Stream logs and call ledgers are compacted into one directory each. Unlike a snapshot,
    compaction preserves the run history, so it is safe to run between any two jobs.
    """
    store = Store(spark, store_dir, start_from=data_dir)
    store.commit("compact", _build_overwrite_changes(store.tables(), clustered=True))
    store.gather(
        {name: paths for name, paths in store.paths().items() if len(paths) > 1}
    )
    return row_counts(store)


def rebuild_store(
    spark: SparkSession, data_dir: str | None, store_dir: str | None = None
) -> DataFrame:
    """Reinitialize a store with the seed classes and bikes; return row counts before and after.

    If no store exists yet, it is first populated from `data_dir`, when provided.
    """
    store = Store(spark, store_dir)
    if data_dir and not store.version:
        write_snapshot(open_tables(spark, data_dir), store, clustered=False)
    counts_before = row_counts(store, "rows_before")
    reset_store(store)
    next_id = when(col("table_name") == "riders", store.tables().next_rider_id).cast(
        "long"
    )
    return counts_before.join(row_counts(store, "rows_after"), "table_name").withColumn(
        "next_id", next_id
    )
