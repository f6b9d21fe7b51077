"""Publish the net changes between two store versions as a change data feed for replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ridelog.batches import apply_batch
from ridelog.functions.guards import first_match
from ridelog.model import SESSION_KEY, Changes
from ridelog.operators.joins import union_by_name, union_with_label
from ridelog.plans.history import CallLog
from ridelog.plans.replay import replay
from ridelog.reports.output import write_result_sets
from ridelog.sources.files import path_of_uri
from ridelog.sources.tables import read_parquet
from ridelog.store import Store

_KEYS = {
    "classes": ["class_id"],
    "riders": ["rider_id"],
    "bikes": ["bike_id"],
    "sessions": SESSION_KEY,
}


def diff_table(before_df: DataFrame, after_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows that differ between two scans of a stored table, with their `change_kind`.

    Deletes carry the old values and other changes the new ones. Files in both scans are skipped.
    """
    value_cols = [name for name in after_df.columns if name not in keys]

    def read_changed_files(
        is_new: bool, source_df: DataFrame, other_df: DataFrame
    ) -> DataFrame:
        files = sorted(
            map(path_of_uri, set(source_df.inputFiles()) - set(other_df.inputFiles()))
        )
        df = read_parquet(source_df.sparkSession, source_df.schema, files)
        return df.select(*keys, *value_cols, lit(is_new).alias("is_new"))

    old = col("old")
    new = col("new")
    is_new = col("is_new")
    row = struct(*value_cols)
    changed_df = (
        union_by_name(
            [
                read_changed_files(False, before_df, after_df),
                read_changed_files(True, after_df, before_df),
            ]
        )
        # Keys are unique per version, so map-side aggregation would add a sort without reducing rows.
        .repartition(*keys)
        .groupBy(keys)
        .agg(
            F.max(when(~is_new, row)).alias("old"),
            F.max(when(is_new, row)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns({name: coalesce(new, old)[name] for name in value_cols})
    )
    change_kind = first_match(
        (old.isNull(), "insert"), (new.isNull(), "delete"), otherwise="update"
    )
    old_laps = (
        [when(new.isNotNull(), old["laps"]).alias("old_laps")]
        if "laps" in value_cols
        else []
    )
    return changed_df.select(
        change_kind.alias("change_kind"), *after_df.columns, *old_laps
    )


def compare_versions(
    spark: SparkSession,
    data_dir: str,
    before: int = 1,
    after: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Diff two versions of the store at `data_dir`, by default the first and the latest.

    Each table's net changes are also written to a folder named after it in `output_dir`.
    """
    store = Store(spark, data_dir)
    old_tables = store.tables_at(before)
    new_tables = store.tables_at(after or store.version)
    changes = {
        name: diff_table(old_tables[name], new_tables[name], keys)
        for name, keys in _KEYS.items()
    }
    return union_with_label(
        "table_name", write_result_sets(spark, output_dir, **changes)
    )


def diff_store_versions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the five kinds of write call and publish the net inserts, updates and deletes."""
    store = Store(spark, store_dir, start_from=data_dir)
    if not store.version:
        store.commit("start", Changes())
    batch_versions = apply_batch(
        spark, data_dir, store.root, replay, *CallLog._fields
    ).versions()
    base_version = max(1, min(batch_versions) - 1)
    return compare_versions(
        spark, store.root, base_version, max(batch_versions), output_dir
    )
