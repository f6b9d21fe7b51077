"""List data files that no table references any more, for an operator to clean up. Deletes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split, substr

from ridelog.batches import apply_calls
from ridelog.functions.measures import nulls_to_zero
from ridelog.model import SCHEMAS, STORE_TABLES
from ridelog.operators.joins import union_with_label
from ridelog.plans.setup import row_counts, write_snapshot
from ridelog.reports.output import write_result_sets
from ridelog.sources.files import get_folder_stats, literal_path, path_of_uri
from ridelog.sources.tables import read_parquet, read_table, create_small_dataframe
from ridelog.store import Store, open_tables
from ridelog.writes.removals import delete_classes


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _find_superseded_paths(store: Store) -> DataFrame:
    """List folders with no live files, and the unreferenced files in partially live folders."""
    spark = store.spark
    live_paths = set(store.live_paths())
    folders = set(store.written_folders()) - live_paths
    partially_live = folders & set(map(_parent, live_paths))
    unused_folders = [
        (folder, *get_folder_stats(spark, folder))
        for folder in folders - partially_live
    ]
    superseded_df = create_small_dataframe(
        spark, unused_folders, "path string, files long, bytes long"
    )
    if partially_live:
        files_df = spark.read.format("binaryFile").load(
            [*map(literal_path, partially_live)]
        )
        unused_files_df = files_df.join(
            create_small_dataframe(spark, zip(live_paths), "path string"),
            "path",
            "left_anti",
        )
        superseded_df = superseded_df.union(
            unused_files_df.select("path", lit(1), "length")
        )
    table_name = split(substr("path", lit(len(store.root) + 2)), "/")[0]
    return superseded_df.select(table_name.alias("table_name"), "*")


def _unlisted_rows(store: Store, superseded_df: DataFrame) -> dict[str, DataFrame]:
    """Read each table without the superseded paths. Raise unless exactly its current files remain."""
    excluded_paths = {row.path for row in superseded_df.select("path").collect()}
    remaining_tables = {}
    for name in STORE_TABLES:
        written_df = read_parquet(
            store.spark, SCHEMAS[name], store.written_folders(name)
        )
        files = map(path_of_uri, written_df.inputFiles())
        retained_files = {
            file for file in files if excluded_paths.isdisjoint([file, _parent(file)])
        }
        current_files = map(
            path_of_uri, store.read(name, or_empty=SCHEMAS[name]).inputFiles()
        )
        if retained_files != {
            file for file in current_files if file.startswith(f"{store.root}/{name}/")
        }:
            raise RuntimeError(
                f"the unlisted files of {name} are not the current table"
            )
        remaining_tables[name] = read_parquet(
            store.spark, SCHEMAS[name], sorted(retained_files)
        )
    return remaining_tables


def superseded_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the paths that the store at `data_dir` no longer needs, with their table and size.

    Uncommitted files from interrupted writes are listed too, so run this with no active writers.
    The list is written to `superseded` in `output_dir`. Delete the listed paths only once earlier
    versions have no readers.
    """
    store = Store(spark, data_dir)
    superseded_df = write_result_sets(
        spark, output_dir, superseded=_find_superseded_paths(store)
    )["superseded"]
    _unlisted_rows(store, superseded_df)
    return superseded_df


def reclaim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report reclaimable storage after applying `class_removals`, and again after dropping sessions.

    Both stages run on a scratch copy. Each stage's list is written to its folder in `output_dir`.
    """
    store = Store(spark)
    write_snapshot(open_tables(spark, data_dir), store, clustered=False)

    def report_stage(stage: str) -> DataFrame:
        stage_dir = output_dir and f"{output_dir}/{stage}"
        superseded_df = write_result_sets(
            spark, stage_dir, superseded=_find_superseded_paths(store)
        )["superseded"]
        retained_counts = {
            name: df.agg(count("*").alias("kept_rows"))
            for name, df in _unlisted_rows(store, superseded_df).items()
        }
        sizes_df = superseded_df.groupBy("table_name").agg(
            F.sum("files").alias("listed_files"), F.sum("bytes").alias("listed_bytes")
        )
        counts_df = row_counts(store, "live_rows").join(
            union_with_label("table_name", retained_counts), "table_name"
        )
        size_cols = nulls_to_zero("listed_files", "listed_bytes")
        return counts_df.join(sizes_df, "table_name", "left").select(
            *counts_df.columns, *size_cols
        )

    removals_df = read_table(spark, data_dir, "class_removals")
    apply_calls(store, delete_classes, {"class_removals": removals_df})
    removal_report_df = report_stage("removed")
    store.drop("sessions")
    return union_with_label(
        "stage", {"removed": removal_report_df, "dropped": report_stage("dropped")}
    )
