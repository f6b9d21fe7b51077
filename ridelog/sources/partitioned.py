"""Hive-style partitioned exports that any Parquet reader can read directly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridelog.sources.files import glob_paths, resolve_path


def write_partitions(
    rows: DataFrame, folder: str, column: str, overwrite_values: list[str] | None
) -> None:
    """Write rows to `<folder>/<column>=<value>`.

    `overwrite_values` lists the partitions to overwrite, even if they have no new rows; `None`
    overwrites the whole export. All rows are staged before any partition is swapped in. Nothing
    is deleted: replaced partitions are archived under `_earlier`, which readers skip. If the job
    is interrupted between swaps, rerun the export.
    """
    spark, export_id = rows.sparkSession, uuid4().hex
    staging_dir = f"{folder}/_drafts/{export_id}"
    archive_dir = f"{folder}/_earlier/{export_id}"
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    rows.hint("rebalance", column).write.partitionBy(column).parquet(staging_dir)

    def list_partitions(parent_dir: str) -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in glob_paths(spark, parent_dir, f"{column}=*")
        }

    existing = list_partitions(folder)
    staged = list_partitions(staging_dir)
    to_overwrite = (
        existing
        if overwrite_values is None
        else {f"{column}={value}" for value in overwrite_values}
    )
    for partition in sorted(to_overwrite | staged):
        if partition in existing:
            _move(spark, partition, folder, archive_dir)
        if partition in staged:
            _move(spark, partition, staging_dir, folder)


def _move(spark: SparkSession, name: str, source_dir: str, target_dir: str) -> None:
    fs, target_path = resolve_path(spark, f"{target_dir}/{name}")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, f"{source_dir}/{name}")[1], target_path):
        raise OSError(f"could not move {source_dir}/{name} to {target_dir}")
