"""Read a folder of raw text files as numbered lines."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from ridelog.operators.joins import lookup_join
from ridelog.sources.files import get_folder_stats, literal_path
from ridelog.sources.scratch import materialize

log = logging.getLogger(__name__)


def read_text_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a folder's lines into the `import_lines` schema, numbered from 1 by file and position.

    Large files are read in parallel splits. The cumulative sum that converts positions within a
    split to line ids processes only one row per split.

    Subfolders are read recursively. Spark skips files and folders whose names start with `_` or
    `.`, which mark temporary and metadata files; the skipped file count is logged as a warning.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(literal_path(folder))
    if skipped := get_folder_stats(spark, folder)[0] - len(raw_df.inputFiles()):
        log.warning("skipped %d hidden files under %s", skipped, folder)
    split_key = ["file_path", "file_block_start"]
    lines = materialize(
        raw_df.select(
            *[col(f"_metadata.{name}") for name in [*split_key, "file_name"]],
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy(*split_key))
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_key, (cumulative_lines - col("last_position")).alias("shift"))
    )
    return lookup_join(lines, materialize(split_offsets), split_key, "inner").select(
        (col("position") + col("shift")).alias("line_id"),
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        lit(table_name).alias("table_name"),
        "line",
    )
