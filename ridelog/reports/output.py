"""Write the side outputs of report calls: statuses and additional result sets."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridelog.messages import Status
from ridelog.sources.scratch import create_scratch_dir, run_concurrently
from ridelog.sources.tables import read_parquet, create_small_dataframe, write_parquet

log = logging.getLogger(__name__)


def write_result_sets(
    spark: SparkSession, output_dir: str | None, **result_sets: DataFrame
) -> dict[str, DataFrame]:
    """Write each result set to a new directory `<output_dir>/<name>` and read it back.

    Without `output_dir`, they go to a scratch directory that lasts until the application ends.
    """
    target_dir = output_dir or create_scratch_dir(spark)
    paths = {name: f"{target_dir}/{name}" for name in result_sets}
    run_concurrently(
        spark,
        [partial(write_parquet, df, paths[name]) for name, df in result_sets.items()],
    )
    log.info("wrote %s", ", ".join(paths.values()))
    return {
        name: read_parquet(spark, df.schema, [paths[name]])
        for name, df in result_sets.items()
    }


def report_status(spark: SparkSession, output_dir: str | None, status: Status) -> None:
    """Log a single call's status and, if `output_dir` is set, write it to `<output_dir>/status`."""
    log.log(logging.WARNING if status[0] < 0 else logging.INFO, "%d %s", *status)
    if output_dir:
        status_df = create_small_dataframe(
            spark, [status], "return_code int, message string"
        )
        write_result_sets(spark, output_dir, status=status_df)
