"""Run pipeline steps over a corpus sequentially, materializing the output of each step."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64
from pyspark.sql.types import StructType

from ridelog.sources.files import VersionLog
from ridelog.sources.scratch import materialize_and_clean_up, scratch_scope
from ridelog.sources.tables import read_parquet, write_parquet

Step = tuple[str, Callable[[DataFrame], DataFrame]]


def run_steps(docs_df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Return the final step's output, deleting each intermediate once the next is written."""
    if not steps:
        return docs_df
    *prior_steps, (_, last_step) = steps
    return materialize_and_clean_up(
        docs_df.sparkSession, lambda: last_step(run_steps(docs_df, prior_steps))
    )


def resume_steps(docs_df: DataFrame, steps: Sequence[Step], work_dir: str) -> DataFrame:
    """Return the final step's output, checkpointing to `work_dir` and skipping completed steps.

    Checkpoints are keyed by the content of `docs_df` and the names of the steps run so far, so an
    identical copy of the corpus resumes and a modified corpus starts over. Rename a step when its
    settings change to invalidate its checkpoint. An interrupted step is rerun from scratch.
    """
    spark = docs_df.sparkSession
    checkpoint_dir = f"{work_dir}/{_content_fingerprint(docs_df)}"
    for name, step in steps:
        checkpoint_dir = f"{checkpoint_dir}/{name}"
        version_log = VersionLog(spark, checkpoint_dir)
        if not version_log.latest():
            with scratch_scope(spark):
                result_df, part = step(docs_df), f"rows-{uuid4().hex}"
                write_parquet(result_df, f"{checkpoint_dir}/{part}")
            version_log.publish(
                1, {"part": part, "schema": result_df.schema.jsonValue()}
            )
        manifest = version_log.read(1)
        schema = StructType.fromJson(manifest["schema"])
        docs_df = read_parquet(spark, schema, [f"{checkpoint_dir}/{manifest['part']}"])
    return docs_df


def _content_fingerprint(docs_df: DataFrame) -> str:
    """Return the row count and a checksum of all columns, regardless of row order or file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)").alias("hash")
    count, checksum = docs_df.select(row_hash).agg(F.count("*"), F.sum("hash")).first()
    return f"{count}-{int(checksum or 0) % 2**64:016x}"
