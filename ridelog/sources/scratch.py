"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives
Spark exact size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelog.sources.files import resolve_path
from ridelog.sources.tables import read_parquet, write_parquet

Result = TypeVar("Result")

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelog-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique folder under the scratch root. It is deleted when the application exits."""
    fs, path = resolve_path(spark, f"{_get_scratch_root(spark)}/ridelog-{uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so streams do not accumulate them."""
    scratch_dir = create_scratch_dir(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = resolve_path(spark, scratch_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = _new_table_path(spark)
    write_parquet(rows, path)
    return read_parquet(spark, rows.schema, [path])


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        rows = compute()
        write_parquet(rows, path)
    return read_parquet(spark, rows.schema, [path])


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scope.get() or create_scratch_dir(spark)}/{uuid4().hex}"


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def run_concurrently(
    spark: SparkSession, jobs: list[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so a short one does not leave the cluster idle."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
