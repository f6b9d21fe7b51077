"""Feed a stream into the store, each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ridelog.model import Changes, Edit
from ridelog.operators.joins import lookup_join, filter_by_range
from ridelog.sources.scratch import materialize, scratch_scope
from ridelog.sources.tables import create_small_dataframe
from ridelog.store import Store


def run_stream(
    stream: DataFrame,
    store: Store,
    handle: Callable[[Store, DataFrame], Changes],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Commit `handle(store, batch)` for each micro-batch of a stream.

    Returns once the files that have arrived are worked off, or with `every`, an interval such
    as `30 seconds`, keeps looking for more. Spark repeats a batch that a stop interrupted; the
    store knows the last batch that it committed and skips it.
    """
    name = handle.__name__

    def commit(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Even a repeated batch has to be read, or Spark's own state would miss its update.
            rows = materialize(batch, reader=store.spark)
            store.run_once(name, lambda _: handle(store, rows), step=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(name))
        .foreachBatch(commit)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # If no file has arrived yet, an empty step before the first batch creates the job's tables.
    store.run_once(
        name,
        lambda _: handle(store, create_small_dataframe(store.spark, [], stream.schema)),
        -1,
    )


def filter_unprocessed(store: Store, requests: DataFrame, *logs: str) -> DataFrame:
    """The distinct requests whose `seq` is in none of the named tables.

    The batch's range of seqs is pushed into the scans, so older files are skipped.
    """
    fresh = requests.distinct()
    for name in logs:
        if name in store:
            fresh = fresh.join(
                filter_by_range(store.read(name), requests, "seq"), "seq", "left_anti"
            )
    return fresh


def union_with_stored(
    store: Store, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """New rows together with the rows that the table `name` already holds for their keys."""
    if name not in store:
        return rows
    touched = rows.select(*keys).distinct()
    nearby = filter_by_range(store.read(name), rows, *keys)
    earlier = lookup_join(nearby, touched, keys, "left_semi", null_safe=True)
    return rows.unionByName(materialize(earlier), allowMissingColumns=True)


def upsert(rows: DataFrame, keys: Sequence[str]) -> Edit:
    """The edit that stores rows, one per key, in place of whatever their keys held."""
    return Edit(add=rows, remove=rows.select(*keys))
