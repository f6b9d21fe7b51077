"""Deduplicate lines shared by many documents by sorting line hashes instead of text.

Hashes are range-partitioned with document and position as secondary keys, so a line that appears
in every document is spread across many tasks. Each task streams its sorted rows, and the first
document in a run of equal hashes keeps the line. The result is a run-length encoded bitmap of the
lines to keep in each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from ridelog.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    split_by_verdict,
    text_or_empty,
    with_computed,
)
from ridelog.llm.tasks import flat_map_texts
from ridelog.operators.joins import lookup_join
from ridelog.sources.scratch import materialize, materialize_and_clean_up


def build_keep_bitmaps(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the key, `n_dropped` and runs of lines to `keep` for each document with dropped lines.

    Text is split on line feeds, and lines are compared ignoring surrounding ASCII whitespace and
    ASCII case. A line of at least `min_length` code points that appears in at least
    `min_documents` documents is kept only in the one with the largest `doc_id`, which retains
    every occurrence.

    Rows with the same ID count as one document, as do all rows with a null ID, which ranks lowest.
    Null or empty text is one empty line. Empty input yields no bitmaps. Extra columns are ignored.
    """
    return materialize_and_clean_up(
        docs.sparkSession, partial(_compute_bitmaps, docs, min_length, min_documents)
    )


def _compute_bitmaps(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    line_hashes = flat_map_texts(
        docs.select(*document_key(), "text"),
        "line_hash binary, position int, n_lines int",
        lambda: partial(_hash_lines, min_length=min_length),
    )
    order = [col("line_hash"), desc_nulls_last("doc_id"), col("position")]
    # Use a unique row ID as the last partition key so heavily duplicated rows cannot cause skew.
    numbered = materialize(line_hashes.withColumn("row", monotonically_increasing_id()))
    sorted_df = (
        numbered.repartitionByRange(*order, "row")
        .sortWithinPartitions(*order)
        .drop("row")
    )
    schema = sorted_df.withColumn("open", lit(True)).schema
    candidates = materialize(
        sorted_df.mapInArrow(partial(_stream_runs, min_documents), schema)
    )

    dropped_lines = candidates.filter(~col("open")).unionByName(
        _resolve_open_runs(candidates.filter("open"), min_documents)
    )
    dropped_by_doc = dropped_lines.groupBy(*DOCUMENT_KEY, "n_lines").agg(
        sort_array(collect_set("position")).alias("lost")
    )
    keep_runs = _runs_between(col("lost"), col("n_lines")).alias("keep")
    return dropped_by_doc.select(
        *DOCUMENT_KEY, size("lost").alias("n_dropped"), keep_runs
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as `doc` without its dropped lines, plus original `n_lines` and `n_dropped`."""
    joined, unmatched = split_by_verdict(docs, bitmaps)
    text = text_or_empty("doc.text")
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    line_slices = transform(
        "keep", lambda run: F.slice("lines", run["start"] + 1, run["length"])
    )
    filtered_text = coalesce(array_join(flatten(line_slices), "\n"), "doc.text")
    filtered_docs = with_computed(joined, lines=split(text, "\n")).select(
        col("doc").withField("text", filtered_text).alias("doc"),
        size("lines").cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).cast("long").alias("n_dropped"),
    )
    return filtered_docs.union(unmatched.select("doc", n_lines, lit(0)))


def drop_shared_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the lines dropped by `build_keep_bitmaps`, preserving all rows and columns."""
    bitmaps = build_keep_bitmaps(
        docs, min_length=min_length, min_documents=min_documents
    )
    return apply_bitmaps(docs, bitmaps).select("doc.*")


def _hash_lines(text: str, min_length: int) -> Iterator[tuple[bytes, int, int]]:
    lines = text.split("\n")
    for position, line in enumerate(lines):
        key = line.strip(" \t\v\f\r")
        if len(key) >= min_length:
            yield xxhash.xxh3_128_digest(key.encode().lower()), position, len(lines)


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous value, treating nulls as equal."""
    codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0


def _stream_runs(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted batch's rows to drop, plus runs that may span batches, flagged `open`."""
    for batch in filter(len, batches):
        is_new_hash = _change_mask(batch["line_hash"])
        run_ids = np.cumsum(is_new_hash) - 1
        is_new_doc = is_new_hash | _change_mask(batch["doc_id"])
        doc_indices = np.cumsum(is_new_doc)
        is_shared = np.bincount(run_ids[is_new_doc])[run_ids] >= min_documents
        is_dup = doc_indices > doc_indices[is_new_hash][run_ids]
        is_open = (run_ids == 0) | (run_ids == run_ids[-1])
        yield batch.append_column("open", pa.array(is_open)).filter(
            is_open | is_shared & is_dup
        )


def _resolve_open_runs(df: DataFrame, min_documents: int) -> DataFrame:
    """Aggregate the runs that touch a batch boundary and return their rows to drop."""
    line_docs = df.select("line_hash", "doc_id").distinct()
    owners = (
        line_docs.groupBy("line_hash")
        .agg(F.max("doc_id").alias("owner"), count("*").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    shared_lines = lookup_join(df, materialize(owners), "line_hash", "inner")
    return shared_lines.filter(~col("doc_id").eqNullSafe(col("owner"))).select(
        df.columns
    )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the start and length of each run of lines not in the sorted `dropped_positions`."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda left, right: struct(
            (left + 1).alias("start"), (right - left - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
