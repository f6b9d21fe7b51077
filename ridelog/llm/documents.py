"""Shared helpers for tokenizing text, keying documents and joining per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from ridelog.operators.joins import join_on
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.operators.skew import estimate_input_bytes
from ridelog.sources.files import literal_path
from ridelog.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all rows and columns of a corpus table.

    Parquet row groups are not splittable, so repartition if most cores would otherwise be idle.
    """
    df = spark.read.parquet(literal_path(table_path(data_dir, name)))
    n_cores = spark.sparkContext.defaultParallelism
    n_row_groups = max(
        len(df.inputFiles()), estimate_input_bytes(df) // _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if 4 * n_row_groups <= n_cores else df


def text_or_empty(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def words_of(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def row_struct() -> Column:
    """Pack all input columns into a `doc` struct to avoid collisions with intermediate columns."""
    return struct("*").alias("doc")


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a plain alias into the filters and lambdas that use it, which would
    tokenize a text again for each of its words. A generator acts as an optimization barrier.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased))))


def split_by_verdict(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents, packed as `doc`, using a Bloom filter on the keys of `results`.

    `results` must be materialized and have at most one row per document key. The first output
    holds all matching documents plus a few false positives, left-joined to `results`. The second
    holds only unmatched documents, and its text is not shuffled.
    """
    keyed = docs.select(row_struct(), *document_key())
    bloom_filter = BroadcastBloomFilter.of(results, DOCUMENT_KEY)
    # A hash join on the narrow results avoids sorting the text and gives the same plan at any size.
    build_side = results.hint("shuffle_hash")
    joined = join_on(
        bloom_filter.passing(keyed), build_side, DOCUMENT_KEY, "left", null_safe=True
    )
    return joined, bloom_filter.stopped(keyed)
