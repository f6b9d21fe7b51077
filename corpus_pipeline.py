"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. See the operators in `ridelog.llm` for how null and
duplicate ids, duplicate rows, empty tables and extra columns are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ridelog.llm.documents import WORD, read_corpus_table, with_computed
from ridelog.llm.lines import apply_bitmaps, build_keep_bitmaps
from ridelog.llm.mixing import cyclic_weights, mix_sources
from ridelog.llm.near_duplicates import drop_near_duplicates
from ridelog.llm.quality import filter_by_quality
from ridelog.llm.queries import SOURCE_WEIGHTS, packed_tokens
from ridelog.llm.stages import resume_steps, run_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical for their language."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many documents, and drop documents left with no words as a result."""
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    should_keep = (col("n_dropped") == 0) | col("doc.text").rlike(WORD)
    filtered = with_computed(cleaned, stays=should_keep).filter("stays").select("doc.*")
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including upsampled copies, into sequences of 2,048 tokens.

    Each segment retains its token `ids`, so `assemble_sequences` needs no other input.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, writing each stage as Parquet.

    By default, outputs go to the shared directory, which holds at most two at a time. If `work_dir`
    is set, all outputs are kept there and an interrupted run resumes at its first incomplete stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return resume_steps(docs, steps, work_dir) if work_dir else run_steps(docs, steps)
