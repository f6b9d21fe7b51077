"""Entry points that run each operator with production settings on a data directory's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from ridelog.llm.documents import read_corpus_table, text_or_empty
from ridelog.llm.lines import apply_bitmaps, build_keep_bitmaps
from ridelog.llm.mixing import cyclic_weights, mix_sources
from ridelog.llm.near_duplicates import similarity_classes
from ridelog.llm.neighbours import nearest_neighbours
from ridelog.llm.packing import tokenize_into_pieces, pack_pieces
from ridelog.llm.pii import find_personal_data
from ridelog.llm.pii_kinds import CORE_KINDS
from ridelog.llm.quality import assess_quality
from ridelog.llm.secret_rules import CORE_RULES
from ridelog.llm.secrets import scan_secrets
from ridelog.llm.spans import span_report
from ridelog.llm.tokens import count_tokens
from ridelog.llm.toxicity import grade_toxicity, train_severity_model
from ridelog.llm.vocabularies import vocabulary_path

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_LIMIT = 4096
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"

_log = logging.getLogger(__name__)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights 5, 2, 1 and max 3 epochs."""
    return mix_sources(
        read_corpus_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).ledger()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the core kinds, plus all spans."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir))
    return pii_df.select(
        "doc_id", *span_report("spans", [kind.name for kind in CORE_KINDS])
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return similarity_classes(read_corpus_table(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context limit."""
    vocabulary_file = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(read_corpus_table(spark, data_dir), vocabulary_file)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return assess_quality(read_corpus_table(spark, data_dir))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_plan(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces of `docs_df`, with checksums in place of token ids."""
    return pack_pieces(_checksummed_pieces(docs_df, tokenizer_dir).drop("ids"))


def packed_tokens(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces of `docs_df` with checksums and `ids`, for `assemble_sequences`."""
    return pack_pieces(_checksummed_pieces(docs_df, tokenizer_dir))


def _checksummed_pieces(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    pieces_df = tokenize_into_pieces(
        docs_df, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )
    _log.info("recall against brute force: %.3f", result.recall)
    return result.rows


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secrets per document: counts and a digest for the core kinds, plus all spans."""
    secrets_df = scan_secrets(read_corpus_table(spark, data_dir), ledger_dir)
    return secrets_df.select(
        "doc_id", *span_report("spans", [rule.kind for rule in CORE_RULES])
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's severity from 0 to 3 with a model trained on binary toxicity labels."""
    docs_df = read_corpus_table(spark, data_dir)
    raw_labels_df = read_corpus_table(spark, data_dir, "labels")
    labels_df = raw_labels_df.select("doc_id", col("toxic").cast("int").alias("grade"))
    return grade_toxicity(
        docs_df, train_severity_model(docs_df, labels_df, split_top_grade=3)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document total and dropped line counts and a digest of the deduplicated text."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    digest = sha2(text_or_empty("doc.text"), 256).alias("kept_sha256")
    deduplicated_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    return deduplicated_df.select("doc.doc_id", "n_lines", "n_dropped", digest)
