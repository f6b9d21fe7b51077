"""Incrementally scan every version of every file for secrets, skipping content already scanned.

Texts are content-addressed by SHA-256 (the `blob` column). A ledger records which rule versions
have run on each blob, along with their findings. A run scans only the missing (blob, rule) pairs,
appends the results, and joins the findings back to every path that references the blob. The ledger
stores offsets, never secret values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridelog.llm.documents import text_or_empty, with_computed
from ridelog.llm.secret_rules import DEFAULT_RULES, SecretRule
from ridelog.llm.spans import sort_spans
from ridelog.llm.tasks import slice_batches
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.sources.files import exists
from ridelog.sources.scratch import materialize, create_scratch_dir
from ridelog.sources.tables import read_parquet

_FINDING_TYPE = pa.struct({"rule": pa.int64(), "start": pa.int64(), "end": pa.int64()})
_LEDGER_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rules": pa.list_(pa.int64()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


def scan_secrets(
    versions_df: DataFrame,
    ledger_dir: str | None = None,
    *,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the `path_columns`, `blob` and secret `spans` for each row of `versions_df`.

    Each input row is one file version: its `text` and identifying columns, such as a path and a
    commit. Spans are sorted by start offset, then by the order of `rules`. Reuse `ledger_dir` to
    scan only new texts and changed rules; if omitted, a temporary ledger is used for this run.
    Ledger rows are independent, so interrupted or concurrent runs leave the ledger consistent.

    Null text is treated as empty. Null and duplicate paths are preserved, with one output row per
    input row. Empty input returns an empty result, and extra columns are ignored.
    """
    spark = versions_df.sparkSession
    ledger_dir = ledger_dir or create_scratch_dir(spark)
    rule_versions = lit([rule.version for rule in rules]).cast("array<long>")
    texts_df = with_computed(
        versions_df.select(
            struct(*path_columns).alias("path"), text_or_empty().alias("text")
        ),
        blob=unhex(sha2("text", 256)),
    )
    paths_df = materialize(texts_df.drop("text"))
    blobs_df = materialize(
        _get_pending_rules(paths_df, read_ledger(spark, ledger_dir), rule_versions)
    )
    if not blobs_df.where(size("due") > 0).isEmpty():
        pending_df = _get_pending_texts(texts_df.drop("path"), blobs_df, rule_versions)
        scanned_df = pending_df.mapInArrow(
            partial(_scan, rules), from_arrow_schema(_LEDGER_SCHEMA)
        )
        scanned_df.write.mode("append").parquet(ledger_dir)

    findings_df = materialize(
        _get_current_findings(read_ledger(spark, ledger_dir), rule_versions)
    )
    spans = sort_spans(coalesce("findings", array()), [rule.kind for rule in rules])
    # Both sides are materialized, so Spark can broadcast the findings or split skewed partitions.
    return paths_df.join(findings_df, "blob", "left").select(
        "path.*", F.hex("blob").alias("blob"), spans.alias("spans")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with the `rules` versions run and their `findings`."""
    paths = [ledger_dir] if exists(spark, ledger_dir) else []
    return read_parquet(spark, from_arrow_schema(_LEDGER_SCHEMA), paths)


def _get_pending_rules(
    paths_df: DataFrame, ledger_df: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return each referenced blob's number of `copies` and its pending rule versions (`due`)."""
    references_df = paths_df.select("blob", lit(1).alias("copies"))
    applied = flatten(collect_list("rules"))
    return (
        references_df.unionByName(
            ledger_df.select("blob", "rules"), allowMissingColumns=True
        )
        .groupBy("blob")
        .agg(
            count("copies").alias("copies"),
            array_except(rule_versions, applied).alias("due"),
        )
        .where(col("copies") > 0)
    )


def _get_pending_texts(
    texts_df: DataFrame, blobs_df: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return one text for each blob with pending rules (`due`).

    Most texts are either fully scanned or entirely new. Bloom filters drop the former and pass the
    latter through without a shuffle, so only duplicates, partially scanned blobs and false
    positives are shuffled.
    """
    pending_df = blobs_df.where(size("due") > 0)
    texts_df = BroadcastBloomFilter.of(pending_df, ["blob"]).passing(texts_df)
    seen_filter = BroadcastBloomFilter.of(
        blobs_df.where((col("copies") > 1) | (col("due") != rule_versions)), ["blob"]
    )
    new_df = seen_filter.stopped(texts_df).withColumn("due", rule_versions)
    deduplicated_df = (
        seen_filter.passing(texts_df)
        .dropDuplicates(["blob"])
        .join(pending_df.drop("copies"), "blob")
    )
    return new_df.unionByName(deduplicated_df)


def _scan(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan texts into ledger rows. A combined hint regex lets most texts skip the full rules."""
    rules_by_version = {rule.version: rule for rule in rules}
    prefilter = "|".join(f"(?:{rule.hint or rule.pattern})" for rule in rules)
    for batch in slice_batches(batches):
        findings = [[] for _ in range(len(batch))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], prefilter)
        ).tolist():
            text = batch["text"][row].as_py()
            for version in batch["due"][row].as_py():
                findings[row] += [
                    (version, *span) for span in rules_by_version[version].spans(text)
                ]
        columns = [
            batch["blob"],
            batch["due"],
            pa.array(findings, pa.list_(_FINDING_TYPE)),
        ]
        yield pa.record_batch(columns, schema=_LEDGER_SCHEMA)


def _get_current_findings(ledger_df: DataFrame, rule_versions: Column) -> DataFrame:
    """Return the findings of the current rule versions for each blob that contains a secret."""
    rank = (array_position(rule_versions, col("rule")) - 1).cast("int")
    return (
        ledger_df.select("blob", inline("findings"))
        .where(rank >= 0)
        .groupBy("blob")
        .agg(collect_set(struct("start", rank.alias("rank"), "end")).alias("findings"))
    )
