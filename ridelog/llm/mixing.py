"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated to sources by weight. A source that would exceed the epoch limit is
capped, and its excess is redistributed by weight until every target is feasible. Each source then
contributes all its documents once per full epoch, plus a seeded sample for the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    try_divide,
    when,
    xxhash64,
)

from ridelog.llm.documents import WORD, text_or_empty, row_struct, words_of
from ridelog.operators.joins import join_on
from ridelog.operators.ordered import OrderedGroups, total
from ridelog.sources.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_BUCKETS = 1024


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key `None` matches the null source."""
    weight = lit(float(default))
    for source, source_weight in weights.items():
        weight = when(col("source").eqNullSafe(source), float(source_weight)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source").cast("int"))
        ranked = OrderedGroups.of(flagged, [], ["unnamed", "source"]).through(
            rank=total(lit(1))
        )
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_index)
        return ranked.rows().select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `plan` holds each source's size, target, full `epochs` and cutoff `cut`."""

    plan: DataFrame
    _docs: DataFrame
    _measured: DataFrame
    _seed: int

    def ledger(self) -> DataFrame:
        """Return each input row's size, source size and target, and sampled words and copies."""
        df = self._with_copies(self._measured, col("size") > 0)
        n_sampled = (col("size") * col("copies")).alias("taken")
        return df.select(
            "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, once per sampled copy."""
        hashed_docs = self._docs.select(
            row_struct(), "source", _sampling_hash(self._seed)
        )
        df = self._with_copies(hashed_docs, text_or_empty("doc.text").rlike(WORD))
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return df.select("doc", repeats).select("doc.*")

    def _with_copies(self, df: DataFrame, has_words: Column) -> DataFrame:
        copies = col("epochs") + (col("draw") < col("cut")).cast("long")
        return _join_source_plan(df, self.plan).withColumn(
            "copies", when(has_words, copies).otherwise(0)
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the word count of `docs` (`doc_id`, `text`, `source`).

    `weight_fn` adds a `weight` column to a DataFrame of `source` and `source_size`. A source's
    sampled word count differs from its target by at most half the words with one sampling hash
    value: one document, or a millionth of a very large source. The result is deterministic for a
    given seed and input, regardless of row order or partitioning.

    Null is treated as a separate source. Texts without words and sources without a positive weight
    are never sampled. Any budget beyond the epoch caps is left unused. Duplicate rows all count
    and are sampled identically. Empty input yields an empty mix. Extra columns are preserved.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs cannot be negative")
    word_count = size(words_of()).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count, _sampling_hash(seed))
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _water_fill(materialize(weight_fn(sources)), budget_share, max_epochs)

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - epochs * col("source_size")
    plan = targets.withColumns(
        {"epochs": epochs, "wanted": remaining_words, "cut": lit(0)}
    )
    for width in (_BUCKETS, 1):
        plan = materialize(_advance_cutoff(doc_sizes, plan, width))
    return MixPlan(plan.drop("wanted"), docs, doc_sizes, seed)


def _sampling_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_BUCKETS**2)).alias("draw")


def _join_source_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the materialized plan. Spark broadcasts it if small, or else splits skewed sources."""
    return join_on(df, plan, ["source"], "inner", null_safe=True)


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute targets by raising the words per unit weight until no more sources hit their cap."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        n_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (n_words * budget_share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            target = least(cap, weight * level).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _advance_cutoff(doc_sizes: DataFrame, plan: DataFrame, width: int) -> DataFrame:
    """Advance each source's cutoff past the buckets that fit in its remaining word budget.

    Each bucket spans `width` hash values. Rows are aggregated per bucket before the shuffle, so
    the window sees at most 1,024 rows per source. When `width` is 1, a bucket is also included
    if more than half of its words fit.
    """
    offset = col("draw") - col("cut")
    in_range = _join_source_plan(doc_sizes, plan).filter(
        offset.between(0, width * _BUCKETS - 1)
    )
    bucket = floor(col("draw") / width).alias("bucket")
    buckets = in_range.groupBy(*plan.columns, bucket).agg(F.sum("size").alias("size"))

    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    required_budget = running_total - col("size") / 2 if width == 1 else running_total
    is_covered = col("covered")
    cutoff_bucket = coalesce(
        F.min(when(~is_covered, col("bucket"))), F.max("bucket") + 1
    )
    allocated = F.sum(when(is_covered, col("size")).otherwise(0))
    return (
        buckets.withColumn("covered", required_budget < col("wanted"))
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            (F.max("wanted") - allocated).alias("wanted"),
            (cutoff_bucket * width).alias("cut"),
        )
    )
