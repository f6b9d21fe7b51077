"""Detect PII with weak supervision, using only DataFrame functions.

High-recall patterns generate candidate spans. Five labelers vote on each candidate: two use
patterns, one uses a gazetteer and two use the preceding words. Spark counts each combination of
votes and features across the corpus. Expectation-maximisation estimates each labeler's reliability
from that small table, and the resulting probabilistic labels train a span classifier, which is
applied as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from ridelog.llm.documents import text_or_empty, with_computed
from ridelog.llm.pii_kinds import (
    CORE_KINDS,
    IMPERSONAL_CUES,
    KINDS,
    PLACEHOLDERS,
    PiiKind,
)
from ridelog.llm.spans import sort_spans
from ridelog.llm.weak_labels import (
    posterior_probabilities,
    estimate_reliabilities,
    fit_logistic,
)
from ridelog.sources.scratch import materialize

LABELERS = ("format", "placeholder", "gazetteer", "cue", "impersonal")

_SPAN_FEATURES = ("rank", "size_class", "lead")
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with estimated labeler reliabilities and one-hot feature weights."""

    reliabilities: dict[str, float]
    weights: dict[tuple[str, int], float]

    def accepts(self) -> Column:
        """Return whether a candidate's predicted probability of being PII exceeds 0.5."""
        terms = (
            when(col(feature) == value, weight).otherwise(0.0)
            for (feature, value), weight in self.weights.items()
        )
        return sum(terms, lit(0.0)) > 0


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with spans sorted by start and then by kind.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always
    reported. The classifier, trained on `docs` by default, detects the other kinds and reports
    malformed candidates of those four as `likely_card` and so on.

    Null text is treated as empty and has no spans. Null and duplicate ids are passed through, with
    one result per input row. Empty input produces an empty result, and extra columns are ignored.
    """
    candidates = label_candidates(docs)
    classifier = classifier or train_span_classifier(candidates)

    is_core = col("rank") < len(CORE_KINDS)
    is_valid_core = is_core & (col("format") > 0)
    rank = when(is_core & ~is_valid_core, col("rank") + len(KINDS)).otherwise(
        col("rank")
    )
    kind_names = [
        *(kind.name for kind in KINDS),
        *(f"likely_{kind.name}" for kind in CORE_KINDS),
    ]

    offset_window = Window.partitionBy("row", "rank").orderBy("index")
    with_offsets = candidates.repartition("row").withColumn(
        "end", F.sum(col("gap") + col("length")).over(offset_window)
    )
    span = struct(
        (col("end") - col("length")).alias("start"), rank.alias("rank"), "end"
    )
    is_pii = isnotnull("rank") & (is_valid_core | classifier.accepts())
    return (
        with_offsets.select("row", "doc_id", when(is_pii, span).alias("span"))
        .groupBy("row", "doc_id")
        .agg(sort_spans(collect_list("span"), kind_names).alias("spans"))
        .drop("row")
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate spans and return their labeler votes and features, without the text.

    A document with no candidates yields one row with a null `rank`.
    """
    df = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    hints = list(dict.fromkeys(kind.hint for kind in KINDS))
    df = with_computed(df, hinted=array(*map(col("text").rlike, hints)))

    def extract_values(kind: PiiKind) -> Column:
        values = regexp_extract_all("text", lit(kind.pattern), 0)
        return when(col("hinted")[hints.index(kind.hint)], values)

    df = with_computed(df, values=array(*map(extract_values, KINDS)))

    def build_matches(rank: int, kind: PiiKind) -> Column:
        """Pair each match with its left context, taken from the text since the previous match."""
        values = col("values")[rank]
        gaps = F.slice(split("text", kind.pattern), 1, size(values))

        def to_match_struct(gap: Column, index: Column) -> Column:
            return struct(
                lit(rank).alias("rank"),
                index.alias("index"),
                values[index].alias("value"),
                length(gap).alias("gap"),
                right(gap, lit(_CONTEXT_CHARACTERS)).alias("before"),
            )

        return when(size(values) > 0, transform(gaps, to_match_struct)).otherwise(
            array()
        )

    matches = concat(*[build_matches(rank, kind) for rank, kind in enumerate(KINDS)])
    candidates = df.select("row", "doc_id", inline_outer(matches))
    labeled = candidates.withColumns(
        {"length": length("value"), **_labeler_votes(), **_span_features()}
    )
    return materialize(labeled.drop("value", "before"))


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on all labeled candidates.

    Only the count of each feature combination is collected, which is under 20,000 rows for any
    corpus. Counts are log-scaled so that heavily duplicated junk does not outweigh rare kinds.
    """
    features = [*LABELERS, *_SPAN_FEATURES]
    count_rows = (
        candidates.filter(isnotnull("rank")).groupBy(*features).count().collect()
    )
    table = np.array(sorted(count_rows), np.int64).reshape(-1, len(features) + 1)
    votes = table[:, : len(LABELERS)]
    counts = table[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)

    categories = [
        (index, value)
        for index, column in enumerate(table.T[:-1])
        for value in np.unique(column)
    ]
    feature_indices, values = np.array(categories, np.int64).reshape(-1, 2).T
    one_hot = (table[:, feature_indices] == values).astype(float)
    weights = fit_logistic(
        one_hot, posterior_probabilities(votes, reliabilities), np.log2(1 + counts)
    )
    weight_keys = [(features[index], int(value)) for index, value in categories]
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(weight_keys, weights.tolist())),
    )


def _by_kind(build_check: Callable[[PiiKind], Column | None]) -> Column:
    """Apply the check for each candidate's kind, returning null if that kind has no check."""
    checks = {rank: build_check(kind) for rank, kind in enumerate(KINDS)}
    return coalesce(
        *[
            when(col("rank") == rank, check)
            for rank, check in checks.items()
            if check is not None
        ]
    )


def _follows_cue(cues: str) -> Column:
    """Return whether any of the three words preceding a candidate is a cue."""
    up_to_two_words = r"(?:\P{L}++\p{L}++){0,2}\P{L}*+"
    return col("before").rlike(rf"(?iu)(?<!\p{{L}}){cues}{up_to_two_words}\z")


def _labeler_votes() -> dict[str, Column]:
    value = col("value")
    is_valid = _by_kind(lambda kind: kind.is_valid and kind.is_valid(value))
    in_gazetteer = _by_kind(lambda kind: kind.listed and value.rlike(kind.listed))
    return {
        "format": coalesce(2 * is_valid.cast("int") - 1, lit(0)),
        "placeholder": when(value.rlike(PLACEHOLDERS), -1).otherwise(0),
        "gazetteer": when(in_gazetteer, 1).otherwise(0),
        "cue": when(_by_kind(lambda kind: _follows_cue(kind.cues)), 1).otherwise(0),
        "impersonal": when(_follows_cue(IMPERSONAL_CUES), -1).otherwise(0),
    }


def _span_features() -> dict[str, Column]:
    """Build the classifier features other than votes: span length bucket and left context type."""
    left_context = col("before")
    is_sentence_start = left_context.rlike(r"(?:\A|[.!?] |\n)\z")
    is_field_value = left_context.rlike(r"[:=] ?\z")
    return {
        "size_class": least(floor(log2(length("value"))), lit(6)).cast("int"),
        "lead": when(is_sentence_start, 1).when(is_field_value, 2).otherwise(0),
    }
