"""Grade document toxicity using ordinal regression on word and stem features."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    split,
    try_divide,
    when,
    xxhash64,
)

from ridelog.llm.ordinal import fit_cumulative_link
from ridelog.llm.tasks import flat_map_texts
from ridelog.sources.scratch import materialize

_WORD = re.compile(r"\w{1,40}")
_STEM_LENGTHS = (4, 6)

# Critical value of the likelihood ratio statistic at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# A term is offending if at least this fraction of the examples containing it have the top grade.
_OFFENDING_SHARE = 0.9


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: term weights shared by all grades and thresholds between adjacent grades."""

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]


def train_severity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    split_top_grade: int = 1,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.3,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model on the documents with an integer `grade` in `labels_df`; higher is more toxic.

    At most `max_examples` documents are sampled. Spark selects the `max_terms` terms that best
    separate the higher grades from the lowest, which caps the binary features per example.

    Binary labels carry no severity information. `split_top_grade` splits the highest grade into
    at most that many grades, based on the number of offending terms in each document.

    Labels with a null id or grade are ignored, and the highest grade is used for duplicate ids.
    Examples are deduplicated by text and grade. With fewer than two distinct grades, the model
    always predicts the only grade, or 0 if there is none.
    """
    labels_by_doc = labels_df.select("doc_id", "grade").dropna().groupBy("doc_id")
    matched_labels_df = labels_by_doc.agg(F.max("grade").alias("grade")).join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = matched_labels_df.orderBy(xxhash64(lit(seed), "doc_id")).limit(
        max_examples
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    deduplicated_df = texts_df.groupBy("doc_id", "grade").agg(
        F.max("text").alias("text")
    )
    examples_df = materialize(deduplicated_df.drop("doc_id").distinct())

    grade_counts = dict(examples_df.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel({}, [], list(grade_counts) or [0])
    terms = _select_discriminative_terms(examples_df, grade_counts, max_terms)
    grades, rows, features = _sparse_matrix(examples_df, terms)
    if split_top_grade > 1:
        grades = _split_top_grade(grades, rows, features, split_top_grade)
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        rows, features, ranks, len(terms), penalty
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, thresholds.tolist(), levels.tolist())


def grade_toxicity(docs_df: DataFrame, model: SeverityModel) -> DataFrame:
    """Return `doc_id`, `toxic`, `p_toxic`, the median `grade` and `expected_severity` per row.

    `p_toxic` is the probability of any grade above the lowest, and `toxic` is true if it exceeds
    0.5. Texts are not truncated. Null text is treated as empty, and null and duplicate ids are
    preserved. Empty input returns an empty result, and extra columns are ignored.
    """
    weights = model.weights

    def score_text(text: str) -> list[tuple[float]]:
        return [
            (
                sum(
                    weights[term]
                    for term in sorted(_extract_terms(text) & weights.keys())
                ),
            )
        ]

    scored_df = flat_map_texts(
        docs_df.select("doc_id", "text"), "score double", lambda: score_text
    )
    probabilities = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ]
    deltas = np.diff(model.grades).tolist()

    def compute_grade(exceedances: list[Column]) -> Column:
        return sum(
            (p * delta for p, delta in zip(exceedances, deltas)), lit(model.grades[0])
        )

    p_toxic = probabilities[0] if probabilities else lit(float(model.grades[0] > 0))
    return scored_df.select(
        "doc_id",
        (p_toxic > 0.5).alias("toxic"),
        p_toxic.alias("p_toxic"),
        compute_grade([(p > 0.5).cast("int") for p in probabilities]).alias("grade"),
        compute_grade(probabilities).cast("double").alias("expected_severity"),
    )


def _extract_terms(text: str) -> set[str]:
    """Return the lowercased words in `text`, plus prefix stems to match inflected forms."""
    words = set(_WORD.findall(text.lower()))
    return words | {
        word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) > n
    }


def _select_discriminative_terms(
    examples_df: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> list[str]:
    """Select the terms most associated with grades above the lowest, by likelihood ratio test."""
    n_total = sum(grade_counts.values())
    n_toxic = n_total - grade_counts[min(grade_counts)]
    terms_df = flat_map_texts(
        examples_df, "terms string", lambda: lambda t: [(" ".join(_extract_terms(t)),)]
    )
    counts_df = (
        terms_df.select("grade", explode(split("terms", " ")).alias("term"))
        .groupBy("term")
        .agg(
            count_if(col("grade") > min(grade_counts)).alias("toxic"),
            count("*").alias("all"),
        )
    )
    toxic_freq = col("toxic")
    doc_freq = col("all")
    base_rate = n_toxic / n_total

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    g_statistic = sum(
        g_test_term(positives, size * base_rate)
        + g_test_term(size - positives, size * (1 - base_rate))
        for positives, size in [
            (toxic_freq, doc_freq),
            (n_toxic - toxic_freq, n_total - doc_freq),
        ]
    )
    significant_df = counts_df.filter(
        (toxic_freq > doc_freq * base_rate) & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    return [
        row.term
        for row in significant_df.orderBy(g_statistic.desc(), "term").take(max_terms)
    ]


def _split_top_grade(
    grades: np.ndarray, rows: np.ndarray, features: np.ndarray, n_bins: int
) -> np.ndarray:
    """Split the top grade into quantile bins by each example's number of offending terms."""
    is_top_grade = grades == grades.max()
    is_offending = np.bincount(
        features, is_top_grade[rows]
    ) >= _OFFENDING_SHARE * np.bincount(features)
    offending_counts = np.bincount(rows, is_offending[features], len(grades))
    bin_edges = np.unique(
        np.quantile(offending_counts[is_top_grade], np.arange(1, n_bins) / n_bins)
    )
    return grades + is_top_grade * np.searchsorted(bin_edges, offending_counts)


def _sparse_matrix(
    examples_df: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grades and the COO row and column indices of the binary document-term matrix."""

    def make_vectorizer() -> Callable[[str], list[tuple[list[int]]]]:
        term_ids = {term: index for index, term in enumerate(terms)}
        return lambda text: [
            (sorted(term_ids[term] for term in _extract_terms(text) & term_ids.keys()),)
        ]

    features_df = flat_map_texts(examples_df, "features array<int>", make_vectorizer)
    grades, features = zip(*sorted(features_df.select("grade", "features").collect()))
    rows = np.repeat(np.arange(len(grades)), [len(indices) for indices in features])
    return (
        np.array(grades),
        rows,
        np.array([i for indices in features for i in indices], np.int64),
    )
