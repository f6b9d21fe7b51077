"""The ordinal model recovers known parameters and predicts toxicity grades for held-out documents."""

from random import Random

import numpy as np
import pytest

from ridelog.llm.ordinal import fit_cumulative_link
from ridelog.llm.toxicity import grade_toxicity, train_severity_model
from ridelog.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.tables import collect_rows

# Nonsense placeholders for abusive terms, ordered from mild to severe.
TOXIC_STEMS = ["", "grumbl", "snarkl", "vexorr"]
TOXICITY_LEVELS = [Random(n).choice([0, 0, 0, 1, 2, 3]) for n in range(600)]
ROWS = make_document_rows(
    f"{generate_text(n, 40)} "
    + " ".join(stem + "aeiou"[n % 5] for stem in TOXIC_STEMS[1 : grade + 1])
    for n, grade in enumerate(TOXICITY_LEVELS)
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 1.0, 0.0, 3.0]
    thresholds = [1.0, 2.5, 4.0]
    features = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), grades, 4, penalty=0.0)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_grades_for_held_out_documents(spark):
    edge_case_labels = [(None, 3), (-1, 0), (-5, 0), (-6, None), (0, 0), (10**6, 2)]
    long_toxic_row = (
        700,
        f"{generate_text('filler', 20_000)} GRUMBLY snarkling vexorrs",
        "en",
        "web",
    )
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_ROWS, long_toxic_row])
    labels_df = labels(spark, [*enumerate(TOXICITY_LEVELS[:400]), *edge_case_labels])
    model = train_severity_model(docs_df, labels_df, max_examples=300)
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)

    predictions = grade_toxicity(docs_df, model).collect()
    assert len(predictions) == len(ROWS) + len(EDGE_CASE_ROWS) + 1
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert (
        np.mean(
            [predictions_by_id[n].grade == TOXICITY_LEVELS[n] for n in range(400, 600)]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                abs(predictions_by_id[n].expected_severity - TOXICITY_LEVELS[n])
                for n in range(400, 600)
            ]
        )
        < 0.1
    )
    assert predictions_by_id[700].grade == 3
    assert not any(predictions_by_id[row[0]].toxic for row in EDGE_CASE_ROWS)


def test_splits_binary_labels_into_grades(spark):
    docs_df = documents(spark, ROWS)
    binary_labels_df = labels(
        spark, [(n, min(grade, 1)) for n, grade in enumerate(TOXICITY_LEVELS[:400])]
    )
    model = train_severity_model(docs_df, binary_labels_df, split_top_grade=3)
    severity_by_id = dict(
        collect_rows(
            grade_toxicity(docs_df, model).select("doc_id", "expected_severity")
        )
    )
    means = [
        np.mean([severity_by_id[n] for n in range(400, 600) if TOXICITY_LEVELS[n] == g])
        for g in range(4)
    ]
    assert means[0] < 0.1 and 0.9 < means[1] < means[3] - 0.5


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_predicts_non_toxic_when_trained_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    predictions = collect_rows(
        grade_toxicity(docs_df, train_severity_model(docs_df, labels(spark, [])))
    )
    assert [row[1:] for row in predictions] == [(False, 0.0, 0, 0.0)] * len(rows)
