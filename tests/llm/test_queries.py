"""With production settings, the jobs return a result for every row and match the ground-truth labels."""

import numpy as np
import pandas as pd
import pytest

from ridelog.cli import get_module_jobs, main
from ridelog.llm import queries


@pytest.fixture(scope="module")
def labels(small_dir):
    return pd.read_parquet(f"{small_dir}/labels.parquet")


def test_quality_keeps_good_documents_and_drops_junk(spark, small_dir, labels):
    quality_pdf = queries.quality_rules(spark, small_dir).toPandas().merge(labels)
    quality_pdf = quality_pdf[~quality_pdf.base_failed]
    assert (quality_pdf.quality == 0).sum() > 10
    assert (quality_pdf.kept == (quality_pdf.quality == 1)).mean() >= 0.995


def test_toxicity_on_held_out_labels(spark, small_dir, labels, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    is_held_out = labels.doc_id % 4 == 0
    labels[~is_held_out].to_parquet(tmp_path / "labels.parquet", index=False)
    predictions_pdf = queries.toxicity_grades(spark, str(tmp_path)).toPandas()
    eval_pdf = predictions_pdf.merge(
        labels[is_held_out], on="doc_id", suffixes=("", "_label")
    )
    assert len(eval_pdf) == is_held_out.sum()
    assert eval_pdf.toxic[eval_pdf.toxic_label == 1].mean() >= 0.7
    assert eval_pdf.toxic[eval_pdf.toxic_label == 0].mean() <= 0.03


def test_vector_search_recall_over_all_queries(spark, small_dir):
    embeddings_pdf = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = zip(ids, ids[np.argsort(-scores, axis=1)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in nearest
        if query_id % 20 == 0
        for vec_id in neighbours
    }
    actual = (
        queries.vector_search(spark, small_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "job", ["source_mix", "personal_data", "token_counts", "secret_scan"]
)
def test_cli_writes_one_row_per_document(spark, tiny_dir, tmp_path, job):
    main(
        [job, tiny_dir, "--output", str(tmp_path / "result")], get_module_jobs(queries)
    )
    input_pdf = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    assert sorted(pd.read_parquet(tmp_path / "result").doc_id) == sorted(
        input_pdf.doc_id
    )
