"""A vector index round-trips through storage, appends rows idempotently and maintains recall."""

import numpy as np
import pytest

from ridelog.llm.neighbours import search_index
from ridelog.llm.vector_index import add_to_index, build_index, open_index, save_index
from ridelog.sources.tables import create_small_dataframe
from tests.support.tables import assert_same_rows, collect_rows


def embeddings(spark, vectors, first=0, kind="float"):
    return create_small_dataframe(
        spark, enumerate(vectors, first), f"vec_id long, embedding array<{kind}>"
    )


def test_higher_dimensional_vectors_are_added_idempotently_and_searchable(
    spark, tmp_path
):
    index_dir = str(tmp_path)
    vectors = (
        np.random.default_rng(0).normal(size=(400, 8)).astype(np.float32).astype(float)
    )
    vectors[:250, 6:] = 0
    initial_index = build_index(embeddings(spark, vectors[:250, :6].tolist()), 5)
    save_index(initial_index, index_dir)
    assert (open_index(spark, index_dir).pivots == initial_index.pivots).all()

    for _ in range(2):
        add_to_index(embeddings(spark, vectors[200:].tolist(), first=200), index_dir)
    index = open_index(spark, index_dir)
    assert_same_rows(index.entries.select("vec_id"), [(n,) for n in range(400)])
    assert len(list((tmp_path / "entries").iterdir())) == 2

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 400, 10)
        for vec_id in np.argsort(-scores[query_id])[:5]
    }
    queries_df = embeddings(spark, vectors.tolist()).filter("vec_id % 10 = 0")
    actual = collect_rows(
        search_index(index, queries_df, 5).rows.select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )

    with pytest.raises(ValueError, match="up to 5"):
        search_index(index, queries_df, 6)
    with pytest.raises(ValueError, match="array<double>"):
        add_to_index(embeddings(spark, [[1.0]], kind="double"), index_dir)


def test_empty_index_initializes_pivots_from_first_batch(spark, tmp_path):
    index_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        open_index(spark, index_dir)
    save_index(build_index(embeddings(spark, []), 3), index_dir)
    add_to_index(embeddings(spark, [[1.0, 0.0], None, [0.0, 2.0]]), index_dir)
    index = open_index(spark, index_dir)
    assert index.pivots.tolist() == [[0.0, 1.0], [1.0, 0.0]]
    assert sorted(collect_rows(index.entries.drop("vector"))) == [
        (0, [1, 0]),
        (2, [0, 1]),
    ]
