"""Nearest-neighbour search meets its recall target against brute force, with exact scores and ordering."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ridelog.llm.neighbours import SearchSettings, nearest_neighbours
from ridelog.llm.permutations import footrule_distances
from ridelog.llm.vector_index import draw
from ridelog.sources.tables import create_small_dataframe
from tests.support.tables import assert_same_rows


def embeddings(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["vector", "pivot", "prefix", "score"], lit("extra"))
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(audit_queries=60, block_size=40)
    result_df, reported_recall = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 10, settings
    )

    neighbours, hits = defaultdict(list), 0
    for query_id, _, vec_id, score in sorted(result_df.collect()):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbours[query_id].append((-score, vec_id))
    for query_id in range(0, 3000, 10):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        assert len(neighbours[query_id]) == 10 and neighbours[query_id] == sorted(
            set(neighbours[query_id])
        )
        hits += len(
            {vec_id for _, vec_id in neighbours[query_id]}
            & set(ranked_ids[ranked_ids != query_id][:10])
        )
    assert reported_recall >= 0.95
    assert hits / 3000 >= 0.9


@pytest.mark.parametrize("n_queries, audited", [(100, slice(20, 40)), (37, slice(37))])
def test_recall_is_measured_on_held_out_or_all_queries(spark, n_queries, audited):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(1500, 32))
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = df.filter(col("vec_id") < n_queries)
    settings = SearchSettings(audit_queries=20)
    result_df, reported_recall = nearest_neighbours(df, queries_df, 10, settings)

    scores = vectors[:n_queries] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    sampled_ids = draw(queries_df, 40, settings.seed + 1)["vec_id"].to_pylist()
    expected = {
        (query_id, n)
        for query_id in sampled_ids[audited]
        for n in np.argsort(-scores[query_id])[:10]
    }
    actual = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert reported_recall == len(actual & expected) / len(expected) >= 0.95


def test_handles_invalid_rows_duplicate_ids_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        *[(1, [1.0, 0.0])] * 2,
        (2, [1.0, 0.0]),
        (3, [-2.0]),
        (3, [5.0, 5.0]),
    ]
    df = embeddings(spark, rows)
    assert_same_rows(
        nearest_neighbours(df, df, 20).rows,
        [
            *[(1, 1, 2, 1.0), (1, 2, 3, -2.0)],
            *[(2, 1, 1, 1.0), (2, 2, 3, -2.0)],
            *[(3, 1, 1, -2.0), (3, 2, 2, -2.0)],
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    df = embeddings(spark, rows)
    result_df = nearest_neighbours(df, df, 5).rows
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_footrule_sums_rank_differences():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(9)])
    ranks = np.full((9, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    assert (
        footrule_distances(prefixes[:2], prefixes)
        == np.abs(ranks[:2, None] - ranks).sum(axis=2)
    ).all()
