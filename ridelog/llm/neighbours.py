"""Search vectors by inner product with a permutation index (Amato, Gennaro and Savino, 2014).

Each vector is represented by its nearest pivots, in order, and added to the posting lists of the
first few. A query probes the lists of its own nearest pivots, ranks their entries by footrule
distance, and computes exact scores only for the top candidates. Brute-force results for a sample
of queries determine how many lists to probe. A second, disjoint sample measures recall, and the
search is widened if it is too low. If the samples cover every query, recall is measured on all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ridelog.llm.permutations import (
    as_matrix,
    top_k_hits,
    footrule_distances,
    inner_products,
    nearest_pivots,
    select_candidates,
)
from ridelog.llm.vector_index import (
    PermutationIndex,
    SearchSettings,
    build_index,
    count_and_width,
    draw,
    select_valid_vectors,
    pad_pivots,
    with_prefixes,
)
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe

_HITS_SCHEMA = "query_id long, vec_id long, score double"


class Neighbours(NamedTuple):
    """Search results (`query_id`, `rank`, `vec_id`, `score`) and their measured recall."""

    rows: DataFrame
    recall: float


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> Neighbours:
    """Return the approximate `k` nearest `embeddings` per query, or all if there are fewer.

    Both inputs have an integer `vec_id` and an `embedding`. Scores are exact inner products in
    double precision, ties are broken by smaller ID, and a query never matches its own ID.

    Rows are skipped if the ID is null, or the vector is null or zero or has a null or non-finite
    component. Duplicate IDs are resolved by keeping the vector that sorts first. Shorter vectors
    are zero-padded. The result is empty if there are no valid rows. Extra columns are ignored.
    """
    return search_index(build_index(embeddings, k, settings), queries, k)


def search_index(index: PermutationIndex, queries: DataFrame, k: int) -> Neighbours:
    """Run the `nearest_neighbours` search against a previously built or loaded index."""
    if k > index.max_k:
        raise ValueError(f"the index was built for up to {index.max_k} neighbours")
    entries, settings = index.entries, index.settings
    queries = materialize(select_valid_vectors(queries))
    n_queries, width = count_and_width(queries)
    results = _top_k(create_small_dataframe(entries.sparkSession, [], _HITS_SCHEMA), k)
    if not (len(index.pivots) and n_queries):
        return Neighbours(results, 1.0)

    pivots = pad_pivots(index.pivots, width)
    sample = draw(queries, 2 * settings.audit_queries, settings.seed + 1)
    ground_truth = materialize(
        _brute_force(entries.drop("prefix"), sample, pivots.shape[1], k)
    )
    tuning_queries = sample.slice(0, settings.audit_queries)
    is_tuning = col("query_id").isin(tuning_queries["vec_id"].to_pylist())
    audit_truth = (
        ground_truth if len(sample) == n_queries else ground_truth.filter(~is_tuning)
    )
    n_expected = audit_truth.count()

    # Each pivot's posting list contains its source row, so k + 1 lists suffice for any query.
    n_probes = max(
        k + 1,
        _estimate_probe_count(
            entries, ground_truth.filter(is_tuning), tuning_queries, pivots, settings
        ),
    )
    shortlist_share = settings.shortlist_share
    bounded_queries = queries.withColumn("floor", lit(None).cast("double"))
    while True:
        new_hits = _search(
            entries, bounded_queries, pivots, k, n_probes, shortlist_share, settings
        )
        results = materialize(_top_k(new_hits.unionByName(results.drop("rank")), k))
        n_hits = results.join(
            broadcast(audit_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        recall = n_hits / n_expected if n_expected else 1.0
        if recall >= settings.recall or (
            n_probes >= len(pivots) and shortlist_share >= 1
        ):
            return Neighbours(results, recall)
        n_probes = 2 * n_probes
        shortlist_share = 2 * shortlist_share
        # Use each query's current k-th score as a lower bound for the next search.
        min_scores = (
            results.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        bounded_queries = queries.join(min_scores, "vec_id", "left")


def _estimate_probe_count(
    entries: DataFrame,
    ground_truth: DataFrame,
    queries: pa.Table,
    pivots: np.ndarray,
    settings: SearchSettings,
) -> int:
    """Estimate how many lists to probe, reserving half the allowed recall loss for shortlisting."""
    order = nearest_pivots(
        as_matrix(queries["vector"], pivots.shape[1]), pivots, len(pivots)
    )
    pivot_ranks = dict(zip(queries["vec_id"].to_pylist(), np.argsort(order, axis=1)))
    postings = entries.join(broadcast(ground_truth), "vec_id").select(
        "query_id", F.slice("prefix", 1, settings.postings)
    )
    probes_needed = [
        1 + pivot_ranks[query][lists].min() for query, lists in postings.collect()
    ]
    return math.ceil(np.quantile(probes_needed or [1], (1 + settings.recall) / 2))


def _search(
    entries: DataFrame,
    queries: DataFrame,
    pivots: np.ndarray,
    k: int,
    n_probes: int,
    shortlist_share: float,
    settings: SearchSettings,
) -> DataFrame:
    """Probe each query's nearest posting lists, splitting long lists and query sets into blocks."""
    prefix_length = min(settings.prefix_length, len(pivots))
    width = pivots.shape[1]
    postings = entries.withColumn(
        "pivot", explode(F.slice("prefix", 1, settings.postings))
    )
    probes = (
        materialize(with_prefixes(queries, pivots, max(prefix_length, n_probes)))
        .withColumn("pivot", explode(F.slice("prefix", 1, n_probes)))
        .withColumn("prefix", F.slice("prefix", 1, prefix_length))
    )

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("pivot").agg(
            ceil(count("*") / settings.block_size).alias(name)
        )

    # Safe to broadcast: at most one row per pivot.
    layout = broadcast(
        count_blocks(postings, "shards").join(count_blocks(probes, "crowds"), "pivot")
    )

    def group_by_block(df: DataFrame, shard: Column, query_block: Column):
        tiles = (
            df.join(layout, "pivot")
            .withColumn("shard", shard)
            .withColumn("crowd", query_block)
        )
        return tiles.drop("shards", "crowds").groupBy("pivot", "shard", "crowd")

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(query_block) and len(shard)):
            return pa.table({})
        shard = shard.sort_by("vec_id")
        vectors = as_matrix(shard["vector"], width)
        distances = footrule_distances(
            *[
                as_matrix(side["prefix"], prefix_length, int)
                for side in (query_block, shard)
            ]
        )
        candidates = select_candidates(
            distances, vectors, max(k + 1, math.ceil(shortlist_share * len(shard)))
        )
        scores = inner_products(
            as_matrix(query_block["vector"], width), vectors, candidates
        )
        min_scores = query_block["floor"].fill_null(-math.inf).to_numpy()
        ids = shard["vec_id"].to_numpy()[candidates]
        return top_k_hits(query_block["vec_id"].to_numpy(), ids, scores, k, min_scores)

    query_blocks = group_by_block(
        probes, explode_blocks("shards"), hash_to_block("crowds")
    )
    shards = group_by_block(postings, hash_to_block("shards"), explode_blocks("crowds"))
    return query_blocks.cogroup(shards).applyInArrow(search_shard, _HITS_SCHEMA)


def _brute_force(
    entries: DataFrame, queries: pa.Table, width: int, k: int
) -> DataFrame:
    """Return the exact neighbours for a small set of queries in one pass over all entries."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = as_matrix(queries["vector"], width)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = query_vectors @ as_matrix(batch["vector"], width).T
            ids = np.broadcast_to(batch["vec_id"].to_numpy(), scores.shape)
            min_scores = np.full(len(query_vectors), -math.inf)
            yield from top_k_hits(query_ids, ids, scores, k, min_scores).to_batches()

    return _top_k(entries.mapInArrow(score_batches, _HITS_SCHEMA), k)


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct hits per query. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
