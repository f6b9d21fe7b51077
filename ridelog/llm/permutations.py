"""NumPy routines for permutation-based vector search, run by each task on a block of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

_MAX_BLOCK_CELLS = 1 << 21


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector, rescaling first to avoid overflow on extreme components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return each vector's permutation prefix: its nearest pivots, sorted by cosine distance."""
    prefixes = []
    for block in _split_into_blocks(vectors, len(pivots)):
        distances = -(normalize_vectors(block) @ pivots.T)
        nearest = np.argpartition(distances, prefix_length - 1, axis=1)[
            :, :prefix_length
        ]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        prefixes.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(prefixes)


def footrule_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between each query prefix and each entry prefix.

    The distance is the sum of absolute rank differences, with a pivot missing from a prefix ranked
    just past its end. Only pivots in both prefixes reduce the distance from its maximum, so only
    those are summed.
    """
    prefix_length = queries.shape[1]
    query_pivots, slots = np.unique(queries, return_inverse=True)
    rank_weights = np.zeros((len(query_pivots) + 1, len(queries)), np.uint8)
    rank_weights[slots.reshape(queries.shape), np.arange(len(queries))[:, None]] = (
        range(prefix_length, 0, -1)
    )
    pivot_to_slot = np.full(max(query_pivots[-1], entries.max()) + 1, len(query_pivots))
    pivot_to_slot[query_pivots] = np.arange(len(query_pivots))

    overlap = np.zeros((len(entries), len(queries)), np.uint16)
    for rank in range(prefix_length):
        overlap += np.minimum(
            rank_weights[pivot_to_slot[entries[:, rank]]], prefix_length - rank
        )
    return prefix_length * (prefix_length + 1) - 2 * overlap.T.astype(np.int32)


def select_candidates(
    distances: np.ndarray, vectors: np.ndarray, n_candidates: int
) -> np.ndarray:
    """Select each query's `n_candidates` nearest entries by footrule, breaking ties by position.

    Permutations capture direction but not magnitude. For inner-product search, each entry's margin
    over the most distant entry is therefore weighted by its norm.
    """
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
    weighted_margins = (distances.max() + 1 - distances) * norms.astype(np.float32)
    return np.argsort(-weighted_margins, axis=1, kind="stable")[:, :n_candidates]


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Score each query's candidates by inner product. Equal vectors score the same in any task."""
    return np.array(
        [
            (vectors[indices] * query).sum(axis=1)
            for query, indices in zip(queries, candidates)
        ]
    )


def top_k_hits(
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> pa.Table:
    """Return each query's top `k` hits that meet its minimum score.

    Self-matches are excluded, and ties are broken by ascending id.
    """
    if scores.shape[1] > k:
        min_scores = np.fmax(
            min_scores, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    rows, columns = np.nonzero(
        (scores >= min_scores[:, None]) & (ids != query_ids[:, None])
    )
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    order = np.lexsort((ids, -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[order]],
            "vec_id": ids[order],
            "score": scores[order],
        }
    )


def _split_into_blocks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(
        rows, max(1, math.ceil(len(rows) * n_columns / _MAX_BLOCK_CELLS))
    )
