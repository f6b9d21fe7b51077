"""Word shingle sets, MinHash sketches, and brute-force comparison within a bounded block."""

from __future__ import annotations

import numpy as np
import xxhash

SKETCH_SIZE = 128

_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 2**32, SKETCH_SIZE, np.uint32
) | np.uint32(1)
_SKETCH_CHUNK_SIZE = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of `width`-word shingles. A shorter text is one shingle."""
    words = text.encode().split() or [b""]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    shingles = np.sort(shingles)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def sketch(shingles: np.ndarray) -> bytes:
    """Compute a MinHash sketch, keeping 16 bits of the minimum under each of 128 permutations.

    The fraction of positions at which two sketches match estimates their Jaccard similarity.
    """
    hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(SKETCH_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SKETCH_CHUNK_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (hashes[start : start + _SKETCH_CHUNK_SIZE, None] * _MULTIPLIERS).min(
                axis=0
            ),
        )
    return (min_hashes >> 1).astype("<u2").tobytes()


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Decode sketches into a matrix with one row of MinHash values per sketch."""
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, SKETCH_SIZE)


def jaccard_similarities(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities, with zeros on the diagonal.

    `shingles` holds the concatenated sets and `sizes` holds their lengths.
    """
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.diff(shingles[order]) == 0
    eq_prev = np.append(False, is_duplicate)
    eq_next = np.append(is_duplicate, False)
    # Assign columns only to shingles that appear in multiple sets.
    columns = np.cumsum(eq_next & ~eq_prev)[eq_next | eq_prev] - 1
    set_ids = set_ids[eq_next | eq_prev]

    intersections = np.zeros((len(sizes), len(sizes)))
    width = columns[-1] + 1 if len(columns) else 0
    for offset in range(0, width, _SKETCH_CHUNK_SIZE):
        start, stop = np.searchsorted(columns, [offset, offset + _SKETCH_CHUNK_SIZE])
        incidence = np.zeros(
            (len(sizes), min(_SKETCH_CHUNK_SIZE, width - offset)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
