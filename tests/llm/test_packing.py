"""Sequence packing is lossless, and swaps reduce the bin count of best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ridelog.llm.bins import best_fit_decreasing, improve_by_swaps
from ridelog.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from ridelog.llm.queries import packing_plan
from ridelog.llm.vocabularies import vocabulary_path
from ridelog.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

VOCABULARY = vocabulary_path("byte_bpe_50k.json")
ROWS = EDGE_CASE_ROWS + make_document_rows(generate_text(n, n) for n in range(150))


@pytest.fixture(scope="module")
def encoded():
    tokenizer = tokenizers.Tokenizer.from_file(VOCABULARY)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, *_ in ROWS
    ]


def split_into_chunks(ids, capacity):
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [
        (start, np.array(ids[start:end], "<u4").tobytes())
        for start, end in pairwise(boundaries)
    ]


def test_sequences_preserve_document_tokens(spark, encoded):
    pieces_df = tokenize_into_pieces(documents(spark, ROWS), VOCABULARY, capacity=256)
    sequences = assemble_sequences(
        pack_pieces(pieces_df, capacity=256, shard_size=60)
    ).collect()
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 256]))
    )
    assert actual == Counter(
        (n, chunk) for n, ids in encoded for _, chunk in split_into_chunks(ids, 256)
    )
    assert max(len(row.ids) for row in sequences) == 4 * 256
    assert len(sequences) <= 1.03 * sum(len(ids) for _, ids in encoded) / 256


def test_packing_plan_has_contiguous_offsets_and_correct_checksums(spark, encoded):
    plan = packing_plan(documents(spark, ROWS)).collect()
    assert Counter(row[:5] for row in plan) == Counter(
        (doc_id, piece, start, len(chunk) // 4, zlib.crc32(chunk))
        for doc_id, ids in encoded
        for piece, (start, chunk) in enumerate(split_into_chunks(ids, 2048))
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048


@pytest.mark.parametrize("length, fewest", [(10, 60), (30, 200)])
def test_merges_underfull_sequences_across_shards(spark, length, fewest):
    pieces_df = spark.range(600, numPartitions=2).withColumn("length", lit(length))
    packed = pack_pieces(pieces_df, capacity=100, shard_size=40).collect()
    offsets_by_sequence = defaultdict(list)
    for row in packed:
        offsets_by_sequence[row.sequence_id].append(row.offset)
    assert sorted(row.id for row in packed) == list(range(600))
    assert len(offsets_by_sequence) == fewest
    assert all(
        sorted(offsets) == list(range(0, 101 - length, length))
        for offsets in offsets_by_sequence.values()
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(5,), (None,), (2049,)], "length long")
        )


def test_swaps_reduce_bin_count_and_reach_local_optimum():
    initial = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert (len(initial), len(improve_by_swaps(initial, 10))) == (3, 2)
    initial = best_fit_decreasing(Random(0).choices(range(450, 900), k=2000), 2048)
    improved = improve_by_swaps(initial, 2048)
    assert len(improved) < len(initial)

    def get_subset_sums(lengths):
        return {
            sum(subset) for size in range(3) for subset in combinations(lengths, size)
        }

    underfull = [
        (sum(items), get_subset_sums(items)) for items in improved if sum(items) < 2048
    ]
    for (load, sums), (other_load, other_sums) in permutations(underfull, 2):
        new_loads = (load + added - removed for removed in sums for added in other_sums)
        assert not any(
            max(load, other_load) < new_load <= 2048 for new_load in new_loads
        )


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, derandomize=True)
def test_swaps_preserve_items_and_never_decrease_sum_of_squared_loads(lengths):
    before = best_fit_decreasing(lengths, 30)
    after = improve_by_swaps(before, 30)
    assert sorted(chain(*after)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in after)
    assert sum(sum(items) ** 2 for items in after) >= sum(
        sum(items) ** 2 for items in before
    )
