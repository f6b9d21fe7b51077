"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are hash-partitioned into shards of bounded size, so every shard has a similar length
distribution and can be packed independently: first by best-fit decreasing, then by swaps that
eliminate underfull sequences. The remaining underfull sequences are resharded and repacked for as
long as that reduces the sequence count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ridelog.llm.bins import best_fit_decreasing, improve_by_swaps
from ridelog.llm.tasks import flat_map_texts
from ridelog.llm.vocabularies import read_vocabulary
from ridelog.operators.joins import union_by_name
from ridelog.settings import shuffle_partitions
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe

_PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, fill long"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_file: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the token ids into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32 values). A document
    longer than `capacity` is split into pieces of that length; only the first may be shorter. Null
    or empty text yields just `end_id`. Null and duplicate document ids are passed through, and
    extra columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def make_tokenizer() -> Callable[[str], Iterator[tuple]]:
        encode = vocabulary.encoder()

        def tokenize(text: str) -> Iterator[tuple]:
            token_ids = np.append(encode(text), end_id).astype("<u4")
            for piece_index, end in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(0, end - capacity)
                yield piece_index, start, end - start, token_ids[start:end].tobytes()

        return tokenize

    schema = "piece int, start long, length long, ids binary"
    return flat_map_texts(docs.select("doc_id", "text"), schema, make_tokenizer)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, shard_size: int = 8192
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Every `length` must be between 1 and `capacity`. Pieces are laid out contiguously from offset 0.
    Each shard holds about `shard_size` pieces and is packed using only their lengths. Short pieces
    are shuffled once to join their placements; full-length pieces are never shuffled.

    Other columns are passed through, so drop `ids` first if only the packing plan is needed. Any
    existing placement is overwritten. Duplicate rows are placed separately, and empty input
    produces no sequences.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("row")
    )
    indexed = materialize(indexed)
    length = col("piece.length")
    is_valid_length = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = indexed.agg(
        count_if(length < capacity), count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    full_pieces = indexed.filter(length == capacity).select(
        "piece", col("row").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    short_pieces = indexed.filter(length < capacity)
    placements = _assign_sequences(
        short_pieces.select("row", length.alias("length")),
        n_short,
        capacity,
        shard_size,
    )
    packed = short_pieces.join(placements.hint("shuffle_hash"), "row").select(
        full_pieces.columns
    )
    return packed.union(full_pieces).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, `doc_ids` and `offsets` from packed pieces that include `ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequences(
    lengths: DataFrame, n_pieces: int, capacity: int, shard_size: int
) -> DataFrame:
    """Compute a `sequence_id` and `offset` for each of the `n_pieces` rows in `lengths`.

    Underfull sequences are repacked until the sequence count is optimal, they have all been packed
    in a single shard, or a pass reduces neither the sequence count nor the shard count.
    """
    n_shards = max(1, math.ceil(n_pieces / shard_size))
    sharded = lengths.withColumns(
        {"sequence_id": col("row"), "shard": pmod(xxhash64("row"), lit(n_shards))}
    )
    completed, n_sequences = [], n_pieces
    while True:
        placements = materialize(
            sharded.repartition(
                min(n_shards, shuffle_partitions(sharded.sparkSession)), "shard"
            )
            .groupBy("shard")
            .applyInArrow(lambda shard: _pack_shard(shard, capacity), _PLACEMENT_SCHEMA)
        )
        # Safe to collect: at most `capacity` rows.
        fill_stats = placements.groupBy("fill").agg(
            count("*").alias("pieces"), count_if(col("offset") == 0).alias("sequences")
        )
        fill_stats = sorted(fill_stats.collect())
        underfull = [row for row in fill_stats if row.fill < capacity]
        unused_capacity = sum(
            (capacity - row.fill) * row.sequences for row in underfull
        )
        next_n_shards = math.ceil(sum(row.pieces for row in underfull) / shard_size)
        improved = (
            sum(row.sequences for row in fill_stats) < n_sequences
            or next_n_shards < n_shards
        )
        if unused_capacity < capacity or n_shards == 1 or (completed and not improved):
            return union_by_name([*completed, placements]).select(
                "row", "sequence_id", "offset"
            )
        completed.append(placements.filter(col("fill") == capacity))
        n_sequences = sum(row.sequences for row in underfull)
        n_shards = next_n_shards
        sharded = _shard_by_fill(placements, underfull, shard_size)


def _shard_by_fill(
    placements: DataFrame, fill_stats: list[Row], shard_size: int
) -> DataFrame:
    """Range-partition whole sequences by the fills in `fill_stats`, co-locating the emptiest."""
    starts = accumulate((row.pieces for row in fill_stats), initial=0)
    ranges = [(row.fill, start, row.pieces) for row, start in zip(fill_stats, starts)]
    range_lookup = create_small_dataframe(
        placements.sparkSession, ranges, "fill long, start long, pieces long"
    )
    position = col("start") + pmod(xxhash64("sequence_id"), "pieces")
    shard = floor(position / shard_size).alias("shard")
    return placements.join(broadcast(range_lookup), "fill").select(
        "row", "length", "sequence_id", shard
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard's pieces without increasing its sequence count.

    Each sequence uses the row id of its first piece as its `sequence_id`.
    """
    shard = shard.sort_by("row")
    row_ids = shard["row"].to_pylist()
    lengths = shard["length"].to_pylist()
    indices_by_length = defaultdict(list)
    previous_packing = defaultdict(list)
    for index, (length, sequence_id) in enumerate(
        zip(lengths, shard["sequence_id"].to_pylist())
    ):
        indices_by_length[length].append(index)
        previous_packing[sequence_id].append(length)

    initial_packing = min(
        best_fit_decreasing(lengths, capacity), list(previous_packing.values()), key=len
    )
    sequence_ids, offsets, fills = np.empty((3, len(row_ids)), np.int64)
    for sequence in improve_by_swaps(initial_packing, capacity):
        piece_indices = [indices_by_length[length].pop() for length in sequence]
        sequence_ids[piece_indices] = row_ids[piece_indices[0]]
        offsets[piece_indices] = np.cumsum(sequence) - sequence
        fills[piece_indices] = sum(sequence)
    column_names = ["row", "length", "sequence_id", "offset", "fill"]
    return pa.table(
        [row_ids, lengths, sequence_ids, offsets, fills], names=column_names
    )
