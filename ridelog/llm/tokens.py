"""Count tokens exactly, distributing large texts across tasks by overlap resynchronisation.

A large text is split into overlapping chunks that are encoded independently, with offsets. Tokens
near a chunk boundary may be wrong, so adjacent chunks are spliced at a token that both produced at
the same offset. This is sufficient: a sequence is the BPE encoding of its text if and only if each
adjacent pair of tokens is the encoding of its own text (van Antwerpen and Neubeck, 2024), and every
pair in the spliced sequence comes from a single chunk. If any overlap has no shared token, the text
is split again with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    every,
    get,
    isnotnull,
    isnull,
    lead,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from ridelog.llm.documents import text_or_empty
from ridelog.llm.tasks import flat_map_texts
from ridelog.llm.vocabularies import JsonVocabulary, PieceVocabulary, read_vocabulary
from ridelog.operators.joins import union_by_name
from ridelog.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    chunk_size: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, as if each text were encoded whole.

    `vocabulary_file` is a sentencepiece BPE `.model` or a `tokenizers` `.json`. No special tokens
    are added. Texts larger than `chunk_size` bytes are split every `chunk_size` characters, and
    each chunk overlaps the next by `overlap` characters.

    Null text is treated as empty and has zero tokens. Null and duplicate ids are preserved, with
    one result per input row. Empty input produces empty output, and extra columns are ignored.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("overlap must be positive and at most chunk_size")
    vocabulary = read_vocabulary(vocabulary_file)
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select("doc_id", n_bytes, "text")
    is_large = col("n_bytes") > chunk_size
    small_texts = texts.filter(~is_large)
    count_dfs = [
        flat_map_texts(
            small_texts, "n_tokens long", partial(_make_token_counter, vocabulary)
        )
    ]

    large_texts = materialize(
        texts.filter(is_large).withColumn("row", monotonically_increasing_id())
    )
    while not large_texts.isEmpty():
        spliced = materialize(
            _splice(large_texts, vocabulary, max(chunk_size, overlap), overlap)
        )
        count_dfs.append(spliced.filter(isnotnull("n_tokens")).drop("row"))
        unaligned = spliced.filter(isnull("n_tokens"))
        if unaligned.isEmpty():
            break
        large_texts = materialize(large_texts.join(unaligned, "row", "left_semi"))
        overlap *= _OVERLAP_GROWTH_FACTOR
    return union_by_name(count_dfs)


def _make_token_counter(
    vocabulary: PieceVocabulary | JsonVocabulary,
) -> Callable[[str], list[tuple[int]]]:
    encode = vocabulary.encoder()
    return lambda text: [(len(encode(text)),)]


def _splice(
    texts: DataFrame,
    vocabulary: PieceVocabulary | JsonVocabulary,
    stride: int,
    overlap: int,
) -> DataFrame:
    """Return `n_tokens` for each text, or null if any of its adjacent chunks fail to align."""
    chunks = flat_map_texts(
        texts,
        "chunk int, content string",
        lambda: partial(_iter_chunks, stride=stride, overlap=overlap),
    )
    encoded = flat_map_texts(
        chunks.repartition("row", "chunk").withColumnRenamed("content", "text"),
        "n_tokens long, head map<long, long>, tail map<long, long>",
        partial(_make_splice_finder, vocabulary, stride, overlap),
    )
    next_head = lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    boundaries = encoded.withColumn("following", next_head)
    splice_key = get(array_intersect(map_keys("tail"), map_keys("following")), 0)
    # Count tokens up to the splice point, subtracting the next chunk's prefix to avoid double counting.
    net_token_count = try_element_at("tail", splice_key) - try_element_at(
        "following", splice_key
    )
    chunk_contribution = when(isnull("following"), col("n_tokens")).otherwise(
        net_token_count
    )
    return (
        boundaries.withColumn("own", chunk_contribution)
        .groupBy("row", "doc_id", "n_bytes")
        .agg(when(every(isnotnull("own")), F.sum("own")).alias("n_tokens"))
    )


def _iter_chunks(text: str, stride: int, overlap: int) -> Iterator[tuple[int, str]]:
    for chunk_index, start in enumerate(range(0, max(1, len(text) - overlap), stride)):
        yield chunk_index, text[start : start + stride + overlap]


def _make_splice_finder(
    vocabulary: PieceVocabulary | JsonVocabulary, stride: int, overlap: int
) -> Callable[[str], list[tuple]]:
    """Build a function that returns a chunk's token count and its head and tail splice points.

    Each splice point is keyed by a token's end offset within the overlap, packed with its id.
    The value is the cumulative token count up to and including that token.
    """
    encode_with_offsets = vocabulary.locator()

    def encode_chunk(text: str) -> list[tuple]:
        token_ids, offsets = encode_with_offsets(text)

        def find_splice_points(overlap_start: int) -> dict[int, int]:
            return {
                (end - overlap_start) << 32 | token_ids[index]: index + 1
                for index, (start, end) in enumerate(offsets)
                if overlap_start < start < end < overlap_start + overlap
                and vocabulary.can_splice(text, end)
            }

        return [(len(token_ids), find_splice_points(0), find_splice_points(stride))]

    return encode_chunk
