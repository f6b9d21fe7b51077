"""Chunked token counts and fast encoder output match the reference tokenizers on the full text."""

from random import Random

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelog.llm import tokens
from ridelog.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.tables import assert_same_rows

FRAGMENTS = [
    "a",
    "ab",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "1",
    "é",
    "𐍈",
    "漢",
    "=",
    "▁",
    "<|endoftext|>",
]

EDGE_CASE_TEXTS = [
    *("".join(Random(n).choices(FRAGMENTS, k=150)) for n in range(30)),
    *("x" + unit * 200 for unit in ["a", "abc", " ", "\n", "=-", "𐍈"]),
    *(generate_text("lengths", 60)[:length] for length in range(60, 150)),
]


def whole_text_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_chunked_counts_match_full_text_encoding(spark, name, monkeypatch):
    overlaps, original_splice = [], tokens._splice
    monkeypatch.setattr(
        tokens,
        "_splice",
        lambda *args: overlaps.append(args[-1]) or original_splice(*args),
    )
    rows = EDGE_CASE_ROWS + make_document_rows(EDGE_CASE_TEXTS)
    encode = whole_text_encoder(name)
    counts_df = tokens.count_tokens(
        documents(spark, rows), vocabulary_path(name), chunk_size=61, overlap=12
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    assert_same_rows(
        counts_df, [(n, len(text.encode()), len(encode(text))) for n, text in texts]
    )
    assert overlaps[:2] == [12, 96]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    expected = len(whole_text_encoder("piece_bpe_32k.model")("a\ufffdb"))
    counts_df = tokens.count_tokens(docs_df, vocabulary_path("piece_bpe_32k.model"))
    assert_same_rows(counts_df, [(1, 5, expected)])


def test_empty_input(spark):
    vocabulary = vocabulary_path("piece_bpe_32k.model")
    assert tokens.count_tokens(documents(spark, []), vocabulary).isEmpty()


@pytest.fixture(scope="module")
def agrees():
    fast_encoder = read_vocabulary(vocabulary_path("byte_bpe_50k.json")).encoder()
    reference_encoder = whole_text_encoder("byte_bpe_50k.json")
    return lambda text: fast_encoder(text).tolist() == reference_encoder(text)


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
@settings(deadline=None, derandomize=True)
def test_fast_encoder_matches_reference_on_arbitrary_text(agrees, text):
    assert agrees(text)


def test_fast_encoder_matches_reference_on_unicode_and_long_runs(agrees):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert agrees("'s ".join(characters))
    assert agrees(
        generate_text("long", 30_000) + " " * 140_000 + "<|endoftext|>" + "ab" * 70_000
    )
