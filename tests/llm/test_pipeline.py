"""Each pipeline stage applies its transformation to the previous stage's output."""

from collections import Counter

import numpy as np
import tokenizers

import corpus_pipeline
from ridelog.llm.packing import assemble_sequences
from ridelog.llm.vocabularies import vocabulary_path
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    generate_text,
    whole_rows,
)
from tests.support.tables import assert_same_rows

FOOTER = "Subscribe to our newsletter for more stories like this."


def test_each_stage_handles_edge_case_rows(spark):
    original = generate_text("original", 200)
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(
            [f"{generate_text(n, 100)}\n{FOOTER}" for n in range(30)], source="books"
        ),
        *make_document_rows([generate_text("junk", 100).upper()], first=100),
        *make_document_rows([original, replace_words(original, 0, 1)], first=200),
        *make_document_rows(
            [generate_text("much copied", 80, per_line=20)] * 6, first=300
        ),
    ]
    docs_df, results = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df)
    filtered, line_deduped, doc_deduped, mixed = map(whole_rows, results[:-1])

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(rows) - count_ids(filtered) == Counter([None, -1, -2, -3, -7, 100])
    assert count_ids(filtered) - count_ids(line_deduped) == Counter(range(300, 305))
    assert [row[0] for row in line_deduped if FOOTER in row[1]] == [29]
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter([201, -5, -5])
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 3
    assert count_ids(results[-1].filter("piece = 0").collect()) == count_ids(mixed)


def test_line_dedup_updates_lengths_and_preserves_null_and_empty_texts(spark):
    rows = [(n, f"é{n}\n{FOOTER}", 0) for n in range(5)] + [(5, None, None), (6, "", 0)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    expected = [
        *((n, f"é{n}", 2) for n in range(4)),
        (4, rows[4][1], len(rows[4][1])),
        *rows[5:],
    ]
    assert_same_rows(corpus_pipeline.dedup_lines(spark, docs_df, "unused"), expected)


def test_assembles_sequences_from_final_stage_output_only(spark):
    rows = make_document_rows([generate_text(n, 100) for n in range(12)])
    _, last_stage = corpus_pipeline.STAGES[-1]
    sequences = assemble_sequences(
        last_stage(spark, documents(spark, rows), "unused")
    ).collect()
    actual = [
        (doc_id, ids.tolist())
        for _, token_bytes, doc_ids, offsets in sequences
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        )
    ]
    encode = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).encode
    expected = [
        (n, [*encode(text, add_special_tokens=False).ids, 0]) for n, text, *_ in rows
    ]
    assert sorted(actual) == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
