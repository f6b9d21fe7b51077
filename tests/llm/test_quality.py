"""Quality metrics match a brute-force reference, and distribution distances separate junk from prose."""

import math
from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest

from ridelog.llm.quality import (
    assess_quality,
    filter_by_quality,
    compute_language_norms,
    profile_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    generate_text,
    whole_rows,
    words,
)
from tests.support.tables import assert_same_rows

CLEAN = make_document_rows([generate_text(n, 50 + 7 * n) for n in range(40)])

# Synthetic low-quality documents. The first four pass the base rules.
JUNK = make_document_rows(
    [
        generate_text("shouting", 200).upper(),
        " ".join(f"{word}$$$" for word in words(generate_text("symbols", 200))),
        " ".join(str(n**3) for n in range(100, 300)),
        " | ".join(
            word for word in words(generate_text("table", 300)) if len(word) > 4
        ),
        "buy now and " * 40,
        generate_text("short", 49),
        "\n".join([generate_text("loop", 12)] * 6 + [" ", " ", ""]),
    ],
    first=100,
)


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_quality_metrics_and_filter_flags(spark):
    half_repeated = " ".join(["x"] * 30 + [f"w{n}" for n in range(30)])
    rows = [*CLEAN, *JUNK, *EDGE_CASE_ROWS, (200, half_repeated, "rare", None)]
    actual = assess_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )

    results_by_id = {row.doc_id: row for row in actual}
    assert all(results_by_id[row[0]].kept for row in CLEAN)
    assert not any(results_by_id[row[0]].kept for row in JUNK)
    assert not any(results_by_id[row[0]].base_failed for row in JUNK[:4])
    assert results_by_id[105].char_distance is None
    assert results_by_id[200].kept and results_by_id[200].word_distance is None


def test_word_distance_is_jensen_shannon_distance_to_supplied_norms(spark):
    norms_df = compute_language_norms(profile_documents(documents(spark, CLEAN)))
    (norm,), tokens = norms_df.collect(), words(JUNK[3][1])
    assert {"the", "of", "and"} <= set(norm.common_words)
    freqs = [tokens.count(word) / len(tokens) for word in norm.common_words]
    pairs = list(zip([*freqs, 1 - sum(freqs)], norm.word_shares, strict=True))
    divergence = sum(
        p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
    )
    sampling_bias = len(freqs) / (8 * math.log(2) * len(tokens))

    result = assess_quality(documents(spark, JUNK[3:4]), norms=norms_df).first()
    assert result.word_distance == pytest.approx(math.sqrt(divergence - sampling_bias))


def kept_ids(spark, rows):
    return {
        row.doc_id
        for row in assess_quality(documents(spark, rows)).collect()
        if row.kept
    }


def test_rejects_gibberish_and_wrong_language_at_any_length(spark):
    # Synthetic gibberish and pseudo-German.
    rng, lengths = Random(0), [50, 200, 1000, 20_000]
    english = "the of and to a is it that for was on".split()
    english_to_german = dict(
        zip(english, "der von und zu ein ist es dass für war auf".split())
    )
    gibberish = [
        ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n)] for n in lengths
    ]
    pseudo_german = [
        [
            english_to_german.get(word, word)
            for word in words(generate_text(n, n).lower())
        ]
        for n in lengths
    ]
    clean_rows = CLEAN + make_document_rows(
        [generate_text(f"good {n}", n) for n in lengths], first=100
    )
    junk_rows = make_document_rows(map(" ".join, gibberish + pseudo_german), first=200)
    assert kept_ids(spark, clean_rows + junk_rows) == {row[0] for row in clean_rows}


@pytest.mark.parametrize("edits", [0, 1])
def test_rejects_tabular_junk_in_corpus_skewed_by_duplicates(spark, edits):
    duplicates = make_document_rows(
        [replace_words(generate_text("hot", 400), n, edits) for n in range(600)],
        first=1000,
    )
    clean_rows = (
        CLEAN
        + duplicates
        + make_document_rows([generate_text("long", 5000)], first=200)
    )
    assert kept_ids(spark, clean_rows + JUNK[3:4]) == {row[0] for row in clean_rows}


def test_norms_and_distances_match_brute_force_for_many_long_words(spark):
    # A synthetic language whose most frequent token is non-alphabetic.
    rng = Random(0)
    vocabulary = [
        "|",
        *("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(600)),
    ]
    weights = [1 / (10 + rank) for rank in range(len(vocabulary))]
    samples = [rng.choices(vocabulary, weights, k=1000) for _ in range(20)]
    rows = make_document_rows(map(" ".join, samples + samples[:1] * 30))
    norms_df = compute_language_norms(profile_documents(documents(spark, rows)))
    word_counts = Counter(
        word for sample in samples for word in sample if word.isalpha()
    )
    common_words = sorted(
        word_counts, key=lambda word: (word_counts[word], word), reverse=True
    )[:256]
    baseline_freqs = [word_counts[word] / 20_000 for word in common_words]
    (norm,) = norms_df.collect()
    assert norm.common_words == common_words
    assert norm.word_shares == pytest.approx([*baseline_freqs, 1 - sum(baseline_freqs)])

    tokens = rng.choices(vocabulary[::2], k=3000)

    def compute_distance(freqs, baseline_freqs):
        pairs = [*zip(freqs, baseline_freqs), (1 - sum(freqs), 1 - sum(baseline_freqs))]
        divergence = sum(
            p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
        )
        return math.sqrt(divergence - len(freqs) / (8 * math.log(2) * len(tokens)))

    def sum_by_rank_band(freqs):
        return [sum(freqs[2**n // 2 : 2**n]) for n in range(9)]

    freqs = [tokens.count(word) / len(tokens) for word in common_words]
    capped_freqs = list(
        map(min, sum_by_rank_band(freqs), sum_by_rank_band(baseline_freqs))
    )
    result = assess_quality(
        documents(spark, make_document_rows([" ".join(tokens)])), norms=norms_df
    ).first()
    assert result.word_distance == pytest.approx(
        compute_distance(freqs, baseline_freqs)
    )
    assert result.word_shortfall == pytest.approx(
        compute_distance(capped_freqs, sum_by_rank_band(baseline_freqs))
    )


def test_filter_preserves_all_columns(spark, as_if_large):
    filtered_df = filter_by_quality(documents(spark, CLEAN + JUNK + EDGE_CASE_ROWS))
    assert_same_rows(
        whole_rows(filtered_df),
        CLEAN
        + [row for row in EDGE_CASE_ROWS if not compute_reference_metrics(row[1])[-1]],
    )


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
