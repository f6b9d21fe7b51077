"""Test that targets match reference water-filling and sampled word counts approximate them."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from ridelog.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    whole_rows,
    words,
)
from tests.support.tables import assert_same_rows, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *make_document_rows(
        [generate_text(n, 20 + n % 90) for n in range(400)], source="books"
    ),
    *make_document_rows(
        [generate_text(n, 50) for n in range(60)], first=1000, source="Code"
    ),
    *make_document_rows(
        [generate_text(n, 70) for n in range(100)], first=2000, source="\U0001f600"
    ),
    *make_document_rows(
        [generate_text(n, 30) for n in range(300)], first=3000, source="～"
    ),
]


def water_fill(sizes, weights):
    targets, uncapped, budget = {}, set(sizes), sum(sizes.values())
    while True:
        level = budget / sum(weights[source] for source in uncapped)
        over_cap = {
            source for source in uncapped if level * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
        budget -= sum(targets[source] for source in over_cap)
        uncapped -= over_cap


def test_sources_reach_their_capped_targets(spark, as_if_large):
    sizes = defaultdict(list)
    for _, text, _, source in ROWS:
        sizes[source].append(len(words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = water_fill(totals, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    assert (
        1
        < sum(targets[source] == 3 * totals[source] for source in totals)
        < len(totals)
    )

    mix = mix_sources(documents(spark, ROWS), cyclic_weights([5, 2, 1]))
    ledger = mix.ledger().collect()
    sampled_words = Counter()
    assert_same_rows(
        [row[:2] for row in ledger], [(row[0], len(words(row[1]))) for row in ROWS]
    )
    for row in ledger:
        assert row.source_size == totals[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )

    copies_by_doc = Counter(row[0] for row in whole_rows(mix.documents()))
    assert copies_by_doc == Counter(
        row.doc_id for row in ledger for _ in range(row.copies)
    )


def test_sample_depends_on_seed_not_row_order(spark):
    def sample(rows, seed):
        weight_fn = named_weights({"books": 1})
        mix = mix_sources(
            documents(spark, rows), weight_fn, budget_share=0.2, seed=seed
        )
        return sorted(collect_rows(mix.documents().select("doc_id", "source")))

    baseline = sample(ROWS, seed=1)
    assert {source for _, source in baseline} == {"books"}
    assert baseline == sample(ROWS[::-1], seed=1) != sample(ROWS, seed=2)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_input_or_null_text_yields_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), cyclic_weights([5, 2, 1]))
    assert collect_rows(mix.ledger()) == [(1, 0, 0, 0.0, 0, None, 0)] * len(rows)
    assert mix.documents().isEmpty()
