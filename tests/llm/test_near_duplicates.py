"""Test similarity classes and link counts against a brute-force pairwise comparison."""

from itertools import combinations

from ridelog.llm import near_duplicates
from ridelog.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    similarity_classes,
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
from tests.support.tables import assert_same_rows, collect_rows


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    }


def find_near_duplicates_brute_force(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    classes = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if 5 * overlap >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged = classes[i] | classes[j]
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return [
        (row[0], class_id, count)
        for row, class_id, count in zip(rows, class_ids, link_counts)
    ]


def make_word_sequence(prefix, start, stop):
    return " ".join(f"{prefix}w{n}" for n in range(start, stop))


def test_skewed_and_edge_case_rows_match_brute_force(spark):
    """Use small bucket and block sizes to exercise deep paths, tiling and core handling."""
    original = generate_text("original", 300)
    passage = generate_text("passage", 60)
    texts = [
        *[original] * 20,
        original.replace(" ", " \t"),
        *(replace_words(original, n, 1 + n % 9) for n in range(90)),
        *(f"{passage} {generate_text(n, 40)}" for n in range(200)),
        *(make_word_sequence("chain", 8 * n, 8 * n + 100) for n in range(4)),
        *["two words"] * 2,
        "two other words",
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(texts)
    settings = JoinSettings(bucket_size=8, block_size=16)
    assert_same_rows(
        similarity_classes(documents(spark, rows), settings),
        find_near_duplicates_brute_force(rows),
    )


def test_high_recall_at_threshold_and_no_links_below(spark):
    """Each pair shares either 80 or 79 of 100 shingles."""
    texts = [
        make_word_sequence(n, 0, stop) for n in range(600) for stop in (104, 84 - n % 2)
    ]
    actual = collect_rows(
        similarity_classes(documents(spark, make_document_rows(texts)))
    )
    linked_pairs = [doc_id // 2 for doc_id, class_id, _ in actual if class_id != doc_id]
    assert all(pair % 2 == 0 for pair in linked_pairs)
    assert len(linked_pairs) >= 0.99 * 300


def test_long_chain_forms_one_class_with_bounded_candidate_groups(spark, monkeypatch):
    """Each text is linked to the two before it and the two after it."""
    captured = []
    original_exact_links = near_duplicates.exact_links
    monkeypatch.setattr(
        near_duplicates,
        "exact_links",
        lambda df, *args: captured.append(df) or original_exact_links(df, *args),
    )
    texts = [make_word_sequence("chain", 4 * n, 4 * n + 100) for n in range(400)]
    actual = similarity_classes(documents(spark, make_document_rows(texts)))
    assert_same_rows(actual, [(n, 0, min(n, 2) + min(399 - n, 2)) for n in range(400)])
    assert captured[0].groupBy("group").count().filter("count > 40").isEmpty()


def test_keeps_one_complete_row_per_class(spark, as_if_large):
    original = generate_text("original", 200)
    copies = make_document_rows(
        [
            original,
            original,
            replace_words(original, 0, 1),
            replace_words(original, 1, 30),
        ]
    )
    rows = [(None, original, None, None), *copies, *EDGE_CASE_ROWS]
    blank_rows = [row for row in EDGE_CASE_ROWS if not words(row[1])]
    expected = {copies[0], copies[3], *EDGE_CASE_ROWS} - set(blank_rows[:-1])
    assert_same_rows(whole_rows(drop_near_duplicates(documents(spark, rows))), expected)


def test_empty_input(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()
