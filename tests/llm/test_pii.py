"""Rule-based PII detection matches a reference scan; weak supervision detects other types without labels."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from ridelog.llm.pii import find_personal_data, label_candidates, train_span_classifier
from ridelog.llm.spans import span_report
from ridelog.llm.weak_labels import estimate_reliabilities
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.tables import assert_same_rows

# All people, addresses and numbers in this file are synthetic test data.
FRAGMENTS = [
    *[
        "a@b.co",
        "@",
        "x_y",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "7",
        "256",
        "007",
    ],
    *["10.0.1.2", "4111 1111 1111 1111", "30569309025904", "+1 (202) 555-0143"],
]
PII_CASES = [
    ("name", "We met ", "Maria Schneider", " there."),
    ("name", "Dear Ms. ", "Zorya Quillfeather", ", hello."),
    ("street", "She lives at ", "12 Maple Hill Road", " now."),
    ("birth_date", "He was born on ", "1984-03-07", " in May."),
    ("national_id", "SSN: ", "123-45-6789", " is on file."),
    ("iban", "Pay to ", "DE89 3704 0044 0532 0130 00", " today."),
    ("local_phone", "Please call ", "(202) 555-0143", " soon."),
    ("spelled_email", "Ask ", "someone [at] example [dot] org", " about it."),
]
NON_PII_TEXTS = [
    "The Quarterly Report is out.",
    "It shipped on 2021-03-07 as planned.",
    "See order 202-555-0143 for that.",
    "Use 000-00-0000 in the form.",
    "Code DE00 3704 0044 0532 0130 00 is wrong.",
    "Now at version 300.2.1.4 with 25 New Features added.",
]


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def build_reference_report(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(span[2] for span in spans)
    return (
        *(counts[kind] for kind in REFERENCE_DETECTORS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_rule_based_detection_matches_reference_scan(spark):
    texts = ["".join(Random(n).choices(FRAGMENTS, k=60)) for n in range(150)]
    pathological_texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "+1" + "(" * 50_000,
        "a@b.c " * 5_000,
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(
        [*texts, *pathological_texts, "a@b.c_d@e.f", "0000000000000255.1.1.1"]
    )
    expected = [(row[0], *build_reference_report(row[1])) for row in rows]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3, 4))
    result_df = find_personal_data(documents(spark, rows))
    assert_same_rows(
        result_df.select(
            "doc_id", *span_report("spans", list(REFERENCE_DETECTORS))[:-1]
        ),
        expected,
    )


def test_weakly_supervised_classifier_detects_pii_in_unseen_texts(spark):
    sentences = (
        ["".join(case[1:]) for case in PII_CASES]
        + NON_PII_TEXTS
        + ["Mail a@example.com now."]
    )
    train_rows = make_document_rows(
        f"{generate_text(n, 24)} {sentences[n % len(sentences)]}" for n in range(150)
    )
    classifier = train_span_classifier(label_candidates(documents(spark, train_rows)))

    cases = [*PII_CASES, ("name", "Thanks to ", "Pierre Quillfeather", " for this.")]
    texts = ["".join(case[1:]) for case in cases] + NON_PII_TEXTS + ["Of Of Of The The"]
    result_df = find_personal_data(
        documents(spark, EDGE_CASE_ROWS + make_document_rows(texts)), classifier
    )
    assert {row.doc_id: row.spans for row in result_df.collect() if row.spans} == {
        doc_id: [(kind, len(prefix), len(prefix + value))]
        for doc_id, (kind, prefix, value, _) in enumerate(cases)
    }


def test_recovers_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
