"""Test line deduplication against brute force and SQL, across batch and partition boundaries."""

from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from ridelog.llm.lines import drop_shared_lines, build_keep_bitmaps
from ridelog.llm.queries import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    whole_rows,
)
from tests.support.tables import assert_same_rows, settings, sql_file

FOOTER = "Subscribe to our newsletter for more stories like this."
JUST_LONG_ENOUGH = "é" * 40
TOO_SHORT = "😀" * 39
LINE_IN_FOUR_DOCS = "This sentence stands in only four of the documents here."

ROWS = [
    *EDGE_CASE_ROWS,
    *make_document_rows(
        f"{generate_text(n, 24)}\n{FOOTER}\n\n{TOO_SHORT}" for n in range(60)
    ),
    *make_document_rows([f" \t{FOOTER.upper()}\r\n{FOOTER}\nend"] * 2, first=100),
    *make_document_rows([JUST_LONG_ENOUGH] * 5 + [JUST_LONG_ENOUGH.upper()], first=200),
    *make_document_rows([f"{LINE_IN_FOUR_DOCS}\n{LINE_IN_FOUR_DOCS}"] * 4, first=300)
    * 2,
    (None, FOOTER, None, None),
    (5, f"{FOOTER}\nanother text under the same id", None, None),
]


def deduplicate_lines_brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    return [
        (
            doc_id,
            text and "\n".join(x for x in text.split("\n") if should_keep(doc_id, x)),
            *rest,
        )
        for doc_id, text, *rest in rows
    ]


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_deduplicated_texts_match_brute_force(spark, as_if_large, batch_rows):
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        actual = whole_rows(drop_shared_lines(documents(spark, ROWS)))
    assert_same_rows(actual, deduplicate_lines_brute_force(ROWS))


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = make_document_rows([f"a\nb\n{FOOTER}\n{FOOTER}\nc", *[FOOTER] * 4])
    actual = {
        row.doc_id: row for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert {doc_id: row.keep for doc_id, row in actual.items()} == {
        0: [(0, 2), (4, 1)],
        **dict.fromkeys([1, 2, 3], []),
    }
    assert actual[0].n_dropped == 2


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{small_dir}/documents.parquet"))
        expected = conn.sql(sql_file(line_dedup).read_text(encoding="utf-8")).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(line_dedup(spark, small_dir), expected)


def test_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).isEmpty()
