"""Steps clean up intermediate outputs, and interrupted runs resume after the last completed step."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, isnotnull, length

from ridelog.llm.stages import resume_steps, run_steps
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, whole_rows
from tests.support.tables import assert_same_rows


def is_on_disk(rows):
    return any(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_deletes_intermediate_output_after_next_output_is_written(spark):
    inputs, on_disk_history = [], []

    def double_ids(rows):
        inputs.append(rows)
        on_disk_history.append([is_on_disk(df) for df in inputs[1:]])
        return rows.withColumn("id", 2 * col("id"))

    assert_same_rows(
        run_steps(spark.range(2), [("double", double_ids)] * 3), [(0,), (8,)]
    )
    assert on_disk_history == [[], [True], [False, True]]
    assert not any(map(is_on_disk, inputs))


def test_interrupted_run_resumes_only_if_input_is_unchanged(spark, tmp_path):
    calls = []

    def drop_null_ids(docs_df):
        calls.append("named")
        return docs_df.filter(isnotnull("doc_id"))

    def drop_empty_texts(docs_df):
        calls.append("worded")
        if calls == ["named", "worded"]:
            raise InterruptedError
        return docs_df.filter(length("text") > 0)

    def run_and_verify(rows):
        steps = [("named", drop_null_ids), ("worded", drop_empty_texts)]
        actual = whole_rows(resume_steps(documents(spark, rows), steps, str(tmp_path)))
        assert_same_rows(actual, [row for row in rows if row[0] is not None and row[1]])

    with pytest.raises(InterruptedError):
        run_and_verify(EDGE_CASE_ROWS)
    run_and_verify(EDGE_CASE_ROWS[::-1])
    run_and_verify(EDGE_CASE_ROWS)
    assert calls == ["named", "worded", "worded"]
    run_and_verify(EDGE_CASE_ROWS[1:] + make_document_rows(["another text"]))
    run_and_verify([])
    assert calls[3:] == ["named", "worded"] * 2
