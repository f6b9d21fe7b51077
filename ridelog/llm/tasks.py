"""Apply a Python function to texts in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelog.llm.documents import text_or_empty

_SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB of `text`. A longer text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(sizes) // _SLICE_BYTES, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def flat_map_texts(
    df: DataFrame,
    columns_ddl: str,
    make_mapper: Callable[[], Callable[[str], Iterable[tuple]]],
) -> DataFrame:
    """Flat-map `text` to one row per output tuple, replacing it with the columns in `columns_ddl`.

    `make_mapper` creates the mapping function once per task. Other columns are copied to each
    output row, and null text is passed as an empty string.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    fields = to_arrow_schema(added_schema)

    def expand_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in slice_batches(batches):
            mapper = mapper or make_mapper()
            texts = batch["text"].to_pylist()
            results = [
                (row, *values)
                for row, text in enumerate(texts)
                for values in mapper(text)
            ]
            if results:
                row_indices, *values = zip(*results)
                passthrough = batch.drop_columns("text").take(list(row_indices))
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(values, fields)
                ]
                yield pa.record_batch(
                    passthrough.columns + arrays,
                    passthrough.schema.names + fields.names,
                )

    schema = StructType([*df.drop("text").schema, *added_schema])
    return df.withColumn("text", text_or_empty()).mapInArrow(expand_texts, schema)
