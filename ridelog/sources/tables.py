"""Read tables with explicit schemas, without schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelog.model import SCHEMAS
from ridelog.settings import micro_batch_size
from ridelog.sources.files import literal_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the given files and folders, or return an empty DataFrame if `paths` is empty."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows to a new folder. It is only referenced once complete, so `_SUCCESS` is omitted."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in full."""
    return read_parquet(spark, SCHEMAS[name], [table_path(data_dir, name)])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    # The file source requires a folder or a glob; a glob also matches a single-file table.
    glob = table_path(literal_path(data_dir), "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default the source skips files that are a week older than the newest one it has seen.
    return reader.options(
        maxBytesPerTrigger=micro_batch_size(spark), maxFileAge="36500d"
    ).parquet(glob)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow provides size statistics and starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
