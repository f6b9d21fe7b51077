"""Helpers for writing, reading and comparing small test tables."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ridelog.model import SCHEMAS, STORE_TABLES, Tables
from ridelog.sources.tables import create_small_dataframe


def write_part(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables to a data directory; omitted tables are empty."""
    for name in SCHEMAS:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_tables(data_dir):
    """Read all input tables in a data directory as lists of tuples, keyed by table name."""
    return {
        name: arrow_to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in SCHEMAS
    }


def arrow_to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df):
    return arrow_to_tuples(df.toArrow())


def make_dataframe(spark, table_name, rows):
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def make_store_state(spark, **table_rows):
    """Build an in-memory store state; omitted tables are empty."""
    return Tables.of(
        **{
            name: make_dataframe(spark, name, table_rows.get(name, []))
            for name in STORE_TABLES
        }
    )


def assert_same_rows(actual, expected):
    """Assert a DataFrame or list has the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def sql(data_dir, query):
    """Run a DuckDB query over a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return arrow_to_tuples(sql(data_dir, query))


def sql_file(job):
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(job.__code__.co_filename).with_name(f"{job.__name__}.sql")


def assert_matches_sql(result_df, job, data_dir):
    expected = sql(data_dir, sql_file(job).read_text(encoding="utf-8"))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
