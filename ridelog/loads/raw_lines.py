"""Parse raw comma-separated lines and import the riders and bikes they contain.

Spark's CSV reader tolerates stray quotes and missing fields. Imports must reject those rows, so
lines are matched against an explicit grammar instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    isnull,
    regexp_extract,
    rtrim,
    size,
    split,
    transform,
    when,
)

from ridelog.batches import apply_load
from ridelog.functions import parsing
from ridelog.functions.guards import first_match
from ridelog.functions.text import text_length
from ridelog.integrity.rules import BIKE_PATTERN, NAME_LENGTH
from ridelog.loads.inserts import (
    LOADED,
    accept_first_per_key,
    next_rider_id_after,
    default_stable_date,
    split_loaded,
)
from ridelog.loads.text_files import read_text_files
from ridelog.model import (
    ID_WIDTH,
    NAME_WIDTH,
    RIDER_COLUMNS,
    SEASON_CLOSE,
    SESSION_COLUMNS,
    Changes,
    Edit,
    Tables,
)
from ridelog.operators.joins import lookup_join
from ridelog.relations import canonical_class_ids, with_bike_key, with_class_key
from ridelog.sources.scratch import materialize
from ridelog.store import Run

_LINEAGE_COLUMNS = ["line_id", "file_name", "line"]

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RIDER_LINE = rf"\A{_FIELD},{_FIELD},{_FIELD}\z"


def _with_fields(lines: DataFrame, table: str, fields: Column) -> DataFrame:
    return lines.filter(col("table_name") == table).select(
        *_LINEAGE_COLUMNS, fields.alias("fields")
    )


def _field(index: int) -> Column:
    return parsing.empty_as_null(get("fields", index))


def _is_unparseable(index: int, name: str) -> Column:
    return _field(index).isNotNull() & isnull(name)


def _typed(
    fields: DataFrame, exprs: dict[str, Column], is_invalid: Column
) -> DataFrame:
    """Parse fields into typed columns and a `malformed` flag; malformed rows get null values."""
    parsed = fields.withColumns(exprs).withColumn(
        "malformed", isnull("fields") | is_invalid
    )
    value_cols = [when(~col("malformed"), col(name)).alias(name) for name in exprs]
    return parsed.select(*_LINEAGE_COLUMNS, *value_cols, "malformed")


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Parse `session_date,rider_id,bike_id,laps`, without quote handling or trimming."""
    exprs = {
        "session_date": parsing.parse_timestamp(_field(0)),
        "rider_id": parsing.parse_integer(_field(1), "bigint"),
        "bike_id": _field(2),
        "laps": parsing.parse_integer(_field(3), "int"),
    }
    parse_failed = (
        _is_unparseable(0, "session_date")
        | _is_unparseable(1, "rider_id")
        | _is_unparseable(3, "laps")
    )
    fields = _with_fields(lines, "sessions", split("line", ","))
    return _typed(fields, exprs, (size("fields") != len(exprs)) | parse_failed)


def parse_rider_lines(lines: DataFrame) -> DataFrame:
    """Parse `rider_id,name,class_id`; any field may be enclosed in double quotes."""
    groups = array(*[regexp_extract("line", _RIDER_LINE, group) for group in (1, 2, 3)])
    quoted = _with_fields(lines, "riders", when(col("line").rlike(_RIDER_LINE), groups))
    fields = quoted.withColumn("fields", transform("fields", parsing.unquote))
    exprs = {
        "rider_id": parsing.parse_identity(_field(0)),
        "name": _field(1),
        "class_id": _field(2),
    }
    return _typed(fields, exprs, _is_unparseable(0, "rider_id"))


def parse_bike_lines(lines: DataFrame, run_date: date | None = None) -> DataFrame:
    """Parse `bike_id[,stable_date]`. An omitted date becomes the run date; an empty one is null."""
    default_if_omitted = when(size("fields") == 1, default_stable_date(run_date))
    exprs = {
        "bike_id": rtrim(_field(0)),
        "stable_date": default_if_omitted.otherwise(parsing.parse_date(_field(1))),
    }
    fields = _with_fields(lines, "bikes", split("line", ","))
    return _typed(
        fields, exprs, (size("fields") > len(exprs)) | _is_unparseable(1, "stable_date")
    )


def stage_session_lines(_: Tables, lines: DataFrame) -> Changes:
    """Stage well-formed session lines as the typed `staged` result, without constraint checks."""
    parsed = materialize(parse_session_lines(lines))
    return Changes(
        results={
            "outcomes": parsed.drop("file_name", "line"),
            "staged": parsed.filter(~col("malformed")).select(
                "line_id", *SESSION_COLUMNS
            ),
            "quarantine": parsed.filter("malformed").select(_LINEAGE_COLUMNS),
        }
    )


def load_rider_lines(tables: Tables, lines: DataFrame) -> Changes:
    """Insert valid riders with explicit ids and advance the identity counter past them."""
    riders = with_class_key(parse_rider_lines(lines))
    riders = lookup_join(riders, canonical_class_ids(tables.classes), "class_key")
    status = first_match(
        (col("malformed"), "malformed"),
        (isnull("rider_id") | isnull("name"), "required"),
        (
            (text_length("name") > NAME_WIDTH) | (text_length("class_id") > ID_WIDTH),
            "too_wide",
        ),
        (NAME_LENGTH.broken(), "short_name"),
        (isnotnull("class_id") & isnull("stored_class_id"), "unknown_class"),
    )
    validated = riders.withColumn("status", status)
    outcomes = accept_first_per_key(validated, ["rider_id"], "line_id", tables.riders)
    loaded, rejected = split_loaded(outcomes)
    added = loaded.withColumn("class_id", col("stored_class_id")).select(RIDER_COLUMNS)
    results = {
        "outcomes": outcomes.select("line_id", "status", *RIDER_COLUMNS),
        "quarantine": rejected.select(*_LINEAGE_COLUMNS, "status"),
    }
    return Changes(
        {"riders": Edit(add=added)}, results, next_rider_id_after(tables, added)
    )


def load_bike_lines(
    tables: Tables, lines: DataFrame, run_date: date | None = None
) -> Changes:
    """Insert valid new bikes. An omitted `stable_date` defaults to `run_date`, or else today."""
    status = first_match(
        (col("malformed"), "malformed"),
        (isnull("bike_id") | isnull("stable_date"), "required"),
        (BIKE_PATTERN.broken(), "bad_id"),
    )
    bikes = with_bike_key(parse_bike_lines(lines, run_date)).withColumn(
        "status", status
    )
    outcomes = accept_first_per_key(
        bikes, ["bike_key"], "line_id", with_bike_key(tables.bikes)
    )
    loaded, rejected = split_loaded(outcomes)
    columns = tables.bikes.columns
    value_cols = [
        when(col("status") == LOADED, col(name)).alias(name) for name in columns
    ]
    results = {
        "outcomes": outcomes.select("line_id", "status", *value_cols),
        "quarantine": rejected.select(*_LINEAGE_COLUMNS, "status"),
    }
    return Changes({"bikes": Edit(add=loaded.select(columns))}, results)


def _run_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    text_dir: str | None,
    table: str,
    procedure: Callable[..., Changes],
    **options: object,
) -> Run:
    """Run `procedure` on `import_lines`, or on the files in `text_dir` as lines for `table`."""
    lines = (
        "import_lines" if text_dir is None else read_text_files(spark, text_dir, table)
    )
    return apply_load(spark, data_dir, store_dir, procedure, lines, **options)


def read_session_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse raw session lines into typed rows and quarantine malformed lines."""
    return _run_import(
        spark, data_dir, store_dir, text_dir, "sessions", stage_session_lines
    ).result()


def import_riders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Import raw rider lines, enforcing all rider constraints; return each line's status."""
    return _run_import(
        spark, data_dir, store_dir, text_dir, "riders", load_rider_lines
    ).result()


def import_bikes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    text_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Import raw bike lines, enforcing the id pattern and primary key; return each line's status.

    An omitted `stable_date` defaults to `run_date`, or today if that is not given.
    """
    run = _run_import(
        spark,
        data_dir,
        store_dir,
        text_dir,
        "bikes",
        load_bike_lines,
        run_date=run_date,
    )
    return run.result()


def import_bikes_at_season_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `import_bikes` as of `SEASON_CLOSE`, regardless of the current date."""
    return import_bikes(spark, data_dir, store_dir, run_date=SEASON_CLOSE)
