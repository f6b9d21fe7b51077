"""Schemas of the four stored tables and their inputs, and the types that describe table changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column widths, in characters.
ID_WIDTH = 6
NAME_WIDTH = 50
DESCRIPTION_WIDTH = 51

MIN_NAME_LENGTH = 5
MIN_LAPS = 10
BOOKED_LAPS = 10
FIRST_RIDER_ID = 10

# A stored session starts after midnight of the opening day; bookings open one day later.
OPENING_DAY = date(2017, 9, 1)
FIRST_BOOKING_DAY = date(2017, 9, 2)

# The first day after the stored season, used as the default run date for reports.
SEASON_CLOSE = date(2021, 9, 1)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "classes": _schema(class_id=_TEXT, class_description=_TEXT),
    "bikes": _schema(bike_id=_TEXT, stable_date=DateType()),
    "riders": _schema(rider_id=_LONG, name=_TEXT, class_id=_TEXT),
    "sessions": _schema(session_date=_TIME, rider_id=_LONG, bike_id=_TEXT, laps=_INT),
    "rider_requests": _schema(seq=_LONG, name=_TEXT, class_id=_TEXT),
    "session_requests": _schema(
        seq=_LONG, rider_id=_LONG, bike_id=_TEXT, session_date=_TIME, sent_at=_TIME
    ),
    "lap_requests": _schema(
        seq=_LONG,
        rider_id=_LONG,
        bike_id=_TEXT,
        session_date=_TIME,
        laps=_INT,
        sent_at=_TIME,
    ),
    "rider_removals": _schema(seq=_LONG, rider_id=_LONG, force_delete=BooleanType()),
    "class_removals": _schema(seq=_LONG, class_id=_TEXT),
    "report_requests": _schema(seq=_LONG, report=_TEXT, class_id=_TEXT, rider_id=_LONG),
    "session_imports": _schema(
        import_id=_LONG,
        batch_id=_LONG,
        session_date=_TIME,
        rider_id=_LONG,
        bike_id=_TEXT,
        laps=_INT,
    ),
    "import_lines": _schema(
        line_id=_LONG, file_name=_TEXT, table_name=_TEXT, line=_TEXT
    ),
}

# In foreign key dependency order: parent tables before child tables.
STORE_TABLES = ("classes", "bikes", "riders", "sessions")

RIDER_COLUMNS = SCHEMAS["riders"].fieldNames()
SESSION_COLUMNS = SCHEMAS["sessions"].fieldNames()

# A session's stored key, its join key for matching requests, and the key of a bike's time slot.
SESSION_KEY = ["session_date", "rider_id", "bike_id"]
SESSION_JOIN_KEY = ["session_date", "rider_id", "bike_key"]
SLOT_KEY = ["session_date", "bike_key"]

# This sort order clusters sessions by rider, so lookups by rider and bike can skip data using
# Parquet statistics, and deleting a rider rewrites few files.
SESSION_ORDER = ["rider_id", "bike_id", "session_date"]


class Tables:
    """A snapshot of the store. Each table is loaded lazily on first access."""

    def __init__(
        self, loader: Callable[[str], DataFrame], next_rider_id: int | None = None
    ):
        self._load = cache(loader)
        self._saved_counter = next_rider_id

    @classmethod
    def of(cls, next_rider_id: int | None = None, **dataframes: DataFrame) -> Tables:
        """Create a snapshot from DataFrames keyed by table name."""
        return cls(dataframes.__getitem__, next_rider_id)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    @property
    def classes(self) -> DataFrame:
        return self["classes"]

    @property
    def bikes(self) -> DataFrame:
        return self["bikes"]

    @property
    def riders(self) -> DataFrame:
        return self["riders"]

    @property
    def sessions(self) -> DataFrame:
        return self["sessions"]

    @cached_property
    def next_rider_id(self) -> int:
        """The saved ID counter, falling back to the maximum rider ID plus one."""
        if self._saved_counter is not None:
            return self._saved_counter
        max_rider_id = self.riders.agg(F.max("rider_id")).first()[0]
        return FIRST_RIDER_ID if max_rider_id is None else max_rider_id + 1


@dataclass(frozen=True)
class Edit:
    """A change to one table: rows matching `remove` are deleted, then `add` is appended.

    `remove` holds distinct keys, and its columns define the join key. An update is a delete plus
    an insert. `replace` overwrites the whole table. `primary` marks the join key as the table's
    primary key, which skips skew detection without affecting the result.
    """

    add: DataFrame | None = None
    remove: DataFrame | None = None
    replace: bool = False
    primary: bool = False


@dataclass(frozen=True)
class Changes:
    """A procedure's output: edits by table, results to persist, and the new rider ID counter.

    `follow_up` receives the edited tables and adds results and edits of other tables to the same
    commit. Derived data can then read an edited table back instead of recomputing the edit.
    """

    edits: Mapping[str, Edit] = field(default_factory=dict)
    results: Mapping[str, DataFrame] = field(default_factory=dict)
    next_rider_id: int | None = None
    follow_up: Callable[[Tables], Changes] | None = None
