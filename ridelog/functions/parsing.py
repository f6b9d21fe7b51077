"""Strict parsers for text fields. Invalid input returns null and never fails a job.

Spark's casts also accept padding, signs, time zones and partial dates, so a regex validates the
format and the cast checks that the value is valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, replace, when

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date. Leading zeros are optional for the month and day."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time of day; `2018-10-1` is parsed as midnight."""
    return _cast_if_matches(
        text, f"{_DATE_PATTERN}( {_TIME_PATTERN})?", "timestamp_ntz"
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign as the integer `data_type`; null on overflow."""
    return _cast_if_matches(text, "-?[0-9]+", data_type)


def parse_identity(text: Column) -> Column:
    """Parse an id of up to 18 digits. The limit leaves headroom for the identity counter."""
    return _cast_if_matches(text, "[0-9]{1,18}", "bigint")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def unquote(text: Column) -> Column:
    """Strip a quoted field's enclosing double quotes and unescape doubled quotes."""
    inner = text.substr(lit(2), length(text) - 2)
    return when(text.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        text
    )
