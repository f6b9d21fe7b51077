"""Helpers for bike ids such as `042H-A`: a three-digit number, a brand and a time code."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, rtrim, substring, upper, when

# Brand letters and time codes, in the order in which ids are issued.
BRANDS = "HYS"
TIME_CODES = "AP"
BIKE_NUMBERS = 1000

# Use `\z` rather than `$`, which would accept a trailing newline.
_PATTERN = rf"(?i)\A[0-9]{{3}}[{BRANDS}]-[{TIME_CODES}]\z"


def is_well_formed(bike_id: Column | str) -> Column:
    """Check whether an id matches the pattern, ignoring case and trailing spaces."""
    return rtrim(bike_id).rlike(_PATTERN)


def compose_bike_id(number: Column, brand: Column, time_code: Column) -> Column:
    """Build a bike id from its number, brand and time code."""
    return concat(lpad(number.cast("string"), 3, "0"), brand, lit("-"), time_code)


def bike_id_parts(bike_id: Column | str) -> dict[str, Column]:
    """Extract `bike_number`, `brand` and `time_code`; all are null if the id is malformed."""
    parts = {
        "bike_number": substring(bike_id, 1, 3).try_cast("int"),
        "brand": upper(substring(bike_id, 4, 1)),
        "time_code": upper(substring(bike_id, 6, 1)),
    }
    return {name: when(is_well_formed(bike_id), part) for name, part in parts.items()}
