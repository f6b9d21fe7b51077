"""String length and normalization helpers for ids and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    regexp_replace,
    rpad,
    rtrim,
    substring,
    trim,
)

from ridelog.model import ID_WIDTH


def text_length(text: Column | str) -> Column:
    """Return the character count, excluding trailing spaces."""
    return length(rtrim(text))


def match_key(text_id: Column | str) -> Column:
    """Normalize an id for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text_id))


def as_argument(text_id: Column | str) -> Column:
    """Truncate or space-pad an id to `ID_WIDTH`, as a procedure receives it."""
    return rpad(text_id, ID_WIDTH, " ")


def argument_key(text_id: Column | str) -> Column:
    """Return the match key of a caller-supplied id. Unlike inserted ids, it is truncated first."""
    return match_key(substring(text_id, 1, ID_WIDTH))


def plain_name(name: Column | str) -> Column:
    """Normalize a name by lowercasing, trimming and collapsing repeated spaces."""
    return lower(regexp_replace(trim(name), " +", " "))
