"""Calendar arithmetic on local times. Nothing here depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    dayofmonth,
    lit,
    lpad,
    monthname,
    to_date,
    trunc,
    year,
)


def midnight(day: date) -> Column:
    """The start of a day, as a local time."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """A constant date."""
    return lit(day.isoformat()).cast("date")


def month_start(time: Column | str) -> Column:
    """The first day of a local time's month."""
    return trunc(to_date(time), "month")


def epoch_micros(time: str) -> Column:
    """A local time as whole microseconds since 1970-01-01 00:00."""
    elapsed = col(time) - midnight(date(1970, 1, 1))
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def date_label(time: Column | str) -> Column:
    """A day as messages show it, in eleven characters: `Sep  1 2017`."""
    day = to_date(time)
    return concat(
        monthname(day),
        lpad(dayofmonth(day).cast("string"), 3, " "),
        lit(" "),
        lpad(year(day).cast("string"), 4, "0"),
    )
