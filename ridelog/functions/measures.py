"""Aggregation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def nulls_to_zero(*names: str) -> list[Column]:
    """Return the named columns with nulls replaced by 0."""
    return [coalesce(name, lit(0)).alias(name) for name in names]


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def truncated_mean(total: Column, count: Column) -> Column:
    """Compute `total / count` by integer division, truncating toward zero; null if `count` is 0."""
    return when(count > 0, call_function("div", total, count)).cast("int")
