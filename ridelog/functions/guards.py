"""Build CASE WHEN expressions from ordered conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Return the value of the first matching case. Null conditions are treated as false."""
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)
