"""Report arguments, passed directly or as rows of `report_requests`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ridelog.functions.text import argument_key, match_key

# Default class for the single-class report jobs.
DEFAULT_CLASS = "club_a"


def apply_report_filters(
    df: DataFrame, class_id: str | None = None, rider_id: int | None = None
) -> DataFrame:
    """Apply the optional filters. `class_id` is truncated and matched like a call argument."""
    if class_id is not None:
        df = df.filter(match_key("class_id") == argument_key(lit(class_id)))
    if rider_id is not None:
        df = df.filter(col("rider_id") == rider_id)
    return df


def select_report_calls(requests: DataFrame, *reports: str) -> DataFrame:
    """Select the calls for the named reports and derive `class_key` from their class argument."""
    calls = requests.filter(col("report").isin(*reports))
    return calls.withColumn("class_key", argument_key("class_id"))
