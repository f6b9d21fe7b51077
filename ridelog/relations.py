"""Join keys and relationships between the four tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ridelog.functions.text import match_key
from ridelog.model import SESSION_COLUMNS, Tables
from ridelog.operators.joins import (
    flag_present,
    lookup_join,
    materialize_if_large,
    apply_bloom_filter,
    filter_by_keys,
)


def with_class_key(df: DataFrame) -> DataFrame:
    """Add the `class_key` join key. A stored or staged `class_id` is not truncated."""
    return df.withColumn("class_key", match_key("class_id"))


def with_bike_key(df: DataFrame) -> DataFrame:
    """Add the `bike_key` join key. A stored or staged `bike_id` is not truncated."""
    return df.withColumn("bike_key", match_key("bike_id"))


def canonical_class_ids(classes: DataFrame) -> DataFrame:
    """Map each `class_key` to the `stored_class_id` that new rows use: the minimum `class_id`."""
    grouped = with_class_key(classes).groupBy("class_key")
    return grouped.agg(F.min("class_id").alias("stored_class_id"))


def canonical_bike_ids(bikes: DataFrame) -> DataFrame:
    """Map each `bike_key` to the `stored_bike_id` that new rows use: the minimum `bike_id`."""
    return (
        with_bike_key(bikes)
        .groupBy("bike_key")
        .agg(F.min("bike_id").alias("stored_bike_id"))
    )


def with_parents(df: DataFrame, tables: Tables, skewed_like: DataFrame) -> DataFrame:
    """Add `rider_known` and `stored_bike_id` (null for an unknown bike) to candidate sessions."""
    flagged = flag_present(df, tables.riders, "rider_id", "rider_known", skewed_like)
    return lookup_join(
        flagged, canonical_bike_ids(tables.bikes), "bike_key", skewed_like=skewed_like
    )


def with_rider_class(df: DataFrame, riders: DataFrame, how: str = "inner") -> DataFrame:
    """Add the stored `class_id` of each row's rider; a `left` join keeps unmatched rows."""
    return lookup_join(df, riders.select("rider_id", "class_id"), "rider_id", how)


def enrolled_riders(tables: Tables) -> DataFrame:
    """Return the riders whose `class_id` has an exact match in the classes table."""
    return lookup_join(
        tables.riders, tables.classes.select("class_id"), "class_id", "left_semi"
    )


def get_rider_sessions(riders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions of the given riders."""
    return filter_by_keys(sessions, riders.select("rider_id")).select(SESSION_COLUMNS)


def get_rider_bikes(
    riders: DataFrame, sessions: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Return the bikes used by the given riders, deduplicating rider-bike pairs before joining."""
    rider_ids = materialize_if_large(riders.select("rider_id"))
    rider_bikes = apply_bloom_filter(
        sessions.select("rider_id", "bike_id"), rider_ids
    ).distinct()
    used_bike_ids = (
        rider_bikes.join(rider_ids, "rider_id", "left_semi")
        .select("bike_id")
        .distinct()
    )
    return bikes.join(used_bike_ids, "bike_id", "left_semi")


def session_counts(sessions: DataFrame) -> DataFrame:
    """Return `session_count` for each `rider_id` with at least one session."""
    return sessions.groupBy("rider_id").agg(count("*").alias("session_count"))
