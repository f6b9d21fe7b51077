"""Reports on incoming data: booking requests, caller-supplied ids and staged sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from ridelog.functions.dates import epoch_micros
from ridelog.functions.text import argument_key
from ridelog.model import SESSION_KEY, SESSION_JOIN_KEY
from ridelog.operators.joins import lookup_join, union_by_name, union_with_label
from ridelog.operators.ordered import OrderedGroups, lowest
from ridelog.relations import canonical_bike_ids, canonical_class_ids, with_bike_key
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import open_tables
from ridelog.writes.bookings import (
    prevalidate_bookings,
    select_slot_winners,
    get_requested_slots,
    with_booking_code,
)


def booking_outcomes_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count booking requests by date sent and return code, without committing any bookings."""
    tables = open_tables(spark, store_dir or data_dir)
    validated = materialize(
        prevalidate_bookings(tables, read_table(spark, data_dir, "session_requests"))
    )
    daily_counts = (
        with_booking_code(validated, select_slot_winners(validated, tables.sessions))
        .groupBy(to_date("sent_at").alias("sent_day"), "return_code")
        .agg(
            count("*").alias("requests"),
            count_distinct("rider_id").alias("rider_count"),
        )
    )
    day_total = F.sum("requests").over(Window.partitionBy("sent_day"))
    return daily_counts.withColumn("day_share", col("requests") / day_total)


def booking_bike_handover(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each booking request, find the bike's latest stored session before the requested start.

    This as-of join unions requests and sessions into one timeline per bike, then forward-fills the
    latest session. Requests sort first on equal timestamps, so only strictly earlier sessions match.
    """
    sessions = with_bike_key(open_tables(spark, store_dir or data_dir).sessions)
    requests = get_requested_slots(read_table(spark, data_dir, "session_requests"))

    def build_timeline(slots: DataFrame) -> DataFrame:
        requested = slots.withColumnRenamed("seq", "id").withColumn(
            "is_session", lit(0)
        )
        stored = sessions.withColumnRenamed("rider_id", "id").withColumn(
            "is_session", lit(1)
        )
        return union_by_name([requested, stored]).withColumn(
            "at", epoch_micros("session_date")
        )

    events = build_timeline(requests.distinct())
    order_cols = ["at", "is_session", "id"]
    latest_first = struct(
        (-col("at")).alias("age"), "id", "bike_id", "session_date", "laps"
    )
    return (
        OrderedGroups.of(
            events, ["bike_key"], order_cols, skewed_like=build_timeline(requests)
        )
        .before(previous=lowest(when(col("is_session") == 1, latest_first)))
        .rows()
        .filter(col("is_session") == 0)
        .select(
            col("id").alias("seq"),
            col("previous.session_date").alias("previous_session"),
            col("previous.id").alias("previous_rider_id"),
            col("previous.laps").alias("previous_laps"),
        )
    )


def normalize_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Map each caller-supplied spelling of a class or bike id to its canonical stored id."""
    tables = open_tables(spark, store_dir or data_dir)

    def resolve_ids(
        request_table: str, column: str, canonical_ids: DataFrame
    ) -> DataFrame:
        raw_ids = (
            read_table(spark, data_dir, request_table)
            .filter(isnotnull(column))
            .groupBy(col(column).alias("typed_id"))
            .agg(count_distinct("seq").alias("requests"))
            .withColumn("match_key", argument_key("typed_id"))
        )
        resolved = lookup_join(
            raw_ids, canonical_ids.toDF("match_key", "stored_id"), "match_key"
        )
        return resolved.select("typed_id", "match_key", "stored_id", "requests")

    ids_by_kind = {
        "class": resolve_ids(
            "rider_requests", "class_id", canonical_class_ids(tables.classes)
        ),
        "bike": resolve_ids(
            "session_requests", "bike_id", canonical_bike_ids(tables.bikes)
        ),
    }
    return union_with_label("key_kind", ids_by_kind)


def reconcile_session_imports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the session keys per day that are staged only, stored only, matching or conflicting."""
    imports = read_table(spark, data_dir, "session_imports").dropna(subset=SESSION_KEY)
    sessions = open_tables(spark, store_dir or data_dir).sessions
    staged = (
        with_bike_key(imports)
        .groupBy(SESSION_JOIN_KEY)
        .agg(
            max_by("laps", "import_id").alias("staged_laps"), lit(True).alias("staged")
        )
    )
    stored = (
        with_bike_key(sessions)
        .groupBy(SESSION_JOIN_KEY)
        .agg(min_by("laps", "bike_id").alias("stored_laps"), lit(True).alias("stored"))
    )
    in_both = col("staged") & col("stored")
    laps_match = col("staged_laps").eqNullSafe(col("stored_laps"))
    return (
        staged.join(stored, SESSION_JOIN_KEY, "full")
        .groupBy(to_date("session_date").alias("session_day"))
        .agg(
            count_if(isnull("stored")).alias("only_staged"),
            count_if(isnull("staged")).alias("only_stored"),
            count_if(in_both & laps_match).alias("same_laps"),
            count_if(in_both & ~laps_match).alias("other_laps"),
        )
    )
