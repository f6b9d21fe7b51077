"""Read-only previews of how pending requests and raw lines would be processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by

from ridelog.loads.raw_lines import parse_bike_lines, parse_session_lines
from ridelog.messages import ADD_SESSION
from ridelog.model import SEASON_CLOSE, SESSION_KEY, SESSION_JOIN_KEY, SLOT_KEY
from ridelog.operators.edits import delete_by_key, delete_by_subquery, update_by_key
from ridelog.operators.joins import lookup_join, prefilter_by_keys
from ridelog.operators.ordered import assign_identity
from ridelog.relations import with_bike_key
from ridelog.sources.tables import read_table
from ridelog.store import open_tables
from ridelog.writes.bookings import prevalidate_bookings, get_requested_slots
from ridelog.writes.laps import lap_calls, get_referenced_sessions


def reserved_rider_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider id each registration request would get if all of them were accepted."""
    requests = read_table(spark, data_dir, "rider_requests").select("seq")
    return assign_identity(
        requests, "seq", "rider_id", open_tables(spark, data_dir).next_rider_id
    )


def bike_line_dates(
    spark: SparkSession, data_dir: str, run_date: date | None = SEASON_CLOSE
) -> DataFrame:
    """Return well-formed bike lines, with omitted dates defaulting to the run date."""
    lines = parse_bike_lines(read_table(spark, data_dir, "import_lines"), run_date)
    return lines.filter(~col("malformed")).select("line_id", "bike_id", "stable_date")


def session_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed start time of each raw session line, or null if the line is malformed."""
    lines = parse_session_lines(read_table(spark, data_dir, "import_lines"))
    return lines.select("line_id", "session_date")


def _load_validated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "session_requests").drop("sent_at")
    return prevalidate_bookings(open_tables(spark, data_dir), requests)


def booking_prechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking request's first validation error or null, ignoring slot conflicts."""
    return _load_validated_bookings(spark, data_dir).select(
        "seq", col("refusal").alias("refusal_code")
    )


def booking_refusal_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error message for each invalid booking request, ignoring slot conflicts."""
    validated = _load_validated_bookings(spark, data_dir).withColumnRenamed(
        "refusal", "return_code"
    )
    return validated.filter(isnotnull("return_code")).select(
        "seq", ADD_SESSION.message()
    )


def bookings_without_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking requests whose `rider_id` is null or unknown."""
    requests = read_table(spark, data_dir, "session_requests").select("seq", "rider_id")
    riders = open_tables(spark, data_dir).riders.select("rider_id")
    unmatched = lookup_join(
        requests.distinct(), riders, "rider_id", "left_anti", skewed_like=requests
    )
    return unmatched.select(requests.columns)


def bookings_of_stored_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking requests whose bike and start time conflict with an existing session."""
    slots = get_requested_slots(read_table(spark, data_dir, "session_requests"))
    existing = prefilter_by_keys(
        with_bike_key(open_tables(spark, data_dir).sessions), slots, SLOT_KEY
    )
    booked = existing.select(SLOT_KEY).distinct()
    conflicts = lookup_join(
        slots.distinct(), booked, SLOT_KEY, "left_semi", skewed_like=slots
    )
    return conflicts.select(slots.columns)


def lowering_lap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap requests whose count is lower than the session's stored lap count."""
    calls = lap_calls(read_table(spark, data_dir, "lap_requests"))
    sessions = get_referenced_sessions(open_tables(spark, data_dir).sessions, calls)
    matched = lookup_join(
        calls.distinct(), sessions, SESSION_JOIN_KEY, "inner", skewed_like=calls
    )
    return matched.filter(col("laps") < col("stored_laps")).select(
        "seq", "laps", "stored_laps"
    )


def sessions_with_staged_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions with the latest staged laps applied by exact key, without validation."""
    staged = read_table(spark, data_dir, "session_imports")
    latest = staged.groupBy(SESSION_KEY).agg(max_by("laps", "import_id").alias("laps"))
    return update_by_key(open_tables(spark, data_dir).sessions, latest, SESSION_KEY)


def riders_staying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riders that would remain if every removal request were applied."""
    ids_to_delete = (
        read_table(spark, data_dir, "rider_removals").select("rider_id").distinct()
    )
    return delete_by_key(open_tables(spark, data_dir).riders, ids_to_delete)


def sessions_without_classless_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that would remain after deleting those of riders without a class."""
    tables = open_tables(spark, data_dir)
    classless_rider_ids = tables.riders.filter(isnull("class_id")).select("rider_id")
    return delete_by_subquery(tables.sessions, classless_rider_ids)
