"""Book sessions. Each slot (a bike and a timestamp) is assigned to the first valid request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, substring

from ridelog.batches import apply_batch
from ridelog.functions.dates import midnight
from ridelog.functions.guards import first_match
from ridelog.messages import ADD_SESSION, OK, CONSTRAINT_VIOLATION
from ridelog.model import (
    BOOKED_LAPS,
    FIRST_BOOKING_DAY,
    ID_WIDTH,
    SESSION_COLUMNS,
    SESSION_KEY,
    SLOT_KEY,
    Changes,
    Edit,
    Tables,
)
from ridelog.operators.first_come import get_first_requests_for_free_keys
from ridelog.relations import with_bike_key, with_parents
from ridelog.sources.scratch import materialize

SLOT_TAKEN = -6


def normalize_booking_requests(requests: DataFrame) -> DataFrame:
    """Truncate `bike_id` to `ID_WIDTH` and add `bike_key`. Does not deduplicate."""
    return with_bike_key(
        requests.withColumn("bike_id", substring("bike_id", 1, ID_WIDTH))
    )


def get_requested_slots(requests: DataFrame) -> DataFrame:
    """Return each request's `seq` and slot key, dropping rows with nulls. Does not deduplicate."""
    return normalize_booking_requests(requests).select("seq", *SLOT_KEY).dropna()


def booking_rejection_code(rider_exists: Column) -> Column:
    """Return the code of the first failed check, ignoring slot conflicts, or null if all pass.

    A call with a null date cannot have a slot conflict, so its code is also assigned here.
    """
    return first_match(
        (isnull("rider_id"), -1),
        (isnull("bike_id"), -2),
        (col("session_date") < midnight(FIRST_BOOKING_DAY), -3),
        (~rider_exists, -4),
        (isnull("stored_bike_id"), -5),
        (isnull("session_date"), CONSTRAINT_VIOLATION),
    )


def prevalidate_bookings(tables: Tables, requests: DataFrame) -> DataFrame:
    """Deduplicate calls and add `refusal` and `stored_bike_id`, without checking slot conflicts."""
    calls = normalize_booking_requests(requests)
    enriched = with_parents(calls.distinct(), tables, skewed_like=calls)
    return enriched.withColumn(
        "refusal", booking_rejection_code(col("rider_known"))
    ).drop("rider_known")


def select_slot_winners(prevalidated: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the `seq` of the first valid call for each slot not taken by a stored session."""
    candidates = prevalidated.filter(isnull("refusal"))
    return get_first_requests_for_free_keys(
        candidates, SLOT_KEY, "seq", taken=with_bike_key(sessions)
    )


def with_booking_code(prevalidated: DataFrame, winners: DataFrame) -> DataFrame:
    """Add `return_code`. The join key is `seq`, so a hot slot cannot cause skew."""
    joined = prevalidated.join(winners.withColumn("granted", lit(OK)), "seq", "left")
    return_code = coalesce("refusal", "granted", lit(SLOT_TAKEN))
    return joined.withColumn("return_code", return_code).drop("granted")


def booked_sessions(validated: DataFrame) -> DataFrame:
    """Return a new session row for each accepted call, with the call's `seq`."""
    return validated.filter(col("return_code") == OK).select(
        "seq",
        "session_date",
        "rider_id",
        col("stored_bike_id").alias("bike_id"),
        lit(BOOKED_LAPS).alias("laps"),
    )


def book_sessions(tables: Tables, requests: DataFrame) -> Changes:
    """Add a ten-lap session for each valid request whose slot is available."""
    prevalidated = materialize(
        prevalidate_bookings(tables, requests.select("seq", *SESSION_KEY))
    )
    validated = materialize(
        with_booking_code(
            prevalidated, select_slot_winners(prevalidated, tables.sessions)
        )
    )
    bookings = booked_sessions(validated)
    return Changes(
        edits={"sessions": Edit(add=bookings.select(SESSION_COLUMNS))},
        results={
            "outcomes": validated.select("seq", "return_code", ADD_SESSION.message()),
            "bookings": bookings.drop("laps"),
        },
    )


def add_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Book `session_requests` and return each request's outcome."""
    return apply_batch(
        spark, data_dir, store_dir, book_sessions, "session_requests"
    ).result()


def sessions_after_bookings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Book `session_requests` and return all sessions, with `booked_seq` set on the new ones."""
    run = apply_batch(spark, data_dir, store_dir, book_sessions, "session_requests")
    bookings = run.result("bookings").withColumnRenamed("seq", "booked_seq")
    return run.store.read("sessions").join(bookings, SESSION_KEY, "left")
