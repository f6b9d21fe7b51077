"""Streaming write procedures. A late-arriving request can override ones with a higher `seq`.

Each micro-batch reads only the stored rows within its own range of dates or rider ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from ridelog.integrity.rules import SESSION_LAPS
from ridelog.messages import ADD_SESSION, OK
from ridelog.model import SESSION_KEY, SESSION_JOIN_KEY, SLOT_KEY, Changes, Edit, Tables
from ridelog.operators.joins import lookup_join, union_by_name, filter_by_range
from ridelog.relations import with_bike_key
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import stream_table
from ridelog.store import Store
from ridelog.streaming.runner import (
    run_stream,
    filter_unprocessed,
    upsert,
    union_with_stored,
)
from ridelog.writes import bookings, laps, removals
from ridelog.writes.registrations import register_riders

REGISTRATIONS = "registrations"
BOOKINGS = "bookings"
REFUSED_BOOKINGS = "refused_bookings"
LAP_CALLS = "lap_calls"
LAP_UPDATES = "lap_updates"
REMOVED_RIDERS = "removed_riders"


def take_registrations(store: Store, requests: DataFrame) -> Changes:
    """Register a micro-batch of riders with the next ids and log every request's outcome."""
    changes = register_riders(
        store.tables(), materialize(filter_unprocessed(store, requests, REGISTRATIONS))
    )
    edits = {**changes.edits, REGISTRATIONS: Edit(add=changes.results["outcomes"])}
    return Changes(edits, next_rider_id=changes.next_rider_id)


def take_bookings(store: Store, requests: DataFrame) -> Changes:
    """Resolve slot conflicts between new requests and existing bookings, and log rejections.

    Bookings are stored as sessions immediately and retracted if an earlier call arrives late.
    """
    tables = store.tables()
    new_requests = filter_unprocessed(
        store, requests.select("seq", *SESSION_KEY), BOOKINGS, REFUSED_BOOKINGS
    )
    prevalidated = materialize(
        bookings.prevalidate_bookings(tables, new_requests).withColumn(
            "held", lit(False)
        )
    )
    valid = prevalidated.filter(isnull("refusal"))
    winners = bookings.select_slot_winners(
        prevalidated, filter_by_range(tables.sessions, valid, "session_date")
    )
    if BOOKINGS in store:
        # Slots booked by this stream look taken in sessions, but a lower seq can still win them.
        earliest_requests = valid.groupBy(SLOT_KEY).agg(F.min("seq").alias("rival"))
        stored_bookings = filter_by_range(store.read(BOOKINGS), valid, "session_date")
        conflicts = materialize(
            with_bike_key(stored_bookings).join(earliest_requests, SLOT_KEY)
        )
        winners = winners.union(conflicts.select(least("seq", "rival")))
        prevalidated = union_by_name(
            [prevalidated, conflicts.withColumn("held", lit(True))]
        )
    validated = materialize(bookings.with_booking_code(prevalidated, winners))

    new_bookings = bookings.booked_sessions(validated.filter(~col("held")))
    rejected = validated.filter(col("return_code") != OK)
    retracted = rejected.filter("held").select(SESSION_KEY)
    bookings_edit = Edit(
        add=new_bookings, remove=None if retracted.isEmpty() else retracted
    )
    rejections_edit = Edit(
        add=rejected.select("seq", "return_code", ADD_SESSION.message())
    )
    return Changes(
        {
            BOOKINGS: bookings_edit,
            "sessions": bookings_edit,
            REFUSED_BOOKINGS: rejections_edit,
        }
    )


def _get_latest_accepted_laps(calls: DataFrame) -> DataFrame:
    """Return each session's latest accepted call, if any, given all its null or valid lap calls.

    This is the highest count since the last reset to null, or else the reset itself. Without a
    reset, the count must also be at least the session's starting laps.
    """
    last_resets = (
        calls.filter(isnull("laps"))
        .groupBy(SESSION_KEY)
        .agg(F.max("seq").alias("erased"))
    )
    meets_starting_laps = isnull("starting_laps") | (
        col("laps") >= col("starting_laps")
    )
    is_eligible = coalesce(col("seq") >= col("erased"), meets_starting_laps)
    return (
        lookup_join(calls, last_resets, SESSION_KEY)
        .filter(is_eligible)
        .groupBy(*SESSION_KEY, "starting_laps")
        .agg(F.max(struct("laps", col("seq").alias("last_seq"))).alias("last"))
        .select(*SESSION_KEY, "last.*", "starting_laps")
    )


def take_lap_updates(store: Store, requests: DataFrame) -> Changes:
    """Log a micro-batch of calls and recompute their sessions' laps. Updates are idempotent."""
    calls = laps.lap_calls(requests.filter(isnull("laps") | SESSION_LAPS.holds()))

    def read_batch_range(name: str) -> DataFrame:
        keyed_calls = calls.dropna(subset=SESSION_JOIN_KEY)
        return filter_by_range(
            store.read(name), keyed_calls, "session_date", "rider_id"
        )

    targets = laps.get_referenced_sessions(read_batch_range("sessions"), calls)
    starting_laps = col("stored_laps")
    if LAP_UPDATES in store:
        # Once this stream updates a session, its stored laps are no longer its starting laps.
        targets = targets.join(read_batch_range(LAP_UPDATES), SESSION_KEY, "left")
        starting_laps = nvl2("last_seq", "starting_laps", "stored_laps")
    targets = targets.select(
        *SESSION_JOIN_KEY, "bike_id", starting_laps.alias("starting_laps")
    )
    matched = lookup_join(
        calls.distinct(), targets, SESSION_JOIN_KEY, "inner", skewed_like=calls
    )
    new_calls = materialize(matched.drop("bike_key"))
    updates = materialize(
        _get_latest_accepted_laps(
            union_with_stored(store, LAP_CALLS, new_calls, SESSION_KEY)
        )
    )
    upsert_edit = upsert(updates, SESSION_KEY)
    return Changes(
        {
            LAP_CALLS: Edit(add=new_calls),
            LAP_UPDATES: upsert_edit,
            "sessions": upsert_edit,
        }
    )


def take_rider_removals(store: Store, requests: DataFrame) -> Changes:
    """Remove riders and their sessions. A late-arriving request can only lower `removed_seq`."""
    calls = removals.first_removal_calls(requests)
    pruned_tables = Tables(
        lambda name: filter_by_range(store.read(name), requests, "rider_id")
    )
    candidates = removals.removable_riders(pruned_tables, calls)
    candidates = candidates.withColumn("removed_seq", lit(None).cast("long"))
    if REMOVED_RIDERS in store:
        already_removed = pruned_tables[REMOVED_RIDERS].withColumnRenamed(
            "sessions_deleted", "session_count"
        )
        candidates = candidates.unionByName(calls.join(already_removed, "rider_id"))
    removed = candidates.select(
        "rider_id",
        least("removed_seq", removals.removing_seq()).alias("removed_seq"),
        col("session_count").alias("sessions_deleted"),
    )
    removed = materialize(removed.filter(isnotnull("removed_seq")))
    cascade = Edit(remove=removed.select("rider_id"))
    edits = {
        REMOVED_RIDERS: upsert(removed, ["rider_id"]),
        "riders": cascade,
        "sessions": cascade,
    }
    return Changes(edits)


def stream_add_riders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Register riders as `rider_requests` arrive; return every request's outcome so far."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "rider_requests"),
        store,
        take_registrations,
        every,
    )
    return_code = col("return_code")
    is_rejected = isnull("name")
    return store.read(REGISTRATIONS).select(
        "seq",
        when(is_rejected, return_code).cast("int").alias("refusal_code"),
        "name",
        "class_id",
        when(~is_rejected, return_code).alias("rider_id"),
    )


def stream_add_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Book slots as `session_requests` arrive; return the earliest valid call for each slot."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "session_requests"), store, take_bookings, every
    )
    return store.read(BOOKINGS)


def stream_update_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update stored laps as `lap_requests` arrive; return the sessions that were updated."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "lap_requests"), store, take_lap_updates, every
    )
    return store.read(LAP_UPDATES).drop("starting_laps")


def stream_remove_riders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Remove riders and their sessions as `rider_removals` arrive; return the removed riders."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "rider_removals"),
        store,
        take_rider_removals,
        every,
    )
    return store.read(REMOVED_RIDERS)
