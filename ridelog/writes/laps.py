"""Record lap counts. A count cannot decrease unless it is first reset to null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ridelog.batches import Delivery, apply_batch
from ridelog.functions.guards import first_match
from ridelog.functions.measures import nulls_to_zero
from ridelog.functions.text import argument_key
from ridelog.integrity.rules import SESSION_LAPS
from ridelog.messages import OK, CONSTRAINT_VIOLATION, UPDATE_SESSION
from ridelog.model import (
    SESSION_COLUMNS,
    SESSION_KEY,
    SESSION_JOIN_KEY,
    Changes,
    Edit,
    Tables,
)
from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.operators.ordered import OrderedGroups, running_max, lowest, total
from ridelog.relations import with_bike_key
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import Store


def lap_calls(requests: DataFrame) -> DataFrame:
    """Return the requests with a normalized session join key. Does not deduplicate."""
    keyed = requests.withColumn("bike_key", argument_key("bike_id"))
    return keyed.select("seq", *SESSION_JOIN_KEY, "laps")


def get_referenced_sessions(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the minimum `bike_id` and its `stored_laps` for each referenced session join key."""
    requested_keys = calls.select(SESSION_JOIN_KEY).distinct()
    stored_values = struct("bike_id", col("laps").alias("stored_laps"))
    return (
        with_bike_key(sessions)
        .join(requested_keys, SESSION_JOIN_KEY, "left_semi")
        .groupBy(SESSION_JOIN_KEY)
        .agg(F.min(stored_values).alias("stored"))
        .select(*SESSION_JOIN_KEY, "stored.*")
    )


def validate_lap_calls(matched: DataFrame) -> DataFrame:
    """Add `current_laps` (the count just before each call) and `return_code`.

    `matched` holds distinct calls with their session's `bike_id` (null if unmatched) and
    `stored_laps`. A count rejected as too low cannot raise the running maximum, so `current_laps`
    is the highest valid count since the last reset to null. No call therefore needs another
    call's validation result.
    """
    session_exists = isnotnull("bike_id")
    reset_seq = when(session_exists & isnull("laps"), col("seq"))
    valid_laps = when(session_exists & SESSION_LAPS.holds(), col("laps")).alias("laps")
    calls = (
        OrderedGroups.of(materialize(matched), SESSION_JOIN_KEY, "seq")
        .through(erased_at=running_max(reset_seq))
        .before(best=running_max(struct("erased_at", valid_laps)))
        .rows()
    )
    current_laps = greatest(
        "best.laps", when(isnull("best.erased_at"), col("stored_laps"))
    )
    return_code = first_match(
        (isnull("rider_id"), -1),
        (isnull("bike_key"), -2),
        (isnull("session_date"), -3),
        (~session_exists, -4),
        (col("laps") < current_laps, -5),
        (SESSION_LAPS.broken(), CONSTRAINT_VIOLATION),
        otherwise=OK,
    )
    return calls.select(
        *matched.columns,
        current_laps.alias("current_laps"),
        return_code.alias("return_code"),
    )


def validate_lap_requests(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate requests against stored sessions; see `validate_lap_calls`."""
    calls = lap_calls(requests)
    targets = get_referenced_sessions(sessions, calls)
    return validate_lap_calls(
        lookup_join(calls.distinct(), targets, SESSION_JOIN_KEY, skewed_like=calls)
    )


def accepted_lap_calls(validated: DataFrame) -> DataFrame:
    """Return each accepted call's `seq`, session key, prior `current_laps` and new `laps`."""
    accepted = validated.filter(col("return_code") == OK)
    return accepted.select("seq", *SESSION_KEY, "current_laps", "laps")


def final_laps(validated: DataFrame) -> DataFrame:
    """Return `stored_laps` and the latest accepted `laps` per session with an accepted call."""
    return (
        validated.filter(col("return_code") == OK)
        .groupBy(*SESSION_KEY, "stored_laps")
        .agg(max_by("laps", "seq").alias("laps"))
    )


def build_laps_edit(updates: DataFrame) -> Edit:
    """Build an edit that replaces the sessions whose `laps` differ from their `stored_laps`."""
    changed = updates.filter(~col("laps").eqNullSafe(col("stored_laps")))
    return Edit(
        add=changed.select(SESSION_COLUMNS),
        remove=changed.select(SESSION_KEY),
        primary=True,
    )


def record_laps(tables: Tables, requests: DataFrame) -> Changes:
    """Update the laps of existing sessions. No session is added or removed."""
    validated = materialize(validate_lap_requests(tables.sessions, requests))
    outcomes = validated.select("seq", "return_code", UPDATE_SESSION.message())
    return Changes(
        edits={"sessions": build_laps_edit(materialize(final_laps(validated)))},
        results={"outcomes": outcomes, "accepted": accepted_lap_calls(validated)},
    )


def lap_versions(*runs: DataFrame) -> DataFrame:
    """Build each changed session's lap history from the `accepted_lap_calls` of successive runs."""

    def build_version(*values: Column) -> Column:
        names = ("version_no", "laps", "from_seq", "to_seq")
        return struct(
            *[value.alias(name) for name, value in zip(names, values, strict=True)]
        )

    is_changed = ~col("laps").eqNullSafe(col("current_laps"))
    accepted = union_by_name(
        calls.withColumn("run", lit(run)) for run, calls in enumerate(runs)
    )
    numbered = (
        OrderedGroups.of(
            materialize(accepted.filter(is_changed)), SESSION_KEY, ["run", "seq"]
        )
        .through(number=total(lit(1)))
        .after(following=lowest(struct("run", "seq")))
        .rows()
    )
    version_no = col("number").cast("int")
    seq = col("seq")
    updated = build_version(version_no, col("laps"), seq, col("following.seq"))
    initial = build_version(lit(0), col("current_laps"), lit(None), seq)
    versions = when(version_no == 1, array(initial, updated)).otherwise(array(updated))
    return numbered.select(*SESSION_KEY, inline(versions))


def update_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `lap_requests` and return each request's outcome."""
    return apply_batch(spark, data_dir, store_dir, record_laps, "lap_requests").result()


def sessions_after_lap_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply `lap_requests` and return all sessions, each with its number of accepted updates."""
    run = apply_batch(spark, data_dir, store_dir, record_laps, "lap_requests")
    accepted = run.result("accepted")
    update_counts = accepted.groupBy(SESSION_KEY).agg(
        count("*").alias("accepted_updates")
    )
    sessions = run.store.read("sessions").join(update_counts, SESSION_KEY, "left")
    return sessions.select(*SESSION_COLUMNS, *nulls_to_zero("accepted_updates"))


def lap_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save and return the lap version history that `lap_requests` produce for each session.

    Calls already applied to the store use their saved validation results. Pending calls are
    validated against the current sessions but are not applied.
    """
    store = Store(spark, store_dir, start_from=data_dir)
    calls = Delivery.of(
        store, "lap_requests", read_table(spark, data_dir, "lap_requests")
    )
    pending = accepted_lap_calls(
        validate_lap_requests(store.read("sessions"), calls.fresh)
    )
    history = Changes(
        results={"history": lap_versions(*calls.saved("accepted"), pending)}
    )
    return store.aside("lap_history").commit("latest", history).result("history")
