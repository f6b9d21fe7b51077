"""Compute the effects of a mixed log of write calls without executing them sequentially.

Every row has one lifetime, from `born` to `gone`: classes are never added, rider ids are never
reused, and a session is deleted only with its rider. Lifetimes are derived table by table, and a
call's outcome is determined by comparing its log position with them.

There is one circular dependency. An unforced removal succeeds only if its rider has no earlier
booking, and a booking may get its slot only because such a removal deleted a competing rider. The
`fates` module finds the unique consistent solution.

In this module `seq` holds a call's log position: its seq, with its table index as the tenths digit.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ridelog.model import RIDER_COLUMNS, SESSION_KEY, SESSION_JOIN_KEY, SLOT_KEY, Tables
from ridelog.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from ridelog.plans.fates import resolve_booking_removal_conflicts, with_removal_outcome
from ridelog.relations import (
    canonical_bike_ids,
    canonical_class_ids,
    with_bike_key,
    with_class_key,
)
from ridelog.sources.scratch import materialize, materialize_all, run_concurrently
from ridelog.writes import bookings, laps, removals
from ridelog.writes.registrations import validate_registrations

_SHORT_SEQ_DIGITS = 16
_ANY_SEQ_DIGITS = 19


class CallLog(NamedTuple):
    """The five tables of write calls. Field order breaks ties between calls with the same seq."""

    rider_requests: DataFrame
    session_requests: DataFrame
    lap_requests: DataFrame
    rider_removals: DataFrame
    class_removals: DataFrame


@dataclass(frozen=True)
class CallOrdering:
    """A decimal encoding of log positions for calls whose `seq` has at most `digits` digits."""

    digits: int

    @classmethod
    def fitting(cls, *calls: DataFrame) -> CallOrdering:
        """Use the lower precision if all calls fit: up to 18 digits, a decimal is as cheap as a long."""
        seqs_df = union_by_name(df.select("seq") for df in calls)
        max_seq = 10**_SHORT_SEQ_DIGITS - 1
        overflow_count = seqs_df.filter(~col("seq").between(-max_seq, max_seq)).count()
        return cls(_ANY_SEQ_DIGITS if overflow_count else _SHORT_SEQ_DIGITS)

    def of(self, calls: DataFrame, table_index: int) -> DataFrame:
        """Replace each call's `seq` with its log position."""
        position = self._typed(col("seq")) + lit(Decimal(table_index) / 10)
        return calls.withColumn("seq", self._typed(position))

    @property
    def always(self) -> Column:
        """Sentinel position before all calls, used as `born` for rows that are already stored."""
        return self._typed(lit(-(Decimal(10) ** self.digits)))

    @property
    def never(self) -> Column:
        """Sentinel position after all calls, used as `gone` for rows that are never deleted."""
        return self._typed(lit(Decimal(10) ** self.digits))

    def _typed(self, value: Column) -> Column:
        return value.cast(f"decimal({self.digits + 2}, 1)")


def original_seq() -> Column:
    """Recover the original `seq` from a log position."""
    return floor("seq").cast("long").alias("seq")


def is_active() -> Column:
    """Check whether a call's target row exists at its position, including the call that deletes it."""
    return (col("born") < col("seq")).eqNullSafe(True) & (col("seq") <= col("gone"))


@dataclass(frozen=True)
class History:
    """The lifetimes of classes and riders, and the outcomes of insert and update calls."""

    turns: CallOrdering
    log: CallLog
    classes: DataFrame
    riders: DataFrame
    registrations: DataFrame
    bookings: DataFrame
    lap_calls: DataFrame


def build_history(tables: Tables, log: CallLog, *read_calls: DataFrame) -> History:
    """Build the history that results from applying all calls to the tables in log order.

    `read_calls` are additional call tables that must fit the same position encoding as the log.
    """
    ordering = CallOrdering.fitting(*log, *read_calls)
    log = CallLog(
        *[ordering.of(calls, table_index) for table_index, calls in enumerate(log)]
    )
    booking_calls = bookings.normalize_booking_requests(
        log.session_requests.select("seq", *SESSION_KEY)
    )
    lap_calls = laps.lap_calls(log.lap_requests)

    def compute_lifetimes() -> tuple[DataFrame, DataFrame, DataFrame]:
        classes_df = materialize(
            _class_lifetimes(tables.classes, log.class_removals, ordering)
        )
        validated_df = validate_registrations(
            log.rider_requests, classes_df, is_active(), tables.next_rider_id
        )
        registrations_df = materialize(validated_df)
        provisional_riders_df = _provisional_rider_lifetimes(
            tables, classes_df, registrations_df, log.rider_removals, ordering
        )
        return classes_df, registrations_df, materialize(provisional_riders_df)

    (
        (classes_df, registrations_df, provisional_riders_df),
        slot_holders_df,
        referenced_sessions_df,
    ) = run_concurrently(
        lap_calls.sparkSession,
        [
            compute_lifetimes,
            lambda: materialize(
                _get_stored_slot_holders(tables.sessions, booking_calls)
            ),
            lambda: materialize(
                laps.get_referenced_sessions(tables.sessions, lap_calls)
            ),
        ],
    )
    bookings_df, riders_df = _validate_bookings(
        booking_calls, tables.bikes, slot_holders_df, provisional_riders_df, ordering
    )
    validated_laps_df = materialize(
        _validate_laps(
            lap_calls, referenced_sessions_df, bookings_df, riders_df, ordering
        )
    )
    return History(
        ordering,
        log,
        classes_df,
        riders_df,
        registrations_df,
        bookings_df,
        validated_laps_df,
    )


def _class_lifetimes(
    classes_df: DataFrame, requests_df: DataFrame, ordering: CallOrdering
) -> DataFrame:
    removed_df = removals.get_classes_to_remove(
        classes_df, removals.class_removal_calls(requests_df)
    )
    joined_df = canonical_class_ids(classes_df).join(removed_df, "class_key", "left")
    return joined_df.withColumns(
        {"born": ordering.always, "gone": coalesce("gone", ordering.never)}
    )


def _provisional_rider_lifetimes(
    tables: Tables,
    classes_df: DataFrame,
    registrations_df: DataFrame,
    removals_df: DataFrame,
    ordering: CallOrdering,
) -> DataFrame:
    """Return stored and new riders, with `gone` as an upper bound on their removal position.

    `doubt` is the position of an earlier unforced removal of a rider without stored sessions. Only
    the first one matters: a booking that blocks it also blocks all later ones.
    """
    accepted_df = registrations_df.filter(isnotnull("rider_id")).withColumnRenamed(
        "seq", "born"
    )
    riders_df = union_by_name(
        [tables.riders.withColumn("born", ordering.always), accepted_df]
    )
    riders_df = riders_df.select(*RIDER_COLUMNS, "born")

    matched_df = lookup_join(
        removals_df, riders_df.select("rider_id", "born"), "rider_id", "inner"
    )
    calls = removals.first_removal_calls(matched_df.filter(col("seq") > col("born")))
    session_riders_df = (
        prefilter_by_keys(tables.sessions, removals_df, ["rider_id"])
        .select("rider_id")
        .distinct()
    )
    calls = calls.join(
        session_riders_df.withColumn("rides", lit(True)), "rider_id", "left"
    )

    class_ends_df = classes_df.select("class_key", col("gone").alias("class_gone"))
    joined_df = lookup_join(with_class_key(riders_df), class_ends_df, "class_key").join(
        calls, "rider_id", "left"
    )
    removed_at = least("class_gone", "first_forced", ordering.never)
    pending_removal_at = when(
        isnull("rides") & (col("first_call") < removed_at), col("first_call")
    )
    return joined_df.select(
        *riders_df.columns, removed_at.alias("gone"), pending_removal_at.alias("doubt")
    )


def _with_rider_end(
    sessions_df: DataFrame, riders_df: DataFrame, ordering: CallOrdering
) -> DataFrame:
    """Add each session's deletion position as `gone`. Sessions of unknown riders are never deleted."""
    rider_ends_df = riders_df.filter(col("gone") < ordering.never).select(
        "rider_id", "gone"
    )
    return lookup_join(sessions_df, rider_ends_df, "rider_id").withColumn(
        "gone", coalesce("gone", ordering.never)
    )


def _get_stored_slot_holders(sessions_df: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the slot and rider of each stored session that occupies a requested slot."""
    stored_df = with_bike_key(sessions_df).select(*SLOT_KEY, "rider_id")
    return lookup_join(
        stored_df, calls.select(SLOT_KEY).distinct(), SLOT_KEY, "left_semi"
    )


def _validate_bookings(
    calls: DataFrame,
    bikes_df: DataFrame,
    slot_holders_df: DataFrame,
    provisional_riders_df: DataFrame,
    ordering: CallOrdering,
) -> list[DataFrame]:
    """Return the outcomes of the booking calls, and the riders with their final lifetimes."""
    lifetimes_df = provisional_riders_df.select("rider_id", "born", "gone", "doubt")
    enriched_df = lookup_join(
        calls.distinct(), lifetimes_df, "rider_id", skewed_like=calls
    )
    enriched_df = materialize(
        lookup_join(
            enriched_df, canonical_bike_ids(bikes_df), "bike_key", skewed_like=calls
        )
    )

    rejection_code = bookings.booking_rejection_code(is_active())
    leases_df = _with_rider_end(slot_holders_df, provisional_riders_df, ordering)
    releases_df = leases_df.groupBy(SLOT_KEY).agg(F.max("gone").alias("freed"))
    valid_df = lookup_join(
        enriched_df.filter(rejection_code.isNull()), releases_df, SLOT_KEY
    )
    candidates_df = valid_df.filter(col("seq") > coalesce("freed", ordering.always))
    granted_df, retained_df = resolve_booking_removal_conflicts(
        candidates_df.select("seq", *SLOT_KEY, "rider_id", "gone", "doubt")
    )

    validated_df = with_removal_outcome(enriched_df, retained_df).withColumn(
        "refusal", rejection_code
    )
    outcomes_df = bookings.with_booking_code(
        validated_df.drop("born", "gone", "doubt"), granted_df
    )
    return materialize_all(
        outcomes_df, with_removal_outcome(provisional_riders_df, retained_df)
    )


def _validate_laps(
    calls: DataFrame,
    referenced_sessions_df: DataFrame,
    bookings_df: DataFrame,
    riders_df: DataFrame,
    ordering: CallOrdering,
) -> DataFrame:
    """Validate lap calls, matching each to its session only within that session's lifetime."""
    new_sessions_df = with_bike_key(bookings.booked_sessions(bookings_df))
    new_sessions_df = new_sessions_df.withColumnsRenamed(
        {"seq": "born", "laps": "stored_laps"}
    )
    sessions_df = referenced_sessions_df.withColumn(
        "born", ordering.always
    ).unionByName(new_sessions_df)
    lifetimes_df = _with_rider_end(sessions_df, riders_df, ordering)
    joined_df = lookup_join(
        calls.distinct(), lifetimes_df, SESSION_JOIN_KEY, skewed_like=calls
    )
    resolved_df = joined_df.withColumn("bike_id", when(is_active(), col("bike_id")))
    return laps.validate_lap_calls(resolved_df.drop("born", "gone"))
