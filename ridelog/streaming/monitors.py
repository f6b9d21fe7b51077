"""Reports updated incrementally as sessions, bookings and lap reports arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, to_date, window

from ridelog.functions.dates import epoch_micros
from ridelog.functions.measures import nulls_to_zero
from ridelog.functions.text import argument_key
from ridelog.model import SESSION_JOIN_KEY, Changes, Edit
from ridelog.operators.intervals import sessionize
from ridelog.operators.joins import lookup_join, union_by_name, union_with_label
from ridelog.relations import with_rider_class
from ridelog.reports.class_summary import lap_totals
from ridelog.reports.saved_summary import SUMMARY, save_summary, update_summary
from ridelog.sources.scratch import materialize, materialize_all
from ridelog.sources.tables import stream_table
from ridelog.store import Store
from ridelog.streaming.runner import (
    run_stream,
    filter_unprocessed,
    upsert,
    union_with_stored,
)

DEMAND = "booking_demand"
BURSTS = "request_bursts"
MATCHES = "booking_lap_matches"

REPORT_DEADLINE = timedelta(hours=6)
BURST_GAP = timedelta(minutes=5)
MIN_BURST_REQUESTS = 3

_DEMAND_SEQS = "booking_demand_seqs"
_BURST_SEQS = "request_burst_seqs"
_LAP_REPORT_SEQS = "lap_report_seqs"
_REPORT_TOTALS = "lap_report_totals"


def take_lap_totals(store: Store, totals: DataFrame) -> Changes:
    """Merge the running totals of the riders with new sessions into the saved summary."""
    return update_summary(store.tables(), totals)


def take_demand(store: Store, requests: DataFrame) -> Changes:
    """Add each new request to the counts of the two sliding windows containing its `sent_at`."""
    valid_requests = requests.filter(isnotnull("sent_at")).drop("bike_id")
    new_requests = materialize(filter_unprocessed(store, valid_requests, _DEMAND_SEQS))
    is_same_day = to_date("session_date") == to_date("sent_at")
    counts = (
        with_rider_class(new_requests, store.read("riders"), "left")
        .groupBy(window("sent_at", "1 hour", "30 minutes"), "class_id")
        .agg(count("*").alias("requests"), count_if(is_same_day).alias("same_day"))
        .select(
            col("window.start").alias("window_start"),
            "class_id",
            "requests",
            "same_day",
        )
    )
    keys = ["window_start", "class_id"]
    totals = union_with_stored(store, DEMAND, materialize(counts), keys).groupBy(keys)
    totals = totals.agg(
        F.sum("requests").alias("requests"), F.sum("same_day").alias("same_day")
    )
    return Changes(
        {DEMAND: upsert(totals, keys), _DEMAND_SEQS: Edit(new_requests.select("seq"))}
    )


def _filter_complete_session_keys(requests: DataFrame) -> DataFrame:
    keyed = requests.withColumn("bike_key", argument_key("bike_id")).drop("bike_id")
    return keyed.dropna(subset=SESSION_JOIN_KEY)


def take_retries(store: Store, requests: DataFrame) -> Changes:
    """Merge new requests, as single-request bursts, with the stored bursts for each booking.

    Short bursts are retained too, since a late request can extend one or merge two.
    """
    valid_requests = _filter_complete_session_keys(requests).filter(
        isnotnull("sent_at")
    )
    new_requests = materialize(filter_unprocessed(store, valid_requests, _BURST_SEQS))
    new_bursts = new_requests.select(
        "seq",
        *SESSION_JOIN_KEY,
        col("sent_at").alias("burst_start"),
        col("sent_at").alias("burst_end"),
        lit(1).cast("long").alias("requests"),
    )
    intervals = union_with_stored(
        store, BURSTS, new_bursts, SESSION_JOIN_KEY
    ).withColumns(
        {"start": epoch_micros("burst_start"), "end": epoch_micros("burst_end")}
    )
    gap_micros = BURST_GAP // timedelta(microseconds=1)
    bursts = sessionize(
        intervals, SESSION_JOIN_KEY, "start", "end", gap_micros, tiebreak="seq"
    ).aggregate(
        "run",
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("requests").alias("requests"),
    )
    bursts_edit = Edit(
        add=bursts.drop("run"), remove=new_requests.select(SESSION_JOIN_KEY).distinct()
    )
    return Changes({BURSTS: bursts_edit, _BURST_SEQS: Edit(new_requests.select("seq"))})


def take_bookings_and_reports(store: Store, arrivals: DataFrame) -> Changes:
    """Match bookings with lap reports, regardless of arrival order.

    Whether a report is on time depends only on the report itself, so reports are aggregated per
    session before being joined to bookings. This avoids a many-to-many join.
    """
    keyed = _filter_complete_session_keys(arrivals)
    session_start = col("session_date")
    is_on_time = col("sent_at").between(
        session_start, session_start + lit(REPORT_DEADLINE)
    )
    source = col("source")
    new_bookings, new_reports = materialize_all(
        filter_unprocessed(
            store,
            keyed.filter(source == "bookings").select("seq", *SESSION_JOIN_KEY),
            MATCHES,
        ),
        filter_unprocessed(
            store, keyed.filter((source == "reports") & is_on_time), _LAP_REPORT_SEQS
        ),
    )

    partial_totals = new_reports.withColumnsRenamed(
        {"sent_at": "first_report_at", "laps": "max_laps"}
    )
    new_rows = union_by_name(
        [partial_totals.withColumn("lap_reports", lit(1)), new_bookings]
    )
    totals = materialize(
        union_with_stored(store, _REPORT_TOTALS, new_rows, SESSION_JOIN_KEY)
        .groupBy(SESSION_JOIN_KEY)
        .agg(
            F.sum("lap_reports").alias("lap_reports"),
            F.min("first_report_at").alias("first_report_at"),
            F.max("max_laps").alias("max_laps"),
        )
        .filter(col("lap_reports") > 0)
    )

    affected_bookings = new_bookings
    if MATCHES in store:
        reported_keys = new_reports.select(SESSION_JOIN_KEY).distinct()
        stale_matches = lookup_join(
            store.read(MATCHES), reported_keys, SESSION_JOIN_KEY, "left_semi"
        )
        affected_bookings = affected_bookings.unionByName(
            materialize(stale_matches.select(affected_bookings.columns))
        )
    matches = lookup_join(affected_bookings, totals, SESSION_JOIN_KEY).select(
        *affected_bookings.columns,
        *nulls_to_zero("lap_reports"),
        "first_report_at",
        "max_laps",
    )
    return Changes(
        {
            MATCHES: Edit(add=matches, remove=affected_bookings.select("seq")),
            _REPORT_TOTALS: upsert(totals, SESSION_JOIN_KEY),
            _LAP_REPORT_SEQS: Edit(new_reports.select("seq")),
        }
    )


def stream_class_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the rider summary as `sessions` arrive, with one row of state per rider."""
    store = Store(spark, store_dir, start_from=data_dir)
    store.run_once(
        SUMMARY, lambda tables: save_summary(tables.riders, tables.sessions.limit(0))
    )
    totals = lap_totals(stream_table(spark, data_dir, "sessions"))
    run_stream(totals, store, take_lap_totals, every, output_mode="update")
    return store.read(SUMMARY)


def stream_booking_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count `session_requests` per class in one-hour windows that slide every 30 minutes."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "session_requests"), store, take_demand, every
    )
    return store.read(DEMAND)


def stream_retry_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Find bookings that were sent at least three times with gaps of at most five minutes."""
    store = Store(spark, store_dir, start_from=data_dir)
    run_stream(
        stream_table(spark, data_dir, "session_requests"), store, take_retries, every
    )
    bursts = store.read(BURSTS).filter(col("requests") >= MIN_BURST_REQUESTS)
    return bursts.select(
        "rider_id", "bike_key", "session_date", "burst_start", "burst_end", "requests"
    )


def stream_booking_lap_match(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Summarize the lap reports sent within six hours after each booking's requested start."""
    store = Store(spark, store_dir, start_from=data_dir)
    sources = {
        "bookings": stream_table(spark, data_dir, "session_requests"),
        "reports": stream_table(spark, data_dir, "lap_requests"),
    }
    run_stream(
        union_with_label("source", sources), store, take_bookings_and_reports, every
    )
    return store.read(MATCHES).drop(*SESSION_JOIN_KEY)
