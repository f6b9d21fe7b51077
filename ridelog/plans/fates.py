"""Resolve the circular dependency between a log's bookings and unforced rider removals.

`doubt` is the log position of a rider's unforced removal. The rider is removed there unless they
have an earlier booking, and their later requests are valid only if they are retained. One removal
can therefore decide who gets a slot, and with it the next removal, in a chain of any length.

This is solved by fixed-point iteration. Each pass allocates slots for an assumed set of retained
riders; if the allocation reproduces that set, it is the unique solution. Otherwise the requests
for affected slots are split, in log order, into fixed-size blocks, and each task replays one block
from the state the previous pass left at its start. This corrects at least the whole block that
contains the earliest error.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, least, lit, struct, when

from ridelog.model import SLOT_KEY
from ridelog.operators.components import with_component
from ridelog.operators.first_come import grant_leases
from ridelog.operators.joins import flag_present, lookup_join
from ridelog.operators.ordered import OrderedGroups, total
from ridelog.settings import block_rows
from ridelog.sources.scratch import materialize


def with_removal_outcome(df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Apply unforced removals by capping `gone` at `doubt` for riders not in `retained_df`."""
    removed_at = least("gone", when(~col("spared"), col("doubt")))
    flagged_df = flag_present(df, retained_df, "rider_id", "spared")
    return flagged_df.withColumn("gone", removed_at).drop("spared")


def resolve_booking_removal_conflicts(
    candidates_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the `seq` of granted bookings, and the riders whose unforced removal they block.

    `candidates_df` holds the otherwise valid requests, with their rider's `gone` and `doubt`.
    """
    candidates_df = materialize(candidates_df)
    pre_removal_df = candidates_df.filter(col("seq") < col("doubt"))

    def get_retained_riders(granted_df: DataFrame) -> DataFrame:
        return (
            pre_removal_df.join(granted_df, "seq", "left_semi")
            .select("rider_id")
            .distinct()
        )

    def allocate_slots(requests_df: DataFrame, retained_df: DataFrame) -> DataFrame:
        active_df = with_removal_outcome(requests_df, retained_df).filter(
            col("seq") < col("gone")
        )
        return grant_leases(active_df, SLOT_KEY, "seq", "gone")

    def has_converged(granted_df: DataFrame, retained_df: DataFrame) -> bool:
        rider_counts_df = (
            retained_df.union(get_retained_riders(granted_df))
            .groupBy("rider_id")
            .count()
        )
        return rider_counts_df.filter(col("count") == 1).isEmpty()

    # A slot's first request always retains its rider if it precedes their removal.
    retained_df = materialize(
        get_retained_riders(
            candidates_df.groupBy(SLOT_KEY).agg(F.min("seq").alias("seq"))
        )
    )
    granted_df = allocate_slots(candidates_df, retained_df)
    if has_converged(granted_df, retained_df):
        return granted_df, retained_df

    affected_slots_df = (
        candidates_df.filter(col("seq") > col("doubt")).select(SLOT_KEY).distinct()
    )
    unresolved_df = materialize(
        lookup_join(candidates_df, affected_slots_df, SLOT_KEY, "left_semi")
    )
    resolved_df = materialize(granted_df.join(unresolved_df, "seq", "left_anti"))
    known_retained_df = materialize(get_retained_riders(resolved_df))
    blocks_df = _assign_blocks(unresolved_df.withColumn("component", lit(0)))
    for iteration in count():
        retained_df = materialize(
            known_retained_df.union(
                _find_retained_riders(blocks_df, granted_df, known_retained_df)
            ).distinct()
        )
        granted_df = resolved_df.union(allocate_slots(unresolved_df, retained_df))
        if has_converged(granted_df, retained_df):
            return granted_df, retained_df
        if iteration == 0:
            # Dependency chains span blocks, so make each connected component contiguous.
            pending_rider_id = when(isnotnull("doubt"), col("rider_id"))
            blocks_df = _assign_blocks(
                with_component(unresolved_df, struct(*SLOT_KEY), pending_rider_id)
            )


def _assign_blocks(requests_df: DataFrame) -> DataFrame:
    numbered = OrderedGroups.of(requests_df, [], ["component", "seq"]).through(
        place=total(lit(1))
    )
    block_id = floor((col("place") - 1) / block_rows(requests_df.sparkSession))
    return numbered.rows().withColumn("block", block_id).drop("component", "place")


def _find_retained_riders(
    blocks_df: DataFrame, granted_df: DataFrame, known_retained_df: DataFrame
) -> DataFrame:
    """Replay each block to find its retained riders, assuming earlier blocks match `granted_df`."""
    requests_df = materialize(
        blocks_df.join(granted_df.withColumn("won", lit(True)), "seq", "left")
    )
    is_granted = col("won")
    preceding_window = (
        Window.partitionBy(SLOT_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    leases_df = (
        requests_df.groupBy(*SLOT_KEY, "block")
        .agg(F.max(when(is_granted, col("gone"))).alias("held_until"))
        .withColumn("held_until", F.max("held_until").over(preceding_window))
    )
    pre_removal_grants_df = requests_df.filter(
        is_granted & (col("seq") < col("doubt"))
    ).select("rider_id", "block")
    retained_since_df = (
        pre_removal_grants_df.union(known_retained_df.withColumn("block", lit(-1)))
        .groupBy("rider_id")
        .agg(F.min("block").alias("spared_in"))
    )
    replay_input_df = lookup_join(requests_df, retained_since_df, "rider_id").join(
        leases_df, [*SLOT_KEY, "block"]
    )

    def replay_block(block: pa.Table) -> pa.Table:
        lease_ends, retained_ids = {}, set()
        for call in block.sort_by("seq").to_pylist():
            slot = tuple(map(call.get, SLOT_KEY))
            rider_id = call["rider_id"]
            position = call["seq"]
            if call["spared_in"] is not None and call["spared_in"] < call["block"]:
                retained_ids.add(rider_id)
            rider_exists = (
                call["doubt"] is None
                or position < call["doubt"]
                or rider_id in retained_ids
            )
            lease_end = lease_ends.get(slot, call["held_until"])
            if rider_exists and (lease_end is None or lease_end < position):
                lease_ends[slot] = call["gone"]
                if call["doubt"] is not None:
                    retained_ids.add(rider_id)
        return pa.table({"rider_id": pa.array(retained_ids, pa.int64())})

    return replay_input_df.groupBy("block").applyInArrow(replay_block, "rider_id long")
