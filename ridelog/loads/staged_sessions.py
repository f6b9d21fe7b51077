"""Load typed, staged sessions: row by row, in atomic batches, or as an upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from ridelog.batches import apply_load
from ridelog.functions.guards import first_match
from ridelog.functions.text import text_length
from ridelog.integrity.rules import SESSION_DATE, SESSION_LAPS
from ridelog.loads.inserts import (
    LOADED,
    accept_first_per_key,
    append_rows,
    split_loaded,
)
from ridelog.model import (
    ID_WIDTH,
    SESSION_COLUMNS,
    SESSION_KEY,
    SESSION_JOIN_KEY,
    Changes,
    Edit,
    Tables,
)
from ridelog.operators.bundles import allocate_bundles
from ridelog.operators.first_come import compute_key_stats
from ridelog.operators.joins import lookup_join, prefilter_by_keys
from ridelog.relations import with_bike_key, with_parents
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe


def validate_staged(tables: Tables, staged: DataFrame) -> DataFrame:
    """Add `bike_key`, `stored_bike_id` and a `status` naming the first failed check, if any."""
    status = first_match(
        (isnull("session_date") | isnull("rider_id") | isnull("bike_id"), "required"),
        (text_length("bike_id") > ID_WIDTH, "too_wide"),
        (SESSION_DATE.broken(), "too_early"),
        (SESSION_LAPS.broken(), "low_laps"),
        (~col("rider_known"), "unknown_rider"),
        (isnull("stored_bike_id"), "unknown_bike"),
    )
    keyed = with_bike_key(staged)
    joined = with_parents(keyed, tables, skewed_like=keyed)
    return joined.select(
        *staged.columns, "bike_key", "stored_bike_id", status.alias("status")
    )


def _as_sessions(df: DataFrame) -> DataFrame:
    return df.withColumn("bike_id", col("stored_bike_id")).select(SESSION_COLUMNS)


def assign_load_status(tables: Tables, staged: DataFrame) -> DataFrame:
    """Assign each staged row a `status` as if rows were loaded one by one in `import_id` order."""
    validated = validate_staged(tables, staged)
    return accept_first_per_key(
        validated, SESSION_JOIN_KEY, "import_id", with_bike_key(tables.sessions)
    )


def load_rows(tables: Tables, staged: DataFrame) -> Changes:
    """Append rows that satisfy all table constraints and quarantine the rest with a status."""
    outcomes = assign_load_status(tables, staged)
    loaded, rejected = split_loaded(outcomes)
    canonical_id = when(col("status") == LOADED, col("stored_bike_id"))
    results = {
        "outcomes": outcomes.select(
            "import_id", "status", canonical_id.alias("stored_bike_id")
        ),
        "quarantine": rejected.select(*staged.columns, "status"),
    }
    return Changes({"sessions": Edit(add=_as_sessions(loaded))}, results)


def _find_conflicting_keys(validated: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per batch and session key that already exists or is staged more than once.

    The `key` column is a numeric surrogate for the session key.
    """
    valid = validated.filter(isnull("status")).select(
        "import_id", "batch_id", *SESSION_JOIN_KEY
    )
    conflicts = (
        compute_key_stats(valid, SESSION_JOIN_KEY, "import_id", with_bike_key(sessions))
        .withColumnRenamed("import_id", "key")
        .withColumn("stored", col("stored_copies") > 0)
        .filter((col("new_copies") > 1) | col("stored"))
    )
    return (
        lookup_join(valid, conflicts, SESSION_JOIN_KEY, "inner")
        .groupBy("batch_id", "key", "stored")
        .agg((F.count("*") > 1).alias("repeated"))
    )


def load_statements(tables: Tables, staged: DataFrame) -> Changes:
    """Load each batch as one atomic insert, in ascending `batch_id` order."""
    validated = materialize(validate_staged(tables, staged))
    conflicts = materialize(_find_conflicting_keys(validated, tables.sessions))
    counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("row_count"), F.count("status").alias("bad_rows")
    )
    conflict_flags = conflicts.groupBy("batch_id").agg(
        bool_or("repeated").alias("repeated"), bool_or("stored").alias("stored")
    )
    # A valid batch that shares a key with another has a null status until the conflict is resolved.
    initial_status = first_match(
        (col("bad_rows") > 0, "bad_row"),
        (col("repeated"), "repeated_key"),
        (col("stored"), "stored_key"),
        (isnull("repeated"), "appended"),
    )
    batches = materialize(
        counts.join(conflict_flags, "batch_id", "left").select(
            *counts.columns, initial_status.alias("status")
        )
    )

    unresolved = batches.filter(isnull("status")).select("batch_id")
    batch_keys = lookup_join(conflicts, unresolved, "batch_id", "left_semi").select(
        "batch_id", "key"
    )
    allocated = allocate_bundles(materialize(batch_keys.toDF("bundle", "key")))
    accepted = allocated.select(
        col("bundle").alias("batch_id"), lit("appended").alias("won")
    )
    status = coalesce("status", "won", lit("earlier_batch"))
    outcomes = (
        batches.join(accepted, "batch_id", "left")
        .withColumn("status", status)
        .drop("won")
    )

    appended = outcomes.filter(col("status") == "appended").select("batch_id")
    loaded = lookup_join(validated, appended, "batch_id", "left_semi")
    return Changes({"sessions": Edit(add=_as_sessions(loaded))}, {"outcomes": outcomes})


def load_whole(tables: Tables, staged: DataFrame) -> Changes:
    """Insert all staged rows atomically and report violation counts per rule in `outcomes`."""
    changes, violations = append_rows(tables, "sessions", staged)
    rows = [(rule, count, bool(changes.edits)) for rule, count in violations.items()]
    schema = "rule_name string, violations bigint, inserted boolean"
    outcomes = create_small_dataframe(staged.sparkSession, rows, schema).coalesce(1)
    return Changes(changes.edits, {"outcomes": outcomes})


def merge_rows(tables: Tables, staged: DataFrame) -> Changes:
    """Upsert the latest valid row per key: insert new sessions and update laps on existing ones."""
    validated = materialize(validate_staged(tables, staged))
    valid = validated.filter(isnull("status"))
    latest = valid.groupBy(SESSION_JOIN_KEY).agg(
        max_by("laps", "import_id").alias("new_laps"),
        F.min("stored_bike_id").alias("spelling"),
    )
    existing = prefilter_by_keys(
        with_bike_key(tables.sessions), valid, SESSION_JOIN_KEY
    )
    action = first_match(
        (isnull("bike_id"), "inserted"),
        (~col("laps").eqNullSafe(col("new_laps")), "updated"),
    )
    joined = latest.join(existing, SESSION_JOIN_KEY, "left").select(
        "session_date",
        "rider_id",
        coalesce("bike_id", "spelling").alias("bike_id"),
        col("new_laps").alias("laps"),
        action.alias("merge_action"),
    )
    upserts = materialize(joined.filter(isnotnull("merge_action")))
    updated_keys = upserts.filter(col("merge_action") == "updated").select(SESSION_KEY)
    results = {
        "actions": upserts.drop("laps"),
        "quarantine": validated.filter(isnotnull("status")).select(
            *staged.columns, "status"
        ),
    }
    return Changes(
        {"sessions": Edit(upserts.select(SESSION_COLUMNS), updated_keys)}, results
    )


def load_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load `session_imports` row by row and return each row's status."""
    return apply_load(spark, data_dir, store_dir, load_rows, "session_imports").result()


def append_session_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load `session_imports` as one insert statement per batch and return each batch's status."""
    return apply_load(
        spark, data_dir, store_dir, load_statements, "session_imports"
    ).result()


def append_all_staged(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all of `session_imports` atomically and return the violation count for each rule."""
    return apply_load(
        spark, data_dir, store_dir, load_whole, "session_imports"
    ).result()


def upsert_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert `session_imports` into sessions and return all sessions with their `merge_action`."""
    run = apply_load(spark, data_dir, store_dir, merge_rows, "session_imports")
    sessions = run.store.read("sessions").join(
        run.result("actions"), SESSION_KEY, "left"
    )
    return sessions.fillna({"merge_action": "kept"})
