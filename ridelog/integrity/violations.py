"""Report the rows that violate each type of constraint so they can be corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ridelog.functions.text import text_length
from ridelog.integrity import rules
from ridelog.model import ID_WIDTH, NAME_WIDTH, SESSION_KEY, SESSION_JOIN_KEY
from ridelog.operators import constraints
from ridelog.operators.first_come import compute_key_stats
from ridelog.operators.joins import lookup_join, union_with_label
from ridelog.relations import with_bike_key
from ridelog.sources.tables import read_table
from ridelog.store import open_tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return not-null violations in staged sessions, one row per staged row and column."""
    staged = read_table(spark, data_dir, "session_imports")
    violations = constraints.null_violations(staged, SESSION_KEY)
    return violations.select("import_id", "column_name", "batch_id")


def check_primary_key(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return staged sessions whose key is duplicated in staging or already exists in the store."""
    staged = with_bike_key(read_table(spark, data_dir, "session_imports"))
    staged = staged.dropna(subset=SESSION_KEY).select("import_id", *SESSION_JOIN_KEY)
    sessions = with_bike_key(open_tables(spark, store_dir or data_dir).sessions)
    stats = compute_key_stats(
        staged, SESSION_JOIN_KEY, "import_id", sessions
    ).withColumnsRenamed(
        {"import_id": "first_import_id", "new_copies": "staged_copies"}
    )
    duplicate_keys = stats.filter(col("staged_copies") + col("stored_copies") > 1)
    return lookup_join(staged, duplicate_keys, SESSION_JOIN_KEY, "inner").select(
        "import_id", "staged_copies", "stored_copies", "first_import_id"
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders and sessions that reference a nonexistent class, rider or bike."""
    tables = open_tables(spark, data_dir)
    orphans = {
        rule.name: constraints.find_orphans(
            tables[rule.table], tables[rule.parent], rule.column
        )
        for rule in rules.FOREIGN_KEYS
    }
    return union_with_label("rule_name", orphans).select(
        "rule_name", "rider_id", "class_id", "session_date", "bike_id"
    )


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classes, riders and bikes referenced by other rows, with their child row counts."""
    tables = open_tables(spark, data_dir)
    blocked_deletes = {
        rule.parent: constraints.find_blocked_deletes(
            tables[rule.parent], tables[rule.table], rule.column
        ).select(col(rule.column).cast("string").alias("parent_id"), "child_rows")
        for rule in rules.FOREIGN_KEYS
    }
    return union_with_label("table_name", blocked_deletes)


def check_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders whose name has four characters or fewer."""
    invalid_riders = open_tables(spark, data_dir).riders.filter(
        rules.NAME_LENGTH.broken()
    )
    return invalid_riders.select(
        "rider_id", "name", text_length("name").alias("name_length")
    )


def check_bike_pattern(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the rows with each malformed bike id in bikes, sessions and staged sessions."""
    tables = open_tables(spark, store_dir or data_dir)
    sources = {
        "bikes": tables.bikes,
        "sessions": tables.sessions,
        "session_imports": read_table(spark, data_dir, "session_imports"),
    }
    malformed = union_with_label("table_name", sources).filter(
        rules.BIKE_PATTERN.broken()
    )
    return malformed.groupBy("table_name", "bike_id").agg(count("*").alias("row_count"))


def check_session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that start at or before midnight of the opening day."""
    return open_tables(spark, data_dir).sessions.filter(rules.SESSION_DATE.broken())


def check_min_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with fewer than ten laps. A null lap count is not a violation."""
    return open_tables(spark, data_dir).sessions.filter(rules.SESSION_LAPS.broken())


def check_session_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that violate the date or laps constraint, one row per violation."""
    predicates = {
        rule.name: rule.broken() for rule in (rules.SESSION_DATE, rules.SESSION_LAPS)
    }
    return constraints.check_violations(
        open_tables(spark, data_dir).sessions, "rule_name", predicates
    )


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report over-length input strings that a call would truncate or an insert would reject."""
    table_specs = {
        "rider_requests": ("seq", {"name": NAME_WIDTH, "class_id": ID_WIDTH}),
        "session_requests": ("seq", {"bike_id": ID_WIDTH}),
        "session_imports": ("import_id", {"bike_id": ID_WIDTH}),
    }
    violations = {
        name: constraints.width_violations(
            read_table(spark, data_dir, name), widths
        ).select(
            col(id_column).alias("row_id"), "column_name", "text_length", "max_length"
        )
        for name, (id_column, widths) in table_specs.items()
    }
    return union_with_label("table_name", violations).distinct()
