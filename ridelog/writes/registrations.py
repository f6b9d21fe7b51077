"""Register riders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, substring, when

from ridelog.batches import apply_batch
from ridelog.functions.guards import first_match
from ridelog.functions.text import argument_key
from ridelog.integrity.rules import NAME_LENGTH
from ridelog.messages import ADD_RIDER, CONSTRAINT_VIOLATION
from ridelog.model import ID_WIDTH, NAME_WIDTH, RIDER_COLUMNS, Changes, Edit, Tables
from ridelog.operators.joins import lookup_join
from ridelog.operators.ordered import assign_identity
from ridelog.relations import canonical_class_ids
from ridelog.sources.scratch import materialize


def validate_registrations(
    requests: DataFrame, class_lookup: DataFrame, class_exists: Column, first_id: int
) -> DataFrame:
    """Return each call's `return_code` and `message`, plus the new rider's columns if accepted.

    `class_exists` is evaluated on the call's matching row in `class_lookup`. The return code of
    an accepted call is the new rider id. Rejected calls do not consume an id.
    """
    calls = requests.select(
        "seq",
        substring("name", 1, NAME_WIDTH).alias("name"),
        substring("class_id", 1, ID_WIDTH).alias("class_id"),
        argument_key("class_id").alias("class_key"),
    )
    rejection_code = first_match(
        (isnull("name"), -1),
        (~class_exists, -2),
        (NAME_LENGTH.broken(), CONSTRAINT_VIOLATION),
    )
    is_accepted = isnull("return_code")
    validated = lookup_join(calls, class_lookup, "class_key").withColumn(
        "return_code", rejection_code
    )
    with_ids = assign_identity(
        validated, "seq", "rider_id", first_id, is_accepted, skewed_like=requests
    )
    return with_ids.select(
        "seq",
        coalesce("rider_id", "return_code").alias("return_code"),
        ADD_RIDER.message(),
        "rider_id",
        when(is_accepted, col("name")).alias("name"),
        when(is_accepted, col("stored_class_id")).alias("class_id"),
    )


def register_riders(tables: Tables, requests: DataFrame) -> Changes:
    """Add a rider for each request with a valid name and class. Duplicate names are allowed."""
    class_lookup = canonical_class_ids(tables.classes)
    first_id = tables.next_rider_id
    class_exists = isnotnull("stored_class_id")
    validated = materialize(
        validate_registrations(requests, class_lookup, class_exists, first_id)
    )
    riders = validated.filter(isnotnull("rider_id")).select(RIDER_COLUMNS)
    return Changes(
        edits={"riders": Edit(add=riders)},
        results={"outcomes": validated.drop("rider_id")},
        next_rider_id=first_id + riders.count(),
    )


def add_riders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register `rider_requests` with consecutive new ids and return each request's outcome."""
    return apply_batch(
        spark, data_dir, store_dir, register_riders, "rider_requests"
    ).result()
