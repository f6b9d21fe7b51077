"""Detect duplicate rider registrations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from ridelog.functions.text import plain_name
from ridelog.operators.components import connected_components
from ridelog.operators.joins import lookup_join
from ridelog.sources.scratch import materialize
from ridelog.store import open_tables

_NAME = ["class_id", "plain_name"]


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting a class's `node`s whose distinct normalized names are one edit apart.

    Each name is expanded into the full name (position 0) and every single-character deletion. Two
    names differ by a substitution if deleting the same position makes them equal, and by an
    insertion if one is a deletion variant of the other. To avoid pairwise comparisons, matching
    names are linked to one representative. The alphabet size bounds the number of matches.
    Variants are replaced by 128-bit hashes to keep shuffle size linear in name length.
    """
    name = col("plain_name")
    position = col("place")
    variant = concat(left(name, position - 1), substr(name, position + 1))
    hashes = [
        xxhash64(lit(half), "class_id", variant).alias(half) for half in ("high", "low")
    ]
    variant_window = Window.partitionBy("high", "low").orderBy(position)
    full_name_node = F.min(when(position == 0, col("node"))).over(variant_window)
    substitution_node = F.min("node").over(Window.partitionBy("high", "low", position))
    return (
        names.withColumn("place", explode(sequence(lit(0), length(name))))
        .select("node", position, *hashes)
        .withColumn("whole_name", full_name_node)
        .select("node", coalesce("whole_name", substitution_node).alias("other"))
    )


def group_duplicates(riders: DataFrame) -> DataFrame:
    """Return each rider's `group_id` (the lowest rider id in the group) and `group_size`."""
    riders = riders.select(
        "rider_id", "class_id", plain_name("name").alias("plain_name")
    )
    names = materialize(
        riders.groupBy(_NAME).agg(
            F.min("rider_id").alias("node"), count("*").alias("riders")
        )
    )
    components = materialize(
        names.select("node", "riders").join(
            connected_components(build_single_edit_edges(names)), "node"
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("riders").alias("group_size")
    )
    node_groups = lookup_join(components.drop("riders"), groups, "component", "inner")
    name_groups = names.join(node_groups, "node", "left").select(
        *_NAME,
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", "riders").alias("group_size"),
    )
    return lookup_join(riders, name_groups, _NAME, "inner", null_safe=True).drop(*_NAME)


def duplicate_rider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group riders in a class whose names are transitively linked by single-character edits."""
    return group_duplicates(open_tables(spark, data_dir).riders)
