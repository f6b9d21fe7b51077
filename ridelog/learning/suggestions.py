"""Recommend bikes that a rider has not tried.

Class is by far the strongest predictor of bike preference in the data, so it defines a rider's
peer group. Bikes are ranked by how many peers have ridden them, and a rider gets the top untried
ones. The fleet-wide ranking is the fallback when the class ranking has too few candidates.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
)

from ridelog.functions.dates import midnight
from ridelog.functions.measures import nulls_to_zero
from ridelog.learning.evaluation import CUTOFF, publish
from ridelog.model import Tables
from ridelog.operators.joins import lookup_join, union_by_name
from ridelog.operators.ordered import OrderedGroups, total
from ridelog.sources.scratch import materialize
from ridelog.store import Store


class Suggestions(NamedTuple):
    """The model's recommendations and a baseline of the most popular untried bikes per rider."""

    learned: DataFrame
    popular: DataFrame


def rider_bikes(tables: Tables, cutoff: date) -> DataFrame:
    """Return ridden pairs of known riders and bikes, with `peers` and a pre-cutoff `tried` flag."""
    pairs = tables.sessions.groupBy("rider_id", "bike_id").agg(
        (F.min("session_date") < midnight(cutoff)).alias("tried")
    )
    for parent, key in ((tables.bikes, "bike_id"), (tables.riders, "rider_id")):
        pairs = lookup_join(pairs, parent, key, "inner", skewed_like=tables.sessions)
    # Wrap `class_id` in a struct to make it a null-safe join key.
    peers = struct("class_id").alias("peers")
    return pairs.select("rider_id", peers, "bike_id", "tried")


def _with_rank(
    df: DataFrame, keys: list[str], order_by: list[str], rank_column: str
) -> DataFrame:
    return (
        OrderedGroups.of(df, keys, order_by)
        .through(**{rank_column: total(lit(1))})
        .rows()
    )


def suggest_bikes(bikes: DataFrame, history: DataFrame, top_k: int) -> Suggestions:
    """Return the `top_k` highest-ranked untried bikes for each rider in `history`.

    Avoids a cross join of riders and bikes by taking the first ranks missing from each rider's
    list of tried ranks. The size of that list is bounded by the number of bikes.
    """
    scores = materialize(
        history.groupBy("peers", "bike_id").agg((-count("*")).alias("standing"))
    )
    totals = scores.groupBy("bike_id").agg(F.sum("standing").alias("standing"))
    fleet = bikes.join(totals, "bike_id", "left").select(
        "bike_id", *nulls_to_zero("standing")
    )
    fleet_ranks = _with_rank(
        materialize(fleet), [], ["standing", "bike_id"], "fleet_rank"
    )
    fleet_ranks = materialize(fleet_ranks.drop("standing"))
    joined = lookup_join(scores, fleet_ranks, "bike_id", "inner")
    class_ranks = materialize(
        _with_rank(joined, ["peers"], ["standing", "fleet_rank"], "class_rank")
    )

    def find_rank_gaps(column: str) -> Column:
        candidate_ranks = sequence(lit(1).cast("long"), count("*") + top_k)
        return F.slice(
            array_except(candidate_ranks, collect_list(column)), 1, top_k
        ).alias(column)

    tried = lookup_join(history, class_ranks, ["peers", "bike_id"], "inner")
    untried_ranks = materialize(
        tried.groupBy("rider_id", "peers").agg(
            find_rank_gaps("class_rank"), find_rank_gaps("fleet_rank")
        )
    )

    def get_candidates(ranking: DataFrame, keys: list[str]) -> DataFrame:
        exploded = untried_ranks.withColumn(keys[-1], explode(keys[-1])).select(
            "rider_id", *keys
        )
        return lookup_join(exploded, ranking.select(*keys, "bike_id"), keys, "inner")

    popular = get_candidates(fleet_ranks, ["fleet_rank"])
    sort_order = [asc_nulls_last("class_rank"), "fleet_rank"]
    rank_window = Window.partitionBy("rider_id").orderBy(*sort_order)
    recommendations = (
        union_by_name([get_candidates(class_ranks, ["peers", "class_rank"]), popular])
        .repartition("rider_id")
        .groupBy("rider_id", "bike_id")
        .agg(
            F.min("class_rank").alias("class_rank"),
            F.min("fleet_rank").alias("fleet_rank"),
        )
        .select("rider_id", row_number().over(rank_window).alias("place"), "bike_id")
        .filter(col("place") <= top_k)
    )
    return Suggestions(recommendations, popular.select("rider_id", "bike_id"))


def hit_rates(suggestions: Suggestions, later: DataFrame) -> DataFrame:
    """Compute model and baseline hit rates among riders who try a new bike in the holdout set."""
    join_keys = ["rider_id", "bike_id"]
    scored = later.join(
        suggestions.learned.filter(col("place") == 1), "rider_id", "left_semi"
    )
    for name, df in suggestions._asdict().items():
        scored = scored.join(
            df.select(*join_keys, lit(True).alias(name)), join_keys, "left"
        )
    hit_flags = [F.max(name).alias(name) for name in Suggestions._fields]
    rider_hits = scored.groupBy("rider_id").agg(*hit_flags)
    return rider_hits.agg(
        count("*").alias("scored_riders"),
        try_divide(count("learned"), count("*")).alias("hit_rate"),
        try_divide(count("popular"), count("*")).alias("baseline_hit_rate"),
    )


def recommend_bikes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
    places: int = 5,
) -> DataFrame:
    """Recommend up to `places` untried bikes per rider, based on sessions before the cutoff."""
    store = Store(spark, store_dir, start_from=data_dir)
    tables = store.tables()
    pairs = materialize(rider_bikes(tables, cutoff))
    recommendations, popular = suggest_bikes(
        tables.bikes, pairs.filter("tried"), places
    )

    def evaluate(predictions: DataFrame) -> DataFrame:
        return hit_rates(
            Suggestions(predictions, popular), later=pairs.filter(~col("tried"))
        )

    return publish(store, "recommend_bikes", recommendations, evaluate)
