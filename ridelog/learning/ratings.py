"""Rate riders and bikes by laps, controlling each for the other.

The model is laps = mean + rider effect + bike effect, fitted by ridge regression. Given the bike
effects, each rider's effect has a closed form, so the riders can be eliminated. This leaves a
linear system with one unknown per bike, solved by conjugate gradients. Its vectors are columns of
a per-bike DataFrame. Each iteration scans the rides once and collects only a few scalar sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridelog.integrity.rules import SESSION_LAPS
from ridelog.model import Tables
from ridelog.operators.joins import lookup_join, union_with_label
from ridelog.sources.scratch import materialize
from ridelog.store import open_tables

PENALTY = 10.0
# Maximum absolute error allowed in any fitted effect.
TOLERANCE = 1e-7


def compute_ratings(tables: Tables) -> DataFrame:
    """Rate every rider and bike that appears in a valid session whose rider and bike both exist."""
    valid_sessions = tables.sessions.filter(SESSION_LAPS.holds())
    rides = valid_sessions.groupBy("rider_id", "bike_id").agg(
        F.count("*").alias("sessions"), F.sum("laps").alias("laps")
    )
    for parent, key in ((tables.bikes, "bike_id"), (tables.riders, "rider_id")):
        rides = lookup_join(
            rides, parent.select(key), key, "left_semi", skewed_like=valid_sessions
        )
    rides = materialize(rides)
    mean = rides.agg(F.sum("laps") / F.sum("sessions")).first()[0] or 0.0
    rides = rides.withColumn("excess", col("laps") - mean * col("sessions"))

    bikes = _solve_bike_effects(rides)
    residual_sum = F.sum(col("excess") - col("sessions") * col("effect"))
    count = F.sum("sessions")
    riders = (
        lookup_join(rides, bikes.select("bike_id", "effect"), "bike_id", "inner")
        .groupBy("rider_id")
        .agg(
            count.alias("session_count"),
            (residual_sum / (count + PENALTY)).alias("effect"),
        )
    )

    def to_ratings(effects: DataFrame, key: str) -> DataFrame:
        entity_id = col(key).cast("string").alias("entity_id")
        return effects.select(
            entity_id, "session_count", (col("effect") + mean).alias("rating")
        )

    ratings_by_kind = {
        "rider": to_ratings(riders, "rider_id"),
        "bike": to_ratings(bikes, "bike_id"),
    }
    return union_with_label("entity_kind", ratings_by_kind)


def _rider_residual(laps: Column) -> Column:
    """Subtract the rider effect from `laps`. A rider's window has at most one row per bike."""
    window = Window.partitionBy("rider_id")
    rider_effect = F.sum(laps).over(window) / (F.sum("sessions").over(window) + PENALTY)
    return laps - col("sessions") * rider_effect


def _with_matvec_product(bikes: DataFrame, rides: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and `direction`, and materialize the result."""
    counts = rides.select("rider_id", "bike_id", "sessions")
    joined = lookup_join(
        counts, bikes.select("bike_id", "direction"), "bike_id", "inner"
    )
    residual = _rider_residual(col("sessions") * col("direction"))
    totals = (
        joined.withColumn("left", residual)
        .groupBy("bike_id")
        .agg(F.sum("left").alias("pull"))
    )
    matvec = col("pull") + PENALTY * col("direction")
    return materialize(
        bikes.join(totals, "bike_id").withColumn("image", matvec).drop("pull")
    )


def _solve_bike_effects(rides: DataFrame) -> DataFrame:
    """Solve for each bike's `effect`. Eigenvalues are at least `PENALTY`, bounding the error."""
    effect, residual, direction, matvec = map(
        col, ["effect", "residual", "direction", "image"]
    )
    diagonal = col("session_count") + PENALTY
    bikes = materialize(
        rides.withColumn("left", _rider_residual(col("excess")))
        .groupBy("bike_id")
        .agg(F.sum("sessions").alias("session_count"), F.sum("left").alias("residual"))
    ).withColumns({"effect": lit(0.0), "direction": residual / diagonal})

    def collect_sums(*terms: Column) -> list[float]:
        return [value or 0.0 for value in bikes.agg(*map(F.sum, terms)).first()]

    norm_terms = [residual * residual, residual * residual / diagonal]
    residual_norm_sq, rho = collect_sums(*norm_terms)
    threshold = max((TOLERANCE * PENALTY) ** 2, 1e-28 * residual_norm_sq)
    while residual_norm_sq > threshold:
        bikes = _with_matvec_product(bikes, rides)
        step_size = rho / collect_sums(direction * matvec)[0]
        bikes = bikes.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        rho_prev, (residual_norm_sq, rho) = rho, collect_sums(*norm_terms)
        bikes = bikes.withColumn(
            "direction", residual / diagonal + rho / rho_prev * direction
        )
    return bikes


def rider_bike_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate riders and bikes, adjusting each rider's rating for the bikes they were assigned."""
    return compute_ratings(open_tables(spark, data_dir))
