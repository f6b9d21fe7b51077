"""Predict a session's laps from its class, bike, time and rider.

The model is additive and fitted in stages, from broad groups to individual riders. Each stage is a
single aggregation of the residuals from earlier stages. An unseen rider or bike has zero effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    isnull,
    least,
    lit,
    percentile,
    weekday,
    when,
)

from ridelog.functions.dates import midnight
from ridelog.integrity.rules import SESSION_LAPS
from ridelog.learning.evaluation import CUTOFF, publish
from ridelog.model import BOOKED_LAPS, MIN_LAPS, SESSION_COLUMNS
from ridelog.operators.joins import lookup_join
from ridelog.relations import with_rider_class
from ridelog.sources.scratch import materialize
from ridelog.store import Store

# Each stage's feature and penalty: the session count at which a group's effect is shrunk by half.
_STAGE_PENALTIES = {
    "class_id": 5.0,
    "hour_of_week": 30.0,
    "bike_id": 15.0,
    "rider_id": 1.0,
}
# Residuals are clipped to this magnitude to limit the influence of typos such as 999.
_MAX_RESIDUAL = 25.0
# Down-weight lap counts that still equal the booking default, as they were likely never reported.
_UNREPORTED_WEIGHT = 0.05


@dataclass(frozen=True)
class LapModel:
    """An intercept (the median training laps) and a table of additive effects per feature."""

    typical: float
    effects: dict[str, DataFrame]

    def estimate(self, sessions: DataFrame) -> DataFrame:
        """Add an `estimate` column. `sessions` must include the rider's `class_id`."""
        hour_of_week = weekday("session_date") * 24 + hour("session_date")
        features_df = sessions.withColumn("hour_of_week", hour_of_week)
        df = features_df.withColumn("estimate", lit(self.typical))
        for feature, effects in self.effects.items():
            joined = lookup_join(
                df, effects, feature, skewed_like=features_df, null_safe=True
            )
            updated_estimate = col("estimate") + coalesce("effect", lit(0.0))
            df = joined.withColumn("estimate", updated_estimate).drop("effect")
        return df


def fit_lap_model(train_df: DataFrame) -> LapModel:
    """Fit the model in stages. `train_df` must have valid laps and the rider's `class_id`."""
    counts = train_df.groupBy("laps").count()
    median = counts.agg(percentile("laps", 0.5, col("count"))).first()[0]
    model = LapModel(float(median or MIN_LAPS), {})
    weight = when(col("laps") == BOOKED_LAPS, _UNREPORTED_WEIGHT).otherwise(1.0)
    residual = col("laps") - col("estimate")
    clipped_residual = greatest(
        least(residual, lit(_MAX_RESIDUAL)), lit(-_MAX_RESIDUAL)
    )
    for feature, penalty in _STAGE_PENALTIES.items():
        effect = (F.sum(weight * clipped_residual) / (F.sum(weight) + penalty)).alias(
            "effect"
        )
        model.effects[feature] = materialize(
            model.estimate(train_df).groupBy(feature).agg(effect)
        )
    return model


def evaluate_lap_predictions(predictions: DataFrame, baseline: float) -> DataFrame:
    """Return the mean absolute error of the model and a constant `baseline` on valid lap counts."""
    return predictions.filter(SESSION_LAPS.holds()).agg(
        count("*").alias("scored_sessions"),
        avg(F.abs(col("laps") - col("predicted_laps"))).alias("mean_error"),
        avg(F.abs(col("laps") - baseline)).alias("baseline_error"),
    )


def predict_laps(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict laps for sessions on or after the cutoff and for those with a null lap count."""
    store = Store(spark, store_dir, start_from=data_dir)
    tables = store.tables()
    sessions = materialize(with_rider_class(tables.sessions, tables.riders, "left"))
    before_cutoff = col("session_date") < midnight(cutoff)
    model = fit_lap_model(sessions.filter(before_cutoff & SESSION_LAPS.holds()))
    predicted_laps = greatest("estimate", lit(float(MIN_LAPS))).alias("predicted_laps")
    inference_df = sessions.filter(~before_cutoff | isnull("laps"))
    predictions = model.estimate(inference_df).select(*SESSION_COLUMNS, predicted_laps)
    return publish(
        store,
        "predict_laps",
        predictions,
        lambda df: evaluate_lap_predictions(df, model.typical),
    )
