"""Predict which riders will return within six months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    lit,
    log1p,
    struct,
    to_date,
    try_divide,
    when,
)

from ridelog.functions.dates import day_literal
from ridelog.learning.evaluation import CUTOFF, publish
from ridelog.model import Tables
from ridelog.sources.scratch import materialize
from ridelog.store import Store

HORIZON_MONTHS = 6

# Training snapshots are taken this many months before the cutoff. Their labels are fully observed
# by the cutoff, and the 12-month snapshot falls in the same season.
_TRAINING_OFFSETS_MONTHS = (6, 12)
_RECENT_DAYS = (90, 180, 365)
_SCORE_STEPS = 10_000


def _rider_snapshot(cutoff: date, months_back: int) -> Column:
    """Aggregate a rider's sessions into point-in-time features and a `came_back` label."""
    as_of_date = add_months(day_literal(cutoff), -months_back)
    horizon_end = add_months(day_literal(cutoff), HORIZON_MONTHS - months_back)
    day = col("day")
    age_days = when(day < as_of_date, datediff(as_of_date, day))
    session_count = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    missed_visits = recency * session_count / (tenure - recency + 180)
    features = [
        log1p(session_count),
        log1p(recency),
        recency / 365,
        tenure / 365,
        log1p(missed_visits),
        *[log1p(count_if(age_days <= days)) for days in _RECENT_DAYS],
        lit(float(months_back % 12 == 0)),
    ]
    return struct(
        lit(months_back).alias("months_back"),
        session_count.alias("past_sessions"),
        bool_or((day >= as_of_date) & (day < horizon_end)).alias("came_back"),
        array(*features).alias("features"),
    )


def score_returns(tables: Tables, cutoff: date) -> DataFrame:
    """Return each rider's predicted `return_score` at the cutoff and actual `came_back` label."""
    snapshots = materialize(
        tables.sessions.withColumn("day", to_date("session_date"))
        .groupBy("rider_id")
        .agg(
            array(
                *[
                    _rider_snapshot(cutoff, offset)
                    for offset in (0, *_TRAINING_OFFSETS_MONTHS)
                ]
            ).alias("outlooks")
        )
        .join(tables.riders.select("rider_id"), "rider_id")
        .select("rider_id", inline("outlooks"))
        .filter(col("past_sessions") > 0)
    ).withColumn("features", array_to_vector(col("features")))
    test_df = snapshots.filter(col("months_back") == 0)
    train_df = snapshots.filter(col("months_back") > 0)
    if train_df.isEmpty():
        score = lit(0.5)
    else:
        labelled = train_df.withColumn("label", col("came_back").cast("double"))
        test_df = (
            LogisticRegression(regParam=0.005, tol=1e-4)
            .fit(labelled)
            .transform(test_df)
        )
        score = vector_to_array(col("probability"))[1]
    return test_df.select(
        "rider_id", "past_sessions", "came_back", score.alias("return_score")
    )


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Approximate the ROC AUC of the return scores from a score histogram."""
    bucket = floor(col("return_score") * _SCORE_STEPS).alias("step")
    histogram = scores.groupBy(bucket).agg(
        count_if("came_back").cast("double").alias("back"),
        count_if(~col("came_back")).cast("double").alias("lost"),
    )
    negatives_below = F.sum("lost").over(Window.orderBy("step")) - col("lost") / 2
    concordant_pairs = histogram.withColumn("wins", col("back") * negatives_below)
    return concordant_pairs.agg(
        F.sum("back").cast("long").alias("came_back"),
        F.sum("lost").cast("long").alias("stayed_away"),
        try_divide(F.sum("wins"), F.sum("back") * F.sum("lost")).alias(
            "area_under_roc"
        ),
    )


def predict_rider_return(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each rider returns within six months of the cutoff."""
    store = Store(spark, store_dir, start_from=data_dir)
    scores = score_returns(store.tables(), cutoff)
    return publish(store, "predict_rider_return", scores, ranking_quality)
