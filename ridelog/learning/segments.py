"""Segment riders by session frequency, mean laps and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    struct,
    to_date,
)

from ridelog.functions.dates import day_literal
from ridelog.integrity.rules import SESSION_DATE, SESSION_LAPS
from ridelog.model import SEASON_CLOSE, Tables
from ridelog.sources.scratch import materialize
from ridelog.store import open_tables


def build_rider_features(tables: Tables, run_date: date) -> DataFrame:
    """Compute `session_count`, `mean_laps` and `days_idle` for each rider with a valid session."""
    return (
        tables.sessions.filter(SESSION_DATE.holds() & SESSION_LAPS.holds())
        .groupBy("rider_id")
        .agg(
            count("*").alias("session_count"),
            avg("laps").alias("mean_laps"),
            datediff(day_literal(run_date), to_date(F.max("session_date"))).alias(
                "days_idle"
            ),
        )
        .join(tables.riders.select("rider_id"), "rider_id")
    )


def rider_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SEASON_CLOSE,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return each rider's features and segment, assigned by k-means on standardised features."""
    features_df = materialize(
        build_rider_features(open_tables(spark, data_dir), run_date)
    )
    features = [log("session_count"), col("mean_laps"), col("days_idle")]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    rider_count, *feature_stats = features_df.agg(count("*"), *stat_exprs).first()
    if not rider_count:
        return features_df.withColumn("segment_id", lit(0))

    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    scaled_df = features_df.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment_id"
    )
    return kmeans.fit(scaled_df).transform(scaled_df).drop("features")
