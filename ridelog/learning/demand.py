"""Forecast each class's daily sessions.

Per-class data is too sparse to estimate seasonality, so the forecast is the product of the recent
track-wide level, the track's day-of-week profile, a seasonal factor from earlier years, and the
class's recent share of sessions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
)

from ridelog.functions.dates import day_literal
from ridelog.functions.measures import nulls_to_zero, sum_or_zero
from ridelog.learning.evaluation import publish
from ridelog.model import SEASON_CLOSE, Tables
from ridelog.relations import enrolled_riders, with_rider_class
from ridelog.sources.scratch import materialize
from ridelog.store import Store

HORIZON_DAYS = 28
FORECAST_START = SEASON_CLOSE - timedelta(days=HORIZON_DAYS)

_WEEK = 7
_YEAR = 52 * _WEEK
_SHARE_HALF_LIFE_DAYS = 60
# Pseudo-count, in sessions, that shrinks the seasonal factor towards 1.
_SEASON_PRIOR = 200


def daily_demand(tables: Tables, start: date) -> DataFrame:
    """Count `sessions` per class and `offset`, the number of days after `start`."""
    sessions = tables.sessions.select("rider_id", "session_date")
    offset = datediff(to_date("session_date"), day_literal(start)).alias("offset")
    by_class = with_rider_class(sessions, enrolled_riders(tables)).groupBy(
        "class_id", offset
    )
    return by_class.agg(F.count("*").alias("sessions"))


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimises the expected absolute error."""
    median = floor(mean + 1 / 3 - try_divide(lit(0.02), mean))
    return greatest(median, lit(0)).cast("double")


def forecast(classes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute `forecast_sessions` and a flat `baseline` per class and offset from `history`."""
    offset = col("offset")
    sessions = col("sessions")

    def sum_sessions_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, sessions))

    recent = sum_sessions_if(offset >= -HORIZON_DAYS).alias("recent")
    weight = sum_or_zero(sessions * F.pow(2.0, offset / _SHARE_HALF_LIFE_DAYS)).alias(
        "weight"
    )
    cycle_day = pmod(offset, lit(_YEAR))
    weekday_filters = [
        (offset >= -_YEAR) & (pmod(offset, lit(_WEEK)) == n) for n in range(_WEEK)
    ]
    totals = history.agg(
        recent,
        weight,
        sum_sessions_if(cycle_day < HORIZON_DAYS).alias("ahead"),
        sum_sessions_if((offset < -_YEAR) & (cycle_day >= _YEAR - HORIZON_DAYS)).alias(
            "behind"
        ),
        array(*[sum_sessions_if(condition) + 1 for condition in weekday_filters]).alias(
            "weekdays"
        ),
    ).first()

    seasonality = (
        (totals.ahead + _SEASON_PRIOR) / (totals.behind + _SEASON_PRIOR)
        if totals.behind
        else 1.0
    )
    weekly_level = totals.recent * _WEEK / HORIZON_DAYS * seasonality
    by_weekday = lit(
        [weekly_level * count / sum(totals.weekdays) for count in totals.weekdays]
    )
    expected = by_weekday[offset % _WEEK] * col("weight") / (totals.weight or 1.0)
    return (
        classes.join(
            history.groupBy("class_id").agg(recent, weight), "class_id", "left"
        )
        .select("class_id", *nulls_to_zero("recent", "weight"))
        .withColumn("offset", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .select(
            "class_id",
            "offset",
            _poisson_median(expected).alias("forecast_sessions"),
            (col("recent") / HORIZON_DAYS).alias("baseline"),
        )
    )


def forecast_errors(days: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of a trailing four-week mean baseline."""
    actual = col("actual_sessions")
    return days.agg(
        F.sum(actual).alias("actual_sessions"),
        F.sum(F.abs(actual - col("forecast_sessions"))).alias("total_error"),
        F.sum(F.abs(actual - col("baseline"))).alias("baseline_error"),
    )


def forecast_class_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Return each class's forecast and actual sessions for the 28 days from `start`."""
    store = Store(spark, store_dir, start_from=data_dir)
    tables = store.tables()
    demand = materialize(daily_demand(tables, start))
    forecast_df = forecast(tables.classes, demand.filter(col("offset") < 0))
    predictions = forecast_df.join(demand, ["class_id", "offset"], "left").select(
        "class_id",
        date_add(day_literal(start), "offset").alias("forecast_day"),
        coalesce("sessions", lit(0)).alias("actual_sessions"),
        "forecast_sessions",
        "baseline",
    )
    return publish(store, "forecast_class_demand", predictions, forecast_errors).drop(
        "baseline"
    )
