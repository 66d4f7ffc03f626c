"""Forecasting hourly demand a week ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    least,
    lit,
    median,
    pmod,
    regr_intercept,
    when,
)

from speechlog.functions import clock
from speechlog.functions.numeric import clamp, floor_div
from speechlog.functions.settings import or_default
from speechlog.models.training import holdout_start
from speechlog.operators.traffic import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    fill_missing_hours,
    hour_start,
    hourly_counts,
)
from speechlog.sources.datasets import empty_dataframe

HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK

# Smoothing pseudocount: a weekday or week needs about this many requests to weigh as much as the prior.
_PRIOR_REQUESTS = 150
_TREND_RANGE = (0.25, 4.0)


def forecast_week(counts: DataFrame, first_hour: int) -> DataFrame:
    """Return a ``forecast`` for the 168 hours from ``first_hour``, using only earlier hourly counts.

    The forecast is the product of a daily profile, a weekday factor and a linear weekly trend.
    Traffic spikes are capped first, since they do not recur at the same hour.
    """
    hour = col("hour")
    first_midnight = least(F.min(hour - _hour_of_day(hour)), lit(first_hour))
    timeline = fill_missing_hours(
        counts, first_midnight, lit(first_hour + HOURS_PER_WEEK - 1)
    )

    is_past = hour < first_hour
    hour_window = Window.partitionBy(_hour_of_day(hour))
    spike_cap = 2 * median(when(is_past, col("requests"))).over(hour_window) + 3
    timeline = timeline.withColumn("usual", when(is_past, least("requests", spike_cap)))

    weekday_window = Window.partitionBy(
        pmod(floor_div(hour, HOURS_PER_DAY), lit(DAYS_PER_WEEK))
    )
    expected = F.sum(when(is_past, col("profile"))).over(weekday_window)
    weekday_factor = _smoothed_ratio(F.sum("usual").over(weekday_window), expected)
    seasonal = (
        timeline.withColumn("hour_of_day", _hour_of_day(hour))
        .join(_daily_profile(timeline), "hour_of_day")
        .withColumn("seasonal", col("profile") * weekday_factor)
    )
    forecast = or_default(
        col("seasonal") * _trend(seasonal.filter(is_past), first_hour), 0.0
    )
    return seasonal.filter(~is_past).select(
        hour, "requests", forecast.alias("forecast")
    )


def backtest_demand(events: DataFrame) -> DataFrame:
    """Forecast the last week from earlier weeks and return the forecast alongside actual counts.

    Returns an empty DataFrame if there are no timestamped events.
    """
    counts = hourly_counts(events)
    first_hour = holdout_start(counts, col("hour") * clock.HOUR) // clock.HOUR
    forecasts = forecast_week(counts, first_hour).select(
        hour_start(),
        col("requests").alias("actual_requests"),
        F.round("forecast", 3).alias("forecast"),
    )
    return (
        empty_dataframe(events.sparkSession, forecasts.schema)
        if counts.isEmpty()
        else forecasts
    )


def _hour_of_day(hour: Column) -> Column:
    return pmod(hour, lit(HOURS_PER_DAY))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return or_default((observed + _PRIOR_REQUESTS) / (expected + _PRIOR_REQUESTS), 1.0)


def _daily_profile(timeline: DataFrame) -> DataFrame:
    """Compute mean requests per hour of day, smoothed with each adjacent hour at half weight."""
    return (
        timeline.withColumn("shift", explode(lit([-1, 0, 0, 1])))
        .groupBy(_hour_of_day(col("hour") + col("shift")).alias("hour_of_day"))
        .agg(avg("usual").alias("profile"))
    )


def _trend(history: DataFrame, first_hour: int) -> Column:
    """Extrapolate next week's level, relative to the seasonal baseline, from past weeks."""
    week = floor_div(col("hour") - first_hour, HOURS_PER_WEEK).alias("week")
    level = _smoothed_ratio(F.sum("usual"), F.sum("seasonal")).alias("level")
    next_level = clamp(or_default(regr_intercept("level", "week"), 1.0), _TREND_RANGE)
    return history.groupBy(week).agg(level).agg(next_level).scalar()
