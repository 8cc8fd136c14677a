"""Forecast daily mentions of the top skills."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_diff,
    dayofweek,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    when,
)

from jobtide.core.scratch import materialize
from jobtide.operators.reports import REPORT_SIZE, report
from jobtide.operators.search import filter_by_posting_date
from jobtide.operators.statistics import explode_skill_mentions

HORIZON_DAYS = 14

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 45

# Days whose volume differs from the weekday median by this factor are outliers (holidays, spikes).
UNUSUAL_FACTOR = 1.7

# Added to the time variance, in days squared, to shrink the slope when the history is short.
TREND_DAMPING = 50


def forecast_demand(
    vacancies: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = HORIZON_DAYS,
    top_n: int = REPORT_SIZE,
) -> DataFrame:
    """Return ``history_mean`` and ``forecast`` for each top skill and ``day`` after ``last_day``.

    Weekly seasonality is shared by all skills, so it is estimated from their total. A linear trend
    is then fitted per skill on the deseasonalized series, excluding outlier days. Only the daily
    count scans the full table; the fit uses ``top_n`` rows per day.
    """
    series = _build_daily_series(vacancies, first_day, last_day, horizon_days, top_n)
    mentions = col("mentions")
    time = col("time")
    seasonality = col("rhythm")
    skill_window = Window.partitionBy("skill")

    series = series.withColumn(
        "market", F.sum(mentions).over(Window.partitionBy("day"))
    )
    weekday_median = median("market").over(
        Window.partitionBy("skill", dayofweek("day"))
    )
    series = series.withColumn(
        "rhythm", coalesce(weekday_median, avg("market").over(skill_window))
    )

    is_inlier = try_divide("market", seasonality).between(
        1 / UNUSUAL_FACTOR, UNUSUAL_FACTOR
    )
    weight = when(is_inlier, seasonality * F.pow(2, time / HALF_LIFE_DAYS))
    level = try_divide(mentions, seasonality)

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(skill_window), F.sum(weight).over(skill_window)
        )

    covariance = weighted_mean(time * level) - weighted_mean(time) * weighted_mean(
        level
    )
    slope = covariance / (
        weighted_mean(time * time) - weighted_mean(time) ** 2 + TREND_DAMPING
    )
    trend = (weighted_mean(level) + slope * (time - weighted_mean(time))) * seasonality
    history_mean = avg(mentions).over(skill_window)
    return series.select(
        "skill",
        "day",
        history_mean.alias("history_mean"),
        greatest(coalesce(trend, history_mean), lit(0.0)).alias("forecast"),
    ).filter(col("day") > last_day)


def _build_daily_series(
    vacancies: DataFrame, first_day: date, last_day: date, horizon_days: int, top_n: int
) -> DataFrame:
    """Build a dense daily series for each top skill, with null ``mentions`` on future days."""
    history = filter_by_posting_date(
        vacancies, lit(first_day), lit(last_day + timedelta(1))
    )
    daily_counts = materialize(
        explode_skill_mentions(history, ["day"]).groupBy("keyword", "day").count()
    )
    top_skills = report(
        daily_counts.groupBy("keyword").agg(F.sum("count").alias("count")), top_n
    )
    days = sequence(lit(first_day), lit(last_day + timedelta(horizon_days)))
    observed = daily_counts.join(broadcast(top_skills), "keyword", "semi")
    return (
        top_skills.select("keyword", explode(days).alias("day"))
        .join(observed, ["keyword", "day"], "left")
        .select(
            col("keyword").alias("skill"),
            "day",
            date_diff("day", lit(last_day)).cast("double").alias("time"),
            when(col("day") <= last_day, coalesce("count", lit(0))).alias("mentions"),
        )
    )
