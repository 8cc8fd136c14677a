"""Skill demand over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    when,
)

from jobtide.core.scratch import materialize
from jobtide.functions.dates import trailing_month_start
from jobtide.functions.numbers import percent
from jobtide.operators.reports import (
    REPORT_SIZE,
    aggregate_monthly_candidates,
    build_skill_reports,
)
from jobtide.operators.search import filter_by_posting_date, with_posting_day
from jobtide.operators.statistics import (
    is_base_row,
    explode_skill_mentions,
    count_skill_mentions,
)

WEEK_DAYS = 7


def build_report_calendar(
    spark: SparkSession, first_as_of: date, last_as_of: date
) -> DataFrame:
    """Return one row per ``as_of`` date from ``first_as_of`` to ``last_as_of``, inclusive."""
    offsets = spark.range(0, (last_as_of - first_as_of).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(first_as_of), col("id").cast("int")).alias("as_of")
    )


def build_rolling_skill_reports(
    vacancies: DataFrame, first_as_of: date, last_as_of: date, top: int = REPORT_SIZE
) -> DataFrame:
    """Build a trailing-month skill report for each date from ``first_as_of`` to ``last_as_of``.

    Mentions are pre-aggregated by day, then rolled up into the monthly windows.
    """
    in_range = filter_by_posting_date(
        vacancies, trailing_month_start(lit(first_as_of)), lit(last_as_of)
    )
    calendar = build_report_calendar(vacancies.sparkSession, first_as_of, last_as_of)
    monthly_counts = aggregate_monthly_candidates(
        count_skill_mentions(in_range, ["day"]), calendar, top
    )
    return build_skill_reports(monthly_counts, ["as_of"], top)


def compare_monthly_skill_shares(vacancies: DataFrame, as_of: date) -> DataFrame:
    """Compare each skill's trailing-month share with the prior month and add a trend ``status``."""
    current_start = trailing_month_start(lit(as_of))
    in_range = filter_by_posting_date(
        vacancies, trailing_month_start(current_start), lit(as_of)
    )
    is_current = col("recent")
    mentions = col("mentions")
    counts = materialize(
        count_skill_mentions(
            in_range.withColumn("recent", col("day") >= current_start), ["recent"]
        )
        .groupBy("keyword")
        .agg(
            F.sum(when(~is_current, mentions)).alias("previous"),
            F.sum(when(is_current, mentions)).alias("current"),
        )
    )

    def compute_share(period: str) -> Column:
        base_count = counts.filter(is_base_row()).select(period).scalar()
        return coalesce(percent(col(period), base_count), lit(0.0)).alias(
            f"{period}_share"
        )

    change = col("current_share") - col("previous_share")
    status = (
        when(col("previous").isNull(), "new")
        .when(col("current").isNull(), "gone")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("flat")
    )
    return (
        counts.filter(~is_base_row())
        .select("*", compute_share("previous"), compute_share("current"))
        .select(
            col("keyword").alias("skill"),
            "previous_share",
            "current_share",
            change.alias("change"),
            status.alias("status"),
        )
    )


def aggregate_daily_demand(vacancies: DataFrame) -> DataFrame:
    """Count ``mentions`` per posting ``day`` and ``skill``. Also supports streaming DataFrames."""
    mentions = explode_skill_mentions(
        with_posting_day(vacancies), ["day"]
    ).withColumnRenamed("keyword", "skill")
    return mentions.groupBy("day", "skill").agg(count("*").alias("mentions"))


def aggregate_weekly_demand(daily_demand: DataFrame) -> DataFrame:
    """Sum daily demand over sliding seven-day windows.

    Windows use dates rather than timestamp ranges, so daylight saving time cannot shift them.
    """
    window_starts = array(*[date_sub("day", offset) for offset in range(WEEK_DAYS)])
    return (
        daily_demand.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "skill")
        .agg(F.sum("mentions").alias("mentions"))
    )
