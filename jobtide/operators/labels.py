"""Cross-tabulations, canonical labels and timelines for work schedules and experience levels."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    get,
    greatest,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from jobtide.core.keyed import most_frequent
from jobtide.functions.dates import utc_day
from jobtide.functions.numbers import percent
from jobtide.operators.merging import filter_updates_with_id
from jobtide.operators.statistics import EXPERIENCE, SCHEDULE

# Indexed by ``grouping_id`` over schedule and experience.
GROUPING_LEVELS = ("pair", "schedule", "experience", "total")


def compute_cross_totals(vacancies: DataFrame) -> DataFrame:
    """Count vacancies by schedule and experience, with subtotals. Null names form a group too."""
    counts = vacancies.groupBy(
        col("schedule.name").alias("schedule"),
        col("experience.name").alias("experience"),
    ).count()
    total = counts.agg(F.sum("count")).scalar()
    return (
        counts.cube("schedule", "experience")
        .agg(grouping_id().cast("int").alias("level"), F.sum("count").alias("count"))
        .select(
            get(lit(list(GROUPING_LEVELS)), "level").alias("level"),
            "schedule",
            "experience",
            "count",
            percent(col("count"), total).alias("share"),
        )
    )


def count_by_canonical_label(vacancies: DataFrame) -> DataFrame:
    """Count vacancies per schedule and per experience level, merging name variants.

    Each name maps to its most frequent ``label_id``, and a name that never has an id forms its own
    group. ``keyword`` is the most frequent of the merged ``spellings``.
    """
    labels = [col(stat.field).alias(stat.name) for stat in (SCHEDULE, EXPERIENCE)]
    label_id = col("label_id")
    name = col("name")
    count = col("count")
    return (
        vacancies.select(*labels)
        .unpivot([], None, "stat", "label")
        .filter(col("label.name").isNotNull())
        .groupBy(
            "stat", col("label.name").alias("name"), col("label.id").alias("label_id")
        )
        .count()
        .groupBy("stat", "name")
        .agg(
            most_frequent(label_id, count).alias("label_id"),
            F.sum(count).alias("count"),
        )
        .groupBy("stat", "label_id", when(label_id.isNull(), name).alias("lone_name"))
        .agg(
            most_frequent(name, count).alias("keyword"),
            F.count("*").alias("spellings"),
            F.sum(count).alias("count"),
        )
        .drop("lone_name")
    )


def build_schedule_timeline(
    updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count vacancies per schedule as of the end of each UTC day of an incremental load.

    Daily snapshots are never built. Each id contributes a delta when it enters or leaves a
    schedule, and running sums of the deltas give the counts. Updates are first deduplicated to one
    per id and day, so no window partition has more rows than there are days in the period.
    """
    daily_latest = (
        filter_updates_with_id(updates)
        .withColumn("day", greatest(utc_day(col("fetched_at")), lit(first_day)))
        .filter(col("day") <= last_day)
        .groupBy("id", "day")
        .agg(F.max(struct("seq", "schedule.name")).alias("newest"))
    )
    id_window = Window.partitionBy("id").orderBy("day")
    daily_state = daily_latest.withColumn(
        "entered", F.max("newest").over(id_window)["name"]
    )
    deltas = (
        daily_state.withColumn("left", lag("entered").over(id_window))
        .unpivot("day", ["entered", "left"], "move", "keyword")
        .filter(col("keyword").isNotNull())
        .groupBy("keyword", "day")
        .agg(F.sum(when(col("move") == "entered", 1).otherwise(-1)).alias("change"))
    )
    keyword_window = Window.partitionBy("keyword").orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(keyword_window), 1), lit(last_day))
    return (
        deltas.withColumns(
            {"count": F.sum("change").over(keyword_window), "until": valid_until}
        )
        .filter(col("count") > 0)
        .select(explode(sequence("day", "until")).alias("day"), "keyword", "count")
    )
