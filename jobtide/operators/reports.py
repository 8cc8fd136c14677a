"""Top-N reports on statistics, sorted by descending frequency with ties in code point order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from jobtide.core.keyed import join_lookup, get_top_n_per_group, union_all
from jobtide.core.scratch import materialize
from jobtide.functions.dates import trailing_month_days
from jobtide.functions.numbers import percent
from jobtide.operators.statistics import (
    EXPERIENCE,
    SCHEDULE,
    SKILL,
    Statistic,
    is_base_row,
    tally,
)

# Default number of rows in a report.
REPORT_SIZE = 50


def report(statistic: DataFrame, top: int = REPORT_SIZE) -> DataFrame:
    """Return a statistic's ``top`` rows as ``rank``, ``keyword`` and ``count``, in rank order."""
    entry = struct((-col("count")).alias("rarity"), "keyword", "count")
    return (
        statistic.orderBy(desc("count"), "keyword")
        .limit(top)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .select((col("position") + 1).alias("rank"), "entry.keyword", "entry.count")
    )


def rank_tally(
    counts: DataFrame, group_cols: Sequence[str], top: int = REPORT_SIZE
) -> DataFrame:
    """Return the ``top`` keywords per group by mentions, with ``rank``, ``base`` and ``share``.

    The base row is ranked first so that the top-N filter keeps it. Shares are then computed over
    ``top`` + 1 rows per group, without a join or a second scan.
    """
    sort_cols = [desc("mentions"), "keyword"]
    top_rows = get_top_n_per_group(
        counts, group_cols, [is_base_row().desc(), *sort_cols], top + 1
    )
    base_count = F.max(when(is_base_row(), col("mentions"))).over(
        Window.partitionBy(*group_cols)
    )
    keyword_rows = top_rows.withColumn("base", base_count).filter(~is_base_row())
    share = percent(col("mentions"), col("base")).alias("share")
    return get_top_n_per_group(keyword_rows, group_cols, sort_cols, top).select(
        *group_cols, "rank", "keyword", "mentions", "base", share
    )


def aggregate_monthly_candidates(
    daily_counts: DataFrame, months: DataFrame, top: int
) -> DataFrame:
    """Sum daily counts per trailing month for the keywords that could rank in its ``top``.

    ``months`` has ``as_of`` and the grouping columns of ``daily_counts`` other than ``day``. A day
    falls in up to 31 trailing months, so rare keywords are pruned to limit the join fan-out: a
    keyword cannot rank if, on a single day, ``top`` keywords each exceed its total over all days.
    """
    group_cols = months.drop("as_of").columns
    day_key = [*group_cols, "day"]
    daily_counts = materialize(daily_counts)
    daily_top = get_top_n_per_group(
        daily_counts.filter(~is_base_row()), day_key, [desc("mentions")], top
    )
    thresholds = daily_top.filter(col("rank") == top).select(
        *day_key, col("mentions").alias("bar")
    )
    month_days = materialize(
        months.withColumn("day", explode(trailing_month_days(col("as_of"))))
        .join(thresholds, day_key, "left")
        .withColumn("bar", F.max("bar").over(Window.partitionBy(*group_cols, "as_of")))
        .fillna({"bar": 0})
    )
    total_mentions = F.sum("mentions").over(Window.partitionBy(*group_cols, "keyword"))
    return (
        join_lookup(
            daily_counts.withColumn("total", total_mentions), month_days, day_key
        )
        .filter(is_base_row() | (col("total") >= col("bar")))
        .groupBy(*group_cols, "as_of", "keyword")
        .agg(F.sum("mentions").alias("mentions"))
    )


def build_skill_reports(
    counts: DataFrame, group_cols: Sequence[str], top: int = REPORT_SIZE
) -> DataFrame:
    """Rank skill counts per group, returning ``rank``, ``skill``, ``mentions`` and ``share``."""
    return (
        rank_tally(counts, group_cols, top)
        .drop("base")
        .withColumnRenamed("keyword", "skill")
    )


def build_all_reports(vacancies: DataFrame, top: int = REPORT_SIZE) -> DataFrame:
    """Build all three reports in one scan, as ``stat``, ``rank``, ``keyword`` and ``count``."""
    count = when(col("stat") == SKILL.name, col("share")).otherwise(col("mentions"))
    ranked = rank_tally(tally(vacancies), ["stat"], top)
    return ranked.select("stat", "rank", "keyword", count.alias("count"))


def compute_pie_shares(vacancies: DataFrame, top: int = REPORT_SIZE) -> DataFrame:
    """Return the schedule and experience reports with each row's pie chart percentage as ``slice``.

    A chart shows only the reported rows, so the total is computed after the top-N filter.
    """
    ranked = rank_tally(tally(vacancies, [SCHEDULE, EXPERIENCE]), ["stat"], top)
    chart_total = F.sum("mentions").over(Window.partitionBy("stat"))
    return ranked.select(
        "stat",
        "rank",
        "keyword",
        col("mentions").alias("count"),
        percent(col("mentions"), chart_total).alias("slice"),
    )


def stack_statistics(tables: Mapping[Statistic, DataFrame]) -> DataFrame:
    """Union per-statistic tables, prepending a ``stat`` column and casting ``count`` to double."""
    return union_all(
        df.select(lit(statistic.name).alias("stat"), "*").withColumn(
            "count", col("count").cast("double")
        )
        for statistic, df in tables.items()
    )
