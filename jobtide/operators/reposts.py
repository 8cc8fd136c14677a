"""Detect job openings that are reposted under new ids.

An opening is identified by its employer, area and title. Consecutive postings form a chain while
they are at most ``max_gap_days`` apart. Postings are first aggregated by day, so a window partition
has at most one row per calendar day, regardless of the number of duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_diff,
    isnotnull,
    lag,
    lit,
    min_by,
)

from jobtide.core.keyed import join_lookup
from jobtide.functions.dates import posting_day
from jobtide.operators.statistics import SKILL, compute_statistic

MAX_GAP_DAYS = 30
OPENING_KEY = ("employer_id", "area_id", "name")


def _with_opening_key(vacancies: DataFrame) -> DataFrame:
    """Add the opening key columns, ``day`` and ``traceable``, which is true if all are non-null."""
    postings = vacancies.withColumns(
        {
            "employer_id": col("employer.id"),
            "area_id": col("area.id"),
            "day": posting_day(),
        }
    )
    return postings.withColumn(
        "traceable", concat(*OPENING_KEY).isNotNull() & isnotnull("day")
    )


def _aggregate_posting_days(
    postings: DataFrame, max_gap_days: int, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per opening and ``day``; ``starts`` flags the first day of a chain."""
    gap_days = date_diff(
        "day", lag("day").over(Window.partitionBy(*OPENING_KEY).orderBy("day"))
    )
    daily_postings = (
        postings.filter("traceable").groupBy(*OPENING_KEY, "day").agg(*agg_exprs)
    )
    return daily_postings.withColumn(
        "starts", coalesce(gap_days > max_gap_days, lit(True))
    )


def find_repost_chains(
    vacancies: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return the chains of two or more postings, with their date range, size and minimum id."""
    daily_postings = _aggregate_posting_days(
        _with_opening_key(vacancies),
        max_gap_days,
        count("*").alias("count"),
        F.min("id").alias("id"),
    )
    chain_id = count_if("starts").over(Window.partitionBy(*OPENING_KEY).orderBy("day"))
    return (
        daily_postings.withColumn("chain", chain_id)
        .groupBy(*OPENING_KEY, "chain")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("count").alias("vacancies"),
            F.min("id").alias("min_id"),
        )
        .filter(col("vacancies") > 1)
        .drop("chain")
    )


def compute_deduplicated_skill_shares(
    vacancies: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return skill shares before (``posted_share``) and after (``opening_share``) deduplication.

    Each repost chain is represented by the posting with the minimum id on its first day. Vacancies
    with an incomplete opening key or no posting day are all counted.
    """
    postings = _with_opening_key(vacancies)
    daily_postings = _aggregate_posting_days(
        postings, max_gap_days, min_by("key_skills", "id").alias("key_skills")
    )
    untraceable = postings.filter(~col("traceable")).select("key_skills")
    deduplicated = (
        daily_postings.filter("starts").select("key_skills").unionByName(untraceable)
    )
    posted_shares = compute_statistic(vacancies, SKILL).toDF("skill", "posted_share")
    opening_shares = compute_statistic(deduplicated, SKILL).toDF(
        "skill", "opening_share"
    )
    return join_lookup(posted_shares, opening_shares, ["skill"], "left").fillna(0.0)
