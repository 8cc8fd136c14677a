"""Skill demand by word, normalized name, experience level and mentions in descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lower,
    split,
    transform,
    when,
)

from jobtide.core.keyed import join_lookup, most_frequent
from jobtide.core.scratch import materialize
from jobtide.core.terms import TermFinder
from jobtide.functions.numbers import percent
from jobtide.functions.text import folded, lower_trimmed
from jobtide.operators.statistics import is_base_row, count_skill_mentions, with_shares

MIN_LISTED = 5


def compute_word_shares(vacancies: DataFrame) -> DataFrame:
    """Compute the skill statistic for each space-separated word in the skill names.

    Names are counted first, so each distinct name is split only once.
    """
    tokens = array_remove(split("keyword", " "), "")
    word_counts = (
        count_skill_mentions(vacancies)
        .select(
            explode(when(is_base_row(), array("keyword")).otherwise(tokens)).alias(
                "keyword"
            ),
            "mentions",
        )
        .groupBy("keyword")
        .agg(F.sum("mentions").alias("mentions"))
    )
    return with_shares(word_counts).select("keyword", col("share").alias("count"))


def compute_normalized_shares(vacancies: DataFrame) -> DataFrame:
    """Compute skill shares ignoring case and spacing, with the most frequent ``spelling``."""
    spelling = col("spelling")
    mentions = col("mentions")
    is_blank = spelling.isNotNull() & col("keyword").isNull()
    normalized_counts = (
        count_skill_mentions(vacancies)
        .withColumnRenamed("keyword", "spelling")
        .withColumn("keyword", folded(spelling))
        .groupBy("keyword")
        .agg(
            most_frequent(spelling, mentions).alias("spelling"),
            count("*").alias("spellings"),
            # Blank names normalize to null and group with the base row, so exclude them here.
            F.sum(when(~is_blank, mentions)).alias("mentions"),
        )
    )
    return with_shares(normalized_counts).withColumnRenamed("keyword", "skill")


def compute_shares_by_experience(vacancies: DataFrame) -> DataFrame:
    """Compute each skill's ``share`` per experience level and ``lift`` over its overall share."""
    with_experience = vacancies.withColumn("experience", col("experience.name"))
    counts = materialize(count_skill_mentions(with_experience, ["experience"]))
    overall = with_shares(
        counts.groupBy("keyword").agg(F.sum("mentions").alias("mentions"))
    )
    overall = overall.select("keyword", col("share").alias("overall_share"))
    base_counts = counts.filter(is_base_row()).select(
        "experience", col("mentions").alias("base")
    )
    share = percent(col("mentions"), col("base"))
    counts_with_base = join_lookup(
        counts.dropna(subset=["experience", "keyword"]), base_counts, ["experience"]
    )
    return join_lookup(counts_with_base, overall, ["keyword"]).select(
        "experience",
        col("keyword").alias("skill"),
        "mentions",
        share.alias("share"),
        "overall_share",
        (share / col("overall_share")).alias("lift"),
    )


def count_described_skills(
    vacancies: DataFrame, min_listed: int = MIN_LISTED
) -> DataFrame:
    """Count how often each skill term is ``listed``, ``described`` and ``described_only``.

    A ``term`` is a lowercased, trimmed skill name listed by at least ``min_listed`` vacancies. A
    description matches if it contains the term as a whole word or phrase.
    """
    skill_terms = array_distinct(
        array_compact(transform("key_skills.name", lower_trimmed))
    )
    postings = vacancies.select(
        "id",
        coalesce(skill_terms, array()).alias("terms"),
        lower("description").alias("description"),
    )
    listed_counts = materialize(
        postings.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("listed"))
        .filter(col("listed") >= min_listed)
    )
    described_counts = (
        TermFinder(listed_counts, whole_words=True)
        .find(postings, "id", ["description"])
        .select("terms", explode("found").alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("described"),
            count_if(~array_contains("terms", col("term"))).alias("described_only"),
        )
    )
    return listed_counts.join(described_counts, "term", "left").fillna(
        0, ["described", "described_only"]
    )
