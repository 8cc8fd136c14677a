"""Filter stored vacancies by keyword and by trailing month.

A vacancy matches if its title or description contains the keyword as a case-insensitive substring.
Wildcards are not supported. A match may occur inside a word but cannot span the two fields.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
)

from jobtide.core.keyed import join_lookup, most_frequent
from jobtide.core.terms import TermFinder
from jobtide.functions.dates import trailing_month_start, posting_day
from jobtide.functions.text import contains_keyword
from jobtide.operators.reports import aggregate_monthly_candidates
from jobtide.operators.statistics import is_base_row, count_skill_mentions

TEXT_FIELDS = ("name", "description")


def lowercase_text_columns() -> list[Column]:
    """Return the lowercased title and description columns, keeping their original names."""
    return [lower(field).alias(field) for field in TEXT_FIELDS]


def with_posting_day(vacancies: DataFrame) -> DataFrame:
    """Add the posting ``day``, dropping vacancies whose ``created_at`` cannot be parsed."""
    return vacancies.withColumn("day", posting_day()).filter(col("day").isNotNull())


def filter_by_posting_date(
    vacancies: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the vacancies posted in the date range ``[start, end)``, with their ``day``.

    ISO dates sort lexicographically, so the filter uses the raw column for predicate pushdown.
    """
    created_at = col("created_at")
    in_range = (created_at >= start.cast("string")) & (created_at < end.cast("string"))
    return with_posting_day(vacancies.filter(in_range))


def filter_trailing_month(vacancies: DataFrame, as_of: date) -> DataFrame:
    """Return the vacancies posted in the month before ``as_of``, with their ``day``."""
    return filter_by_posting_date(
        vacancies, trailing_month_start(lit(as_of)), lit(as_of)
    )


def filter_by_keyword(vacancies: DataFrame, keyword: str) -> DataFrame:
    """Return the vacancies that match ``keyword``."""
    in_name, in_description = (
        contains_keyword(lower(field), keyword) for field in TEXT_FIELDS
    )
    return vacancies.filter(in_name | in_description)


def find_keyword_matches(vacancies: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per keyword and matching vacancy, flagging which fields matched.

    Intended for short keyword lists.
    """
    if not keywords:
        raise ValueError("expected at least one keyword")
    match_structs = [
        struct(
            lit(keyword).alias("keyword"),
            *[
                contains_keyword(col(f"lowered_{field}"), keyword).alias(f"in_{field}")
                for field in TEXT_FIELDS
            ],
        )
        for keyword in dict.fromkeys(keywords)
    ]
    return (
        vacancies.withColumns(
            {f"lowered_{field}": lower(field) for field in TEXT_FIELDS}
        )
        .select("id", "name", inline(array(*match_structs)))
        .filter(col("in_name") | col("in_description"))
        .select("keyword", "id", "name", "in_name", "in_description")
    )


def summarize_search_matches(searches: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Count the matching ``vacancies`` in each saved search's month and find their top skill.

    Matches are pre-aggregated per keyword and day before the join to searches, and duplicate
    searches are computed once, so a popular keyword costs no more than any other.
    """
    searches = searches.withColumn("term", lower("keyword"))
    date_range = searches.agg(
        F.min(trailing_month_start(col("as_of"))), F.max("as_of")
    ).first()
    vacancies_in_range = filter_by_posting_date(vacancies, *map(lit, date_range))
    documents = vacancies_in_range.select(
        "id", "day", "key_skills", *lowercase_text_columns()
    )
    matches = (
        TermFinder(searches)
        .find(documents, "id", TEXT_FIELDS)
        .withColumn("term", explode("found"))
        # Replace null skill arrays with empty ones so that the base row counts all matches.
        .withColumn("key_skills", coalesce("key_skills", array()))
    )
    distinct_searches = searches.select("term", "as_of").distinct()
    mentions = col("mentions")
    summaries = (
        aggregate_monthly_candidates(
            count_skill_mentions(matches, ["term", "day"]), distinct_searches, top=1
        )
        .groupBy("term", "as_of")
        .agg(
            F.max(when(is_base_row(), mentions)).alias("vacancies"),
            most_frequent(col("keyword"), mentions).alias("top_skill"),
            F.max(when(~is_base_row(), mentions)).alias("top_mentions"),
        )
    )
    return (
        join_lookup(searches, summaries, ["term", "as_of"], "left")
        .fillna(0, ["vacancies", "top_mentions"])
        .select("search_id", "keyword", "vacancies", "top_skill", "top_mentions")
    )


class KeywordMatcher:
    """Prepare saved keywords once and match them against any number of update batches."""

    def __init__(self, searches: DataFrame):
        self.spellings = searches.select(
            "keyword", lower("keyword").alias("term")
        ).distinct()
        self.finder = TermFinder(self.spellings)

    def matches(self, updates: DataFrame) -> DataFrame:
        """Return each update's ``id`` with every ``keyword`` it matches, in its original case."""
        documents = updates.select("seq", "id", *lowercase_text_columns())
        matched_updates = self.finder.find(documents, "seq", TEXT_FIELDS)
        matches = matched_updates.select("id", explode("found").alias("term"))
        return join_lookup(matches, self.spellings, ["term"]).select("keyword", "id")
