"""Build vacancy tables from decoded responses.

Search pages only determine which vacancies belong to a search. The record itself always comes from
the latest usable detail response, which is not filtered by keyword or date.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from jobtide.core.keyed import join_lookup, get_latest_records
from jobtide.core.scratch import materialize
from jobtide.functions.dates import in_trailing_month
from jobtide.operators.paging import get_accepted_hits
from jobtide.sources.responses import is_rejected, is_usable


def filter_pages_by_keyword(
    raw_pages: DataFrame, keyword: str, as_of: date
) -> DataFrame:
    """Return the responses for this exact keyword in the trailing month, across all searches."""
    return raw_pages.filter(
        (col("keyword") == keyword) & in_trailing_month(col("date_from"), lit(as_of))
    )


def filter_pages_by_searches(raw_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the responses that belong to a saved search and fall within its trailing month."""
    matched = join_lookup(raw_pages, searches, ["search_id", "keyword"])
    return matched.filter(in_trailing_month(col("date_from"), col("as_of"))).drop(
        "as_of"
    )


def filter_listed_or_rejected(details: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the usable details of vacancies listed on accepted pages, plus all rejected details.

    Selecting both in one pass lets a load decode the detail responses only once. The listed ids are
    materialized first; if they are small enough to broadcast, unlisted details are never shuffled.
    """
    listed_ids = materialize(get_accepted_hits(pages).select("id").distinct())
    listed_ids = listed_ids.select(col("id").alias("key"), lit(True).alias("listed"))
    # Rejected rows have no id, so use seq to avoid null-key skew. They are kept, matched or not.
    flagged = join_lookup(
        details.withColumn("key", coalesce("id", "seq")), listed_ids, ["key"], "left"
    )
    return flagged.filter(is_rejected() | (is_usable() & col("listed"))).drop(
        "key", "listed"
    )


def vacancies_by_keyword(pages: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return one row per keyword and listed vacancy, with the number of ``searches`` that found it.

    ``vacancies`` may contain several versions of an id; the latest by ``seq`` is used.
    """
    search_counts = (
        get_accepted_hits(pages)
        .groupBy("keyword", "id")
        .agg(count_distinct("search_id").alias("searches"))
    )
    return join_lookup(search_counts, get_latest_records(vacancies, ["id"]), ["id"])
