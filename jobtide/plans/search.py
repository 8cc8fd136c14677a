"""Jobs that search the stored vacancies without querying the job board."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import search
from jobtide.operators.reports import REPORT_SIZE, build_all_reports
from jobtide.plans.defaults import AS_OF, KEYWORD, QUARTER_END
from jobtide.sources.inputs import read_input

KEYWORDS = (KEYWORD, "РАЗРАБОТЧИК", "R&D", "++", "100%")


def search_vacancies(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Find the vacancies whose title or description contains a keyword (case-insensitive)."""
    return search.find_keyword_matches(
        read_input(spark, data_dir, "vacancies"), keywords
    )


def trailing_month_vacancies(
    spark: SparkSession, data_dir: str, *, as_of: date = QUARTER_END
) -> DataFrame:
    """Return the vacancies posted in the month before ``as_of``, with their posting day."""
    recent = search.filter_trailing_month(
        read_input(spark, data_dir, "vacancies"), as_of
    )
    return recent.select("id", "day", "created_at")


def keyword_month_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: date = AS_OF,
    top: int = REPORT_SIZE,
) -> DataFrame:
    """Build all three reports from the stored vacancies for one keyword and trailing month."""
    recent = search.filter_trailing_month(
        read_input(spark, data_dir, "vacancies"), as_of
    )
    return build_all_reports(search.filter_by_keyword(recent, keyword), top)


def match_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and top skill of the stored vacancies matching each saved search."""
    searches = read_input(spark, data_dir, "searches")
    return search.summarize_search_matches(
        searches, read_input(spark, data_dir, "vacancies")
    )
