"""Jobs that build vacancy tables from saved responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtide.core.keyed import get_latest_records
from jobtide.core.scratch import cached, materialize
from jobtide.functions.fields import flat_content_columns
from jobtide.operators import loading
from jobtide.operators.reports import REPORT_SIZE, build_skill_reports, stack_statistics
from jobtide.operators.statistics import count_skill_mentions
from jobtide.plans.defaults import AS_OF, KEYWORD
from jobtide.sources.inputs import read_input
from jobtide.sources.responses import (
    decode_details,
    decode_pages,
    select_rejected,
    select_usable,
)
from jobtide.warehouse import Warehouse


def _load_search(
    warehouse: Warehouse, data_dir: str, keyword: str, as_of: date
) -> DataFrame:
    """Overwrite the vacancy table with one keyword's trailing month and read it back."""
    spark = warehouse.spark
    raw_pages = loading.filter_pages_by_keyword(
        read_input(spark, data_dir, "raw_pages"), keyword, as_of
    )
    details = decode_details(read_input(spark, data_dir, "raw_details"))
    filtered_details = materialize(
        loading.filter_listed_or_rejected(details, decode_pages(raw_pages))
    )
    warehouse.rejected_details.replace(select_rejected(filtered_details))
    return warehouse.vacancies.replace(
        get_latest_records(select_usable(filtered_details), ["id"])
    )


def load_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    keyword: str = KEYWORD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build and store the vacancy table for one keyword and the month before ``as_of``.

    Unusable detail responses are quarantined and do not fail the load.
    """
    vacancies = _load_search(Warehouse(spark, out_dir), data_dir, keyword, as_of)
    return vacancies.select("id", "seq", *flat_content_columns())


def replace_search(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_keyword: str = KEYWORD,
    first_as_of: date = AS_OF,
    keyword: str = "analyst",
    as_of: date = date(2024, 2, 29),
) -> DataFrame:
    """Load two searches into the same table, with the second overwriting the first."""
    warehouse = Warehouse(spark, out_dir)
    _load_search(warehouse, data_dir, first_keyword, first_as_of)
    _load_search(warehouse, data_dir, keyword, as_of)
    return warehouse.vacancies.read().select(
        "id", "seq", "name", col("schedule.name").alias("schedule_name"), "created_at"
    )


def search_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    keyword: str = KEYWORD,
    as_of: date = AS_OF,
    top: int = REPORT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Load a keyword's trailing month, store its three statistics and export their reports.

    With ``strict``, a label without a name fails the job before any statistic is stored.
    """
    warehouse = Warehouse(spark, out_dir)
    vacancies = _load_search(warehouse, data_dir, keyword, as_of)
    return stack_statistics(
        warehouse.generate_reports(vacancies, top=top, strict=strict)
    )


def load_all_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Load each saved search's trailing month and store the vacancies by keyword.

    With ``keyword``, only that keyword's searches are loaded, and only its rows are overwritten.
    Otherwise all searches are loaded, and rows for keywords with no saved search are deleted.
    """
    warehouse = Warehouse(spark, out_dir)
    searches = read_input(spark, data_dir, "searches")
    raw_pages = read_input(spark, data_dir, "raw_pages")
    if keyword is None:
        overwrite_keys = searches.select("keyword").union(
            warehouse.vacancies_by_keyword.stored_keys()
        )
    else:
        overwrite_keys = spark.range(1).select(lit(keyword).alias("keyword"))
        searches, raw_pages = (
            df.filter(col("keyword") == keyword) for df in (searches, raw_pages)
        )
    pages = decode_pages(loading.filter_pages_by_searches(raw_pages, searches))
    with cached(decode_details(read_input(spark, data_dir, "raw_details"))) as details:
        warehouse.rejected_details.replace(select_rejected(details))
        vacancies = loading.vacancies_by_keyword(pages, select_usable(details))
        warehouse.vacancies_by_keyword.replace(vacancies, overwrite_keys)
    return warehouse.vacancies_by_keyword.read(keyword).select(
        "keyword", "id", "searches", "seq", "name", "created_at"
    )


def skill_report_per_keyword(
    spark: SparkSession, data_dir: str, *, top: int = REPORT_SIZE
) -> DataFrame:
    """Report the top skills for each search keyword directly from saved responses."""
    pages = decode_pages(read_input(spark, data_dir, "raw_pages"))
    details = select_usable(decode_details(read_input(spark, data_dir, "raw_details")))
    vacancies = loading.vacancies_by_keyword(pages, details).withColumnRenamed(
        "keyword", "search"
    )
    reports = build_skill_reports(
        count_skill_mentions(vacancies, ["search"]), ["search"], top
    )
    return reports.withColumnRenamed("search", "keyword")


def parse_vacancy_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable detail responses into flat vacancy columns, dropping exact duplicates."""
    details = select_usable(decode_details(read_input(spark, data_dir, "raw_details")))
    return details.select("seq", "id", *flat_content_columns()).distinct()


def rejected_details(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unusable detail responses with their rejection reason and raw body."""
    details = decode_details(read_input(spark, data_dir, "raw_details"))
    return Warehouse(spark, out_dir).rejected_details.replace(select_rejected(details))
