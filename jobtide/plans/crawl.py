"""Jobs that plan, resume and audit a crawl."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit
from pyspark.sql.types import StructType

from jobtide.functions.urls import BASE_URL
from jobtide.operators import crawl, paging, sketches
from jobtide.operators.drift import build_field_inventory
from jobtide.plans.defaults import QUARTER_END, QUARTER_START
from jobtide.sources.inputs import read_input
from jobtide.sources.responses import (
    DETAIL_BODY,
    PAGE_BODY,
    decode_details,
    decode_pages,
    select_usable,
)
from jobtide.warehouse import Warehouse


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_pages(read_input(spark, data_dir, "raw_pages"))


def _read_usable_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_usable(decode_details(read_input(spark, data_dir, "raw_details")))


def day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each saved search's trailing month into one-day request windows."""
    return crawl.build_day_windows(read_input(spark, data_dir, "searches"))


def page_requests(
    spark: SparkSession, data_dir: str, *, base_url: str = BASE_URL
) -> DataFrame:
    """List the search page requests each day may need, based on its saved first page."""
    return crawl.build_page_requests(_read_pages(spark, data_dir), base_url)


def detail_requests(
    spark: SparkSession, data_dir: str, *, base_url: str = BASE_URL
) -> DataFrame:
    """List every vacancy on every saved search page, with its detail URL."""
    return crawl.detail_requests(_read_pages(spark, data_dir), base_url)


def parse_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each saved search response and classify it as non-empty, empty or invalid."""
    return (
        _read_pages(spark, data_dir)
        .drop("fetched_at", "keyword")
        .withColumn("ids", array_join(col("ids").cast("array<string>"), ","))
        .distinct()
    )


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's accepted pages: consecutive valid, non-empty pages from the first page."""
    return paging.accepted_pages(_read_pages(spark, data_dir))


def resume_page_requests(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the page to resume from for each interrupted or failed search day."""
    searches = read_input(spark, data_dir, "searches")
    outstanding = crawl.outstanding_pages(searches, _read_pages(spark, data_dir))
    return Warehouse(spark, out_dir).outstanding_pages.replace(outstanding)


def resume_detail_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Store the vacancies that were found but still lack a usable detail response."""
    pages = _read_pages(spark, data_dir)
    details = _read_usable_details(spark, data_dir)
    outstanding = crawl.outstanding_details(pages, details, base_url)
    return Warehouse(spark, out_dir).outstanding_details.replace(outstanding)


def stale_detail_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_days: int = crawl.MAX_AGE_DAYS,
    base_url: str = BASE_URL,
) -> DataFrame:
    """List the vacancies to refetch because they are still listed but their record is stale."""
    details = decode_details(read_input(spark, data_dir, "raw_details"))
    return crawl.find_stale_details(
        _read_pages(spark, data_dir), details, max_age_days, base_url
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported, listed and loadable vacancy counts for each search day."""
    return crawl.compute_coverage(
        _read_pages(spark, data_dir), _read_usable_details(spark, data_dir)
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type in the saved responses to show which are not loaded."""

    def build_source_inventory(source: str, schema: StructType) -> DataFrame:
        fields = build_field_inventory(
            read_input(spark, data_dir, f"raw_{source}"), schema
        )
        return fields.select(lit(source).alias("source"), "*")

    return build_source_inventory("pages", PAGE_BODY).unionByName(
        build_source_inventory("details", DETAIL_BODY)
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the result overlap between keywords to find redundant searches."""
    return crawl.compute_keyword_overlap(_read_pages(spark, data_dir))


def approx_monthly_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_as_of: date = QUARTER_START,
    last_as_of: date = QUARTER_END,
) -> DataFrame:
    """Estimate each keyword's distinct vacancies per trailing month from stored daily sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(_read_pages(spark, data_dir))
    stored_sketches = Warehouse(spark, out_dir).reach_sketches.replace(daily_sketches)
    return sketches.estimate_monthly_reach(stored_sketches, first_as_of, last_as_of)
