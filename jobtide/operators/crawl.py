"""Build crawler request lists and compute metrics on crawl results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    unix_seconds,
    when,
)

from jobtide.core.keyed import join_lookup, get_latest_records
from jobtide.core.pairs import count_pairs_in_groups, with_member_counts
from jobtide.core.parallel import repartition_for_fanout
from jobtide.core.scratch import materialize
from jobtide.functions.dates import SECONDS_PER_DAY, trailing_month_days
from jobtide.functions.numbers import jaccard
from jobtide.functions.urls import BASE_URL, detail_url, search_url
from jobtide.operators.paging import (
    DAY_KEY,
    MISSING,
    get_accepted_hits,
    hits,
    summarize_pagination,
)
from jobtide.sources.responses import EMPTY, FULL, is_usable

PAGES_PER_BLOCK = 10_000
MAX_AGE_DAYS = 7


def build_day_windows(searches: DataFrame) -> DataFrame:
    """Build one request window per search and day of its trailing month.

    ``delay_minutes`` staggers the windows by one minute to stay under the job board's rate limit.
    """
    days = posexplode(trailing_month_days(col("as_of"))).alias(
        "delay_minutes", "date_from"
    )
    return searches.select("search_id", "keyword", days).select(
        "search_id",
        "date_from",
        date_add("date_from", 1).alias("date_to"),
        "keyword",
        "delay_minutes",
    )


def build_page_requests(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Build a request ``url`` for each page a search day may need, based on its saved page 0.

    The reported page count is external input and may be huge, so the range is split into blocks
    that are repartitioned before being exploded.
    """
    reported_pages = greatest(when(col("status") == FULL, col("pages")), lit(0))
    first_pages = pages.filter(col("page") == 0).select(
        *DAY_KEY, "seq", reported_pages.cast("long").alias("last_page")
    )
    block_starts = sequence(lit(0), "last_page", lit(PAGES_PER_BLOCK))
    block_pages = sequence(
        "start", least(col("start") + PAGES_PER_BLOCK - 1, "last_page")
    )
    url = search_url(col("keyword"), col("date_from"), col("page"), base_url)
    blocks = repartition_for_fanout(
        get_latest_records(first_pages, DAY_KEY).withColumn(
            "start", explode(block_starts)
        )
    )
    requests = blocks.select(
        *DAY_KEY, explode(block_pages.cast("array<int>")).alias("page")
    )
    return requests.withColumn("url", url)


def detail_requests(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Build a detail ``url`` for every hit in every distinct response, accepted or not."""
    listings = pages.filter(col("status") == FULL).select(
        "seq", "search_id", "date_from", "page", "ids"
    )
    return hits(listings.distinct()).select(
        "seq",
        "position",
        "search_id",
        "date_from",
        "page",
        "id",
        detail_url(col("id"), base_url).alias("url"),
    )


def outstanding_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``page`` to resume from and the ``reason`` for each incomplete search day.

    A day is complete once pagination ends or reaches an empty page.
    """
    pagination = summarize_pagination(pages)
    stop_reason = when(col("saved_pages").isNull(), MISSING).otherwise(
        col("stopped_by")
    )
    return (
        build_day_windows(searches)
        .join(pagination, DAY_KEY, "left")
        .filter(stop_reason.isNotNull() & (stop_reason != EMPTY))
        .select(
            "search_id",
            "date_from",
            "keyword",
            coalesce("accepted_pages", lit(0)).cast("int").alias("page"),
            when(stop_reason == MISSING, MISSING).otherwise("failed").alias("reason"),
        )
    )


def outstanding_details(
    pages: DataFrame, details: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return vacancies listed on accepted pages but missing from ``details``, with hit counts."""
    hit_counts = (
        get_accepted_hits(pages)
        .groupBy("id")
        .agg(count("*").alias("hits"), count_distinct("search_id").alias("searches"))
    )
    missing = hit_counts.join(details.select("id").distinct(), "id", "left_anti")
    return missing.withColumn("url", detail_url(col("id"), base_url))


def find_stale_details(
    pages: DataFrame,
    details: DataFrame,
    max_age_days: int = MAX_AGE_DAYS,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return vacancies still listed more than ``max_age_days`` after their last detail fetch.

    ``details`` holds decoded responses; only usable ones count as a refresh.
    """
    last_listed = hits(pages).groupBy("id").agg(F.max("fetched_at").alias("listed_at"))
    last_fetched = (
        details.filter(is_usable())
        .groupBy("id")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    age_days = (
        unix_seconds("listed_at") - unix_seconds("fetched_at")
    ) / SECONDS_PER_DAY
    return (
        last_listed.join(last_fetched, "id")
        .select(
            "id",
            age_days.alias("age_days"),
            detail_url(col("id"), base_url).alias("url"),
        )
        .filter(col("age_days") > max_age_days)
    )


def compute_coverage(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Count the vacancies reported (``found``), ``listed`` and ``loaded`` per search day."""
    pages = materialize(pages.drop("fetched_at", "echoed_page", "item_count"))
    listed_ids = get_accepted_hits(pages).select(*DAY_KEY, "id").distinct()
    loaded_ids = details.select("id", lit(True).alias("available")).distinct()
    counts = (
        join_lookup(listed_ids, loaded_ids, ["id"], "left")
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("listed"), count("available").alias("loaded"))
    )
    pagination = summarize_pagination(pages).drop("stopped_by")
    return pagination.join(counts, DAY_KEY, "left").fillna(0, ["listed", "loaded"])


def compute_keyword_overlap(pages: DataFrame) -> DataFrame:
    """Compute result set sizes and overlap for keyword pairs that share at least one vacancy."""
    keyword_hits = materialize(hits(pages).select("id", "keyword").distinct())
    sizes = keyword_hits.groupBy(col("keyword").alias("member")).agg(
        count("*").alias("count")
    )
    pairs = with_member_counts(
        count_pairs_in_groups(keyword_hits, "id", "keyword"), sizes
    )
    return pairs.select(
        col("a").alias("keyword_a"),
        col("b").alias("keyword_b"),
        col("count_a").alias("size_a"),
        col("count_b").alias("size_b"),
        col("together").alias("shared"),
        jaccard(col("together"), col("count_a"), col("count_b")).alias("jaccard"),
    )
