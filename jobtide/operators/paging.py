"""Pagination rules that determine which saved pages of a search day are accepted.

Pagination runs from page 0 up to and including the page count reported by page 0, because the job
board sometimes has one more page than it reports. It stops at the first page that is missing,
malformed or empty. If a page was fetched more than once, the latest response is used.

The operators take the output of ``decode_pages``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from jobtide.core.keyed import join_lookup
from jobtide.schemas import SEARCH_DAY
from jobtide.sources.responses import FULL

DAY_KEY = SEARCH_DAY.fieldNames()
PAGE_KEY = [*DAY_KEY, "page"]
MISSING = "missing"


def _build_page_slots(pages: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``response`` per page, or null for a missing page right after a saved one.

    These placeholder rows let a simple minimum find the stop page, so the pages of a day never
    have to be collected and sorted.
    """
    response = struct("seq", "status", "pages", "found", *extra_cols)
    is_saved_page = col("step") == 0
    return (
        pages.withColumn("step", explode(array(lit(0), lit(1))))
        .select(
            *DAY_KEY,
            (col("page").cast("long") + col("step")).alias("page"),
            when(is_saved_page, response).alias("response"),
        )
        .groupBy(*PAGE_KEY)
        .agg(max_by("response", "response.seq").alias("response"))
    )


def _summarize_page_slots(slots: DataFrame) -> DataFrame:
    page, response = col("page"), col("response")
    status = coalesce(response["status"], lit(MISSING))

    def get_first_page_field(field: str) -> Column:
        return F.max(when(page == 0, response[field]))

    daily_stats = slots.groupBy(*DAY_KEY).agg(
        count(response).alias("saved_pages"),
        get_first_page_field("seq").isNotNull().alias("started"),
        get_first_page_field("found").alias("found"),
        greatest(get_first_page_field("pages"), lit(0)).cast("long").alias("last_page"),
        F.min(
            when((page >= 0) & (status != FULL), struct(page, status.alias("status")))
        ).alias("obstacle"),
    )
    stop_page = when(col("started"), col("obstacle.page")).otherwise(0)
    stop_status = when(col("started"), col("obstacle.status")).otherwise(MISSING)
    return daily_stats.select(
        *DAY_KEY,
        "saved_pages",
        least(stop_page, col("last_page") + 1).alias("accepted_pages"),
        "found",
        when(stop_page <= col("last_page"), stop_status).alias("stopped_by"),
    )


def summarize_pagination(pages: DataFrame) -> DataFrame:
    """Return ``saved_pages``, ``accepted_pages`` and page 0's ``found`` for each search day.

    ``stopped_by`` is the status of the page that stopped pagination early, or ``missing``; that
    page's number equals ``accepted_pages``. It is null if pagination completed.
    """
    return _summarize_page_slots(_build_page_slots(pages))


def flag_accepted_pages(pages: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return one row per saved page with its ``seq``, ``extra_cols`` and an ``accepted`` flag."""
    slots = _build_page_slots(pages, extra_cols)
    accepted_counts = _summarize_page_slots(slots).select(*DAY_KEY, "accepted_pages")
    return join_lookup(
        slots.filter(col("response").isNotNull()), accepted_counts, DAY_KEY
    ).select(
        *DAY_KEY,
        col("page").cast("int").alias("page"),
        *[col("response")[name].alias(name) for name in ("seq", *extra_cols)],
        # Check both bounds in one predicate: a filter on the page alone would be pushed below the
        # shuffle shared by both sides of the join, and the responses would be decoded twice.
        (least("page", col("accepted_pages") - col("page") - 1) >= 0).alias("accepted"),
    )


def accepted_pages(
    pages: DataFrame, extra_cols: Sequence[str] = ("item_count",)
) -> DataFrame:
    """Return the accepted pages, each with its ``seq`` and ``extra_cols``."""
    return flag_accepted_pages(pages, extra_cols).filter("accepted").drop("accepted")


def hits(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per listed vacancy: the page columns, ``position`` and ``id``."""
    exploded = pages.select(
        *pages.drop("ids").columns, posexplode("ids").alias("position", "id")
    )
    return exploded.filter(col("id").isNotNull())


def get_accepted_hits(pages: DataFrame) -> DataFrame:
    """Return the ``hits`` of the accepted pages."""
    return hits(accepted_pages(pages, ["ids"]))


def compute_paging_progress(pages: DataFrame) -> DataFrame:
    """Count ``accepted_pages``, their ``items`` and the remaining ``held_pages`` per search day."""
    is_accepted = col("accepted")
    return (
        flag_accepted_pages(pages, ["item_count"])
        .groupBy(*DAY_KEY)
        .agg(
            count_if(is_accepted).alias("accepted_pages"),
            F.sum(when(is_accepted, col("item_count")).otherwise(0)).alias("items"),
            count_if(~is_accepted).alias("held_pages"),
        )
    )
