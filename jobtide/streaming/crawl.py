"""Streaming jobs that monitor a running crawl. Each batch recomputes only the affected keys."""

from pyspark.sql import DataFrame

from jobtide.core.keyed import get_latest_records
from jobtide.operators import monitoring
from jobtide.operators.paging import DAY_KEY, PAGE_KEY, compute_paging_progress
from jobtide.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    SEARCH_DAY,
    STRING,
    TIMESTAMP,
    build_struct,
)
from jobtide.sources.responses import decode_details, decode_pages
from jobtide.streaming.batch_table import make_aggregate_merge, make_upsert_merge
from jobtide.streaming.job import StreamJob
from jobtide.streaming.state import deduplicate_stream
from jobtide.warehouse import Warehouse

PAGE = build_struct(
    SEARCH_DAY, page=INT, seq=LONG, status=STRING, pages=INT, found=INT, item_count=INT
)
PROGRESS = build_struct(
    SEARCH_DAY, accepted_pages=LONG, items=LONG, held_pages=LONG, batch=LONG
)
DETAIL_FETCH = build_struct(seq=LONG, fetched_at=TIMESTAMP, status=STRING)
PAGE_FETCH = build_struct(
    seq=LONG, search_id=LONG, fetched_at=TIMESTAMP, date_from=DATE
)
HOURLY_FETCH_COUNTS = build_struct(
    hour_start=TIMESTAMP, responses=LONG, usable=LONG, skipped=LONG, rejected=LONG
)
SLOT = build_struct(
    search_id=LONG,
    slot=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    responses=LONG,
    first_day=DATE,
    last_day=DATE,
)
SESSION_SLOT = build_struct(SLOT, opens=BOOLEAN, batch=LONG)
DETAIL_RESPONSE = build_struct(detail_seq=LONG, name=STRING)
EVENT = build_struct(
    id=LONG,
    slot=LONG,
    offset=LONG,
    page_seq=LONG,
    ahead=BOOLEAN,
    answer=DETAIL_RESPONSE,
)
HIT_WITH_DETAIL = build_struct(
    build_struct(page_seq=LONG, id=LONG), DETAIL_RESPONSE, batch=LONG
)


class PagingProgress(StreamJob):
    """Tracks pagination progress per search and day.

    A late page can extend a day's sequence of accepted pages, and a failed refetch can shorten it.
    """

    name = "paging_progress"
    inputs = ("raw_pages",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.pages = self.table(
            "pages", PAGE, make_upsert_merge(PAGE_KEY, "seq"), by="search_id"
        )
        self.days = self.table("days", PROGRESS, make_upsert_merge(DAY_KEY, "batch"))

    def transform(self, raw_pages: DataFrame) -> DataFrame:
        return decode_pages(raw_pages).select(*PAGE.names)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pages = self.pages.add(get_latest_records(batch_df, PAGE_KEY), batch_id)
        self.days.add(
            compute_paging_progress(self.pages.read(among=new_pages.select(*DAY_KEY))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("batch")


class FetchHealth(StreamJob):
    """Counts usable, skipped and rejected detail responses per hour."""

    name = "fetch_health"
    inputs = ("raw_details",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = self.table(
            "hours", HOURLY_FETCH_COUNTS, make_aggregate_merge(monitoring.combine_hours)
        )

    def transform(self, raw_details: DataFrame) -> DataFrame:
        return deduplicate_stream(
            decode_details(raw_details).select(*DETAIL_FETCH.names)
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.add(monitoring.summarize_fetch_health(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class CrawlSessions(StreamJob):
    """Sessionizes the page fetches of each search.

    Spark's session windows either drop late rows or rewrite every session after each batch. This
    job aggregates into fixed time slots instead, and rebuilds sessions only for affected searches.
    """

    name = "crawl_sessions"
    inputs = ("raw_pages",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        upsert_by_slot = make_upsert_merge(["search_id", "slot"], "batch")
        aggregate_slots = make_aggregate_merge(monitoring.combine_slots)
        self.slots = self.table("slots", SLOT, aggregate_slots, by="search_id")
        self.sessions = self.table("sessions", SESSION_SLOT, upsert_by_slot)

    def transform(self, raw_pages: DataFrame) -> DataFrame:
        return deduplicate_stream(raw_pages.select(*PAGE_FETCH.names))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_slots = self.slots.add(
            monitoring.aggregate_activity_by_slot(batch_df), batch_id
        )
        affected_slots = self.slots.read(among=updated_slots.select("search_id"))
        self.sessions.add(monitoring.sessionize_slots(affected_slots), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().filter("opens").drop("slot", "opens", "batch")


class HitsWithDetails(StreamJob):
    """Joins each search hit to the detail response that followed it within ten minutes.

    A stream-stream outer join requires watermarks, which would drop late rows. Both streams are
    stored as events instead, and a late hit or response updates the affected hits.
    """

    name = "hits_with_details"
    inputs = ("raw_pages", "raw_details")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.events = self.table("events", EVENT, by="slot")
        self.hits = self.table(
            "hits", HIT_WITH_DETAIL, make_upsert_merge(["page_seq", "id"], "batch")
        )

    def transform(self, raw_pages: DataFrame, raw_details: DataFrame) -> DataFrame:
        return monitoring.build_follow_up_events(
            decode_pages(raw_pages), decode_details(raw_details)
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.events.add(batch_df, batch_id)
        affected_events = self.events.read(among=new_events.select("slot", "id"))
        self.hits.add(monitoring.match_hits_to_responses(affected_events), batch_id)

    def result(self) -> DataFrame:
        return self.hits.read().drop("batch")
