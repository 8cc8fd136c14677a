"""Crawl monitoring: hourly fetch health, activity sessions and timely follow-up of search hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from jobtide.core.keyed import join_lookup
from jobtide.functions.dates import time_slot, utc_hour
from jobtide.operators.paging import hits
from jobtide.sources.json_objects import NO_BODY
from jobtide.sources.responses import is_rejected, is_usable

SESSION_GAP_SECONDS = 5 * 60
RESPONSE_TIMEOUT_SECONDS = 10 * 60
MICROSECONDS_PER_SECOND = 1_000_000


def summarize_fetch_health(details: DataFrame) -> DataFrame:
    """Count responses per UTC hour and outcome, given one row per delivery with its ``status``."""
    return details.groupBy(utc_hour(col("fetched_at")).alias("hour_start")).agg(
        count("*").alias("responses"),
        count_if(is_usable()).alias("usable"),
        count_if(col("status") == NO_BODY).alias("skipped"),
        count_if(is_rejected()).alias("rejected"),
    )


def combine_hours(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``summarize_fetch_health`` into one row per hour."""
    count_cols = parts.drop("hour_start").columns
    return parts.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def aggregate_activity_by_slot(pages: DataFrame) -> DataFrame:
    """Aggregate responses per search and time ``slot``, given one row per delivery.

    The slot length equals the session gap, so all responses in a slot belong to the same session.
    """
    fetched_at = col("fetched_at")
    day = col("date_from")
    per_response_cols = {
        "slot": time_slot(fetched_at, SESSION_GAP_SECONDS),
        "started_at": fetched_at,
        "ended_at": fetched_at,
        "responses": lit(1),
        "first_day": day,
        "last_day": day,
    }
    return combine_slots(pages.withColumns(per_response_cols))


def combine_slots(parts: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_activity_by_slot`` results into one row per search and slot."""
    return parts.groupBy("search_id", "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("responses").alias("responses"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Return each slot from ``aggregate_activity_by_slot`` with its session-level metrics.

    ``opens`` flags the first slot of a session; filter on it to get one row per session.
    """
    search_window = Window.partitionBy("search_id").orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(search_window)
    )
    session_window = Window.partitionBy("search_id", "session")
    return (
        slots.withColumn(
            "opens",
            coalesce(
                gap_micros > SESSION_GAP_SECONDS * MICROSECONDS_PER_SECOND, lit(True)
            ),
        )
        .withColumn("session", count_if("opens").over(search_window))
        .select(
            "search_id",
            "slot",
            "opens",
            F.min("started_at").over(session_window).alias("started_at"),
            F.max("ended_at").over(session_window).alias("ended_at"),
            F.sum("responses").over(session_window).alias("responses"),
            F.min("first_day").over(session_window).alias("first_day"),
            F.max("last_day").over(session_window).alias("last_day"),
        )
    )


def build_follow_up_events(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Union hits and usable detail responses, bucketed by time slot. Supports streaming input.

    The slot length equals the response timeout, so a matching response falls either later in the
    hit's slot, or no later than the same ``offset`` in the next. Each response is therefore also
    emitted in the preceding slot, flagged as ``ahead``.
    """
    fetched_at = col("fetched_at")
    slot = time_slot(fetched_at, RESPONSE_TIMEOUT_SECONDS)
    offset = (
        unix_micros(fetched_at)
        - slot * RESPONSE_TIMEOUT_SECONDS * MICROSECONDS_PER_SECOND
    ).alias("offset")
    hit_events = hits(pages).select(
        "id", slot.alias("slot"), offset, col("seq").alias("page_seq")
    )
    response_events = (
        details.filter(is_usable())
        .withColumn("ahead", explode(array(lit(False), lit(True))))
        .select(
            "id",
            (slot - col("ahead").cast("int")).alias("slot"),
            offset,
            "ahead",
            struct(col("seq").alias("detail_seq"), "name").alias("answer"),
        )
    )
    return hit_events.unionByName(response_events, allowMissingColumns=True)


def match_hits_to_responses(events: DataFrame) -> DataFrame:
    """Match each hit from ``build_follow_up_events`` to its latest response within the timeout.

    Unmatched hits are kept. A range join would pair every hit of a popular vacancy with every
    response. Instead, events are aggregated to one row per id and timestamp, and two running maxima
    are computed within each id and slot.
    """
    response = col("answer")
    is_ahead = col("ahead")
    event_key = ["id", "slot", "offset"]
    per_timestamp = events.groupBy(*event_key).agg(
        F.max(when(~is_ahead, response)).alias("here"),
        F.max(when(is_ahead, response)).alias("ahead"),
    )
    slot_window = Window.partitionBy("id", "slot")
    same_slot_match = F.max("here").over(slot_window.orderBy(desc("offset")))
    next_slot_match = F.max("ahead").over(slot_window.orderBy("offset"))
    responses = per_timestamp.select(
        *event_key, greatest(same_slot_match, next_slot_match).alias("answer")
    )
    hit_events = (
        events.filter(col("page_seq").isNotNull())
        .select(*event_key, "page_seq")
        .distinct()
    )
    joined = join_lookup(
        hit_events, responses.filter(response.isNotNull()), event_key, "left"
    )
    return joined.select("page_seq", "id", "answer.*")
