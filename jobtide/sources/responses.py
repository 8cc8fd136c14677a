"""Decoding of saved job-board responses: search pages and vacancy details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, size, transform, when
from pyspark.sql.types import ArrayType

from jobtide.functions.numbers import integer_id
from jobtide.schemas import CONTENT_FIELDS, INT, STRING, VACANCY, build_struct
from jobtide.sources.json_objects import CORRUPT, decode_objects

# Status values for a well-formed page.
FULL = "full"
EMPTY = "empty"
NO_ITEMS = "no_items"

# Status values for a well-formed vacancy.
USABLE = "usable"
NO_ID = "no_id"

# The job board returns ids as strings or numbers; a string field accepts both.
PAGE_BODY = build_struct(
    items=ArrayType(build_struct(id=STRING)), page=INT, pages=INT, found=INT
)
DETAIL_BODY = build_struct(VACANCY, id=STRING)


def decode_pages(raw_pages: DataFrame) -> DataFrame:
    """Replace each search response's ``body`` with its ``status``, counters and ``ids``.

    ``ids`` has one entry per item, null if the item has no valid id. Supports streaming input.
    """
    items = col("decoded.items")
    page_status = (
        when(items.isNull(), NO_ITEMS).when(size(items) == 0, EMPTY).otherwise(FULL)
    )
    return decode_objects(raw_pages, "body", PAGE_BODY).select(
        *raw_pages.drop("body").columns,
        coalesce("fault", page_status).alias("status"),
        col("decoded.page").alias("echoed_page"),
        "decoded.pages",
        "decoded.found",
        array_size(items).alias("item_count"),
        transform(items["id"], integer_id).alias("ids"),
    )


def decode_details(raw_details: DataFrame) -> DataFrame:
    """Parse each detail response, adding a ``status`` and the eleven vacancy fields.

    ``body`` is retained only for rejected responses. Supports streaming input.
    """
    decoded_df = decode_objects(raw_details, "body", DETAIL_BODY)
    content_cols = [col("decoded")[name].alias(name) for name in CONTENT_FIELDS]
    return classify_vacancies(decoded_df, "body", col("decoded.id"), content_cols)


def classify_vacancies(
    decoded_df: DataFrame, json_col: str, raw_id: Column, content_cols: Sequence[Column]
) -> DataFrame:
    """Expand the output of ``decode_objects`` into vacancy columns and a ``status``."""
    id_status = when(col("id").isNull(), NO_ID).otherwise(USABLE)
    return (
        decoded_df.select("*", integer_id(raw_id).alias("id"), *content_cols)
        .withColumn("status", coalesce("fault", id_status))
        .withColumn(json_col, when(is_rejected(), col(json_col)))
        .drop("decoded", "fault")
    )


def is_usable() -> Column:
    """Return a predicate for classified rows that contain a valid vacancy."""
    return col("status") == USABLE


def is_rejected() -> Column:
    """Return a predicate for rows that are corrupt or lack an id. Empty bodies are only skipped."""
    return col("status").isin(CORRUPT, NO_ID)


def select_usable(classified_df: DataFrame, position_col: str = "seq") -> DataFrame:
    """Select the valid vacancies along with their input position, ``position_col``."""
    return classified_df.filter(is_usable()).select(*VACANCY.names, position_col)


def select_rejected(
    classified_df: DataFrame, position_col: str = "seq", json_col: str = "body"
) -> DataFrame:
    """Select the distinct rejected rows with their ``reason`` and raw payload."""
    return (
        classified_df.filter(is_rejected())
        .select(position_col, col("status").alias("reason"), json_col)
        .distinct()
    )
