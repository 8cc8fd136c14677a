"""Encode and decode the JSON Lines dumps of a document store.

The store renames every ``id`` field to ``_id``, omits null fields, adds a ``_class`` field, and
serializes statistic counts as strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from jobtide.schemas import CONTENT_FIELDS, STRING, VACANCY, build_struct
from jobtide.sources.json_objects import decode_objects
from jobtide.sources.responses import classify_vacancies

# The record type that the store writes into every vacancy document.
DOCUMENT_CLASS = "example.board.Vacancy"

# Nested structs that have their own id field.
NESTED_FIELDS_WITH_ID = ("area", "experience", "schedule", "employment", "employer")

DUMP_LINE = build_struct(
    VACANCY,
    id=STRING,
    _id=STRING,
    **{
        name: build_struct(VACANCY[name].dataType, _id=STRING)
        for name in NESTED_FIELDS_WITH_ID
    },
)
STATISTIC_DOCUMENT = build_struct(keyword=STRING, count=STRING)


def _with_id(name: str, struct_col: Column, new_id: Column) -> Column:
    """Replace the id of the nested struct ``name`` with ``new_id``, preserving null structs."""
    other_fields = [
        struct_col[field].alias(field)
        for field in VACANCY[name].dataType.names
        if field != "id"
    ]
    return when(struct_col.isNotNull(), struct(new_id, *other_fields))


def _coalesce_id(document: Column) -> Column:
    return coalesce(document["_id"], document["id"])


def _restore_content_columns(document: Column) -> list[Column]:
    def restore_field(name: str) -> Column:
        value = document[name]
        if name in NESTED_FIELDS_WITH_ID:
            value = _with_id(name, value, _coalesce_id(value).alias("id"))
        return value.alias(name)

    return [restore_field(name) for name in CONTENT_FIELDS]


def decode_vacancy_documents(lines: DataFrame) -> DataFrame:
    """Parse each ``doc`` in a dump, adding a ``status`` and the eleven vacancy fields.

    Falls back to ``id`` wherever ``_id`` is missing.
    """
    decoded_df = decode_objects(lines, "doc", DUMP_LINE)
    document = col("decoded")
    return classify_vacancies(
        decoded_df, "doc", _coalesce_id(document), _restore_content_columns(document)
    )


def read_vacancy_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean dump (one line per id) as a vacancy table, failing on malformed lines."""
    document = col("document")
    lines = spark.read.json(path, DUMP_LINE, mode="FAILFAST")
    return lines.select(struct("*").alias("document")).select(
        _coalesce_id(document).cast("long").alias("id"),
        *_restore_content_columns(document),
    )


def encode_vacancy_documents(vacancies: DataFrame) -> DataFrame:
    """Serialize each vacancy to a ``doc`` in the store's format. The round trip is lossless."""

    def encode_field(name: str) -> Column:
        value = col(name)
        if name in NESTED_FIELDS_WITH_ID:
            value = _with_id(name, value, value["id"].alias("_id"))
        return value.alias(name)

    document = struct(
        col("id").alias("_id"),
        *[encode_field(name) for name in CONTENT_FIELDS],
        lit(DOCUMENT_CLASS).alias("_class"),
    )
    return vacancies.select(
        to_json(document, {"ignoreNullFields": "true"}).alias("doc")
    )


def describe_vacancy_documents(documents: DataFrame) -> DataFrame:
    """Return each ``doc`` with its vacancy ``id`` and its number of top-level keys."""
    return documents.select(
        get_json_object("doc", "$._id").cast("long").alias("id"),
        size(json_object_keys("doc")).alias("field_count"),
        "doc",
    )


def encode_statistic_documents(statistic_df: DataFrame) -> DataFrame:
    """Serialize each statistic row to a ``doc``, with the count as a full-precision string."""
    document = struct("keyword", col("count").cast("string").alias("count"))
    return statistic_df.select(to_json(document).alias("doc"))


def decode_statistic_documents(documents: DataFrame, count_type: DataType) -> DataFrame:
    """Parse the ``keyword`` and numeric ``count`` from each ``doc``."""
    return documents.select(
        inline(array(from_json("doc", STATISTIC_DOCUMENT))), "doc"
    ).withColumn("count", col("count").cast(count_type))
