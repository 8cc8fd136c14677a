"""Data quality checks on the vacancy table that feeds the statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from jobtide.functions.numbers import percent
from jobtide.schemas import CONTENT_FIELDS

LABEL_FIELDS = ("schedule", "experience", "key_skills")
UNNAMED_LABEL_MESSAGE = "has a label without a name"


def compute_field_completeness(vacancies: DataFrame) -> DataFrame:
    """Count non-null values per content field. Empty strings and arrays count as present."""
    counts = vacancies.agg(
        count("*").alias("total"), *[count(name).alias(name) for name in CONTENT_FIELDS]
    )
    return counts.unpivot("total", CONTENT_FIELDS, "field", "present").select(
        "field",
        "present",
        "total",
        percent(col("present"), col("total")).alias("share"),
    )


def _count_unnamed_labels(field: str) -> Column:
    """Count the labels in ``field`` with a null name; return null if the field itself is null."""
    names = col(f"{field}.name")
    if field == "key_skills":
        return array_size(F.filter(names, isnull))
    return when(col(field).isNotNull(), names.isNull().cast("int"))


def find_unnamed_labels(vacancies: DataFrame) -> DataFrame:
    """Return the count and first position of unnamed labels per affected vacancy and field."""
    first_unnamed_index = array_position(transform("key_skills.name", isnull), True) - 1
    field_checks = [
        struct(
            lit(field).alias("field"),
            _count_unnamed_labels(field).alias("bad_labels"),
            (first_unnamed_index if field == "key_skills" else lit(None))
            .cast("int")
            .alias("first_position"),
        )
        for field in LABEL_FIELDS
    ]
    return vacancies.select("id", inline(array(*field_checks))).filter(
        col("bad_labels") > 0
    )


def has_unnamed_label() -> Column:
    """Return whether a vacancy has an unnamed label and would fail a strict report. Never null."""
    return greatest(lit(0), *map(_count_unnamed_labels, LABEL_FIELDS)) > 0


def build_failed_report(vacancies: DataFrame, field: str) -> DataFrame:
    """Build the rank 0 placeholder row for a failed report, with its ``bad_vacancies`` count."""
    return vacancies.agg(
        lit(0).alias("rank"),
        lit(None).cast("string").alias("keyword"),
        lit(None).cast("double").alias("count"),
        count_if(_count_unnamed_labels(field) > 0).alias("bad_vacancies"),
    )


def require_named_labels(vacancies: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a lazy check that raises on the first unnamed label in ``fields``; rows are unchanged."""
    for field in fields:
        message = format_string(f"vacancy %s {UNNAMED_LABEL_MESSAGE} in {field}", "id")
        assertion = when(
            _count_unnamed_labels(field) > 0, raise_error(message)
        ).otherwise(True)
        vacancies = vacancies.filter(assertion)
    return vacancies
