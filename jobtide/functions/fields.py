"""Expressions over the fields of a vacancy row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from jobtide.schemas import CONTENT_FIELDS, VACANCY


def skill_names() -> Column:
    """Return non-null skill names in list order, keeping duplicates; null for a null list."""
    return array_compact("key_skills.name")


def skill_set() -> Column:
    """Return distinct non-null skill names sorted by code point; null for a null list."""
    return sort_array(array_except("key_skills.name", array(lit(None).cast("string"))))


def salary_midpoint() -> Column:
    """Return the mean of the positive salary bounds, or null if neither is positive."""
    low, high = (
        when(bound > 0, bound.cast("double"))
        for bound in (col("salary.from"), col("salary.to"))
    )
    return coalesce((low + high) / 2, low, high)


def content_struct() -> Column:
    """Pack all vacancy fields except the id into one struct."""
    return struct(*CONTENT_FIELDS)


def changed_fields(old: Column, new: Column) -> Column:
    """Return the comma-separated fields that differ between two ``content_struct`` values.

    The result is empty if they are equal and null if either is null. Field comparison is null-safe.
    """
    names = [when(~old[name].eqNullSafe(new[name]), name) for name in CONTENT_FIELDS]
    return when(old.isNotNull() & new.isNotNull(), concat_ws(",", *names))


def flat_content_columns() -> list[Column]:
    """Flatten the ten content fields into columns for tools that cannot read nested data."""
    columns = []
    for name in CONTENT_FIELDS:
        data_type = VACANCY[name].dataType
        if isinstance(data_type, StructType):
            columns += [
                col(name)[field].alias(f"{name}_{field}") for field in data_type.names
            ]
        elif name == "key_skills":
            columns.append(array_size(name).alias("skill_count"))
            columns.append(array_join("key_skills.name", "|").alias("skills"))
        else:
            columns.append(col(name))
    return columns
