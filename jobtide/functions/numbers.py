"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``; null if that is zero.

    Keep the division first: multiplying first changes the last digit of many stored percentages.
    """
    return try_divide(numerator, denominator) * 100


def integer_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer; null if it is not a plain integer or would overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size over union size."""
    return intersection_size / (size_a + size_b - intersection_size)
