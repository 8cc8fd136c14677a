"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)


def contains_keyword(lowercase_text: Column, keyword: str) -> Column:
    """Check whether ``lowercase_text`` contains the lowercased literal ``keyword``. Never null."""
    return coalesce(lowercase_text.contains(lower(lit(keyword))), lit(False))


def lower_trimmed(name: Column) -> Column:
    """Lowercase ``name`` and trim spaces, returning null if the result is empty."""
    return nullif(trim(lower(name)), lit(""))


def folded(name: Column) -> Column:
    """Collapse each run of whitespace to a single space, then apply ``lower_trimmed``."""
    return lower_trimmed(regexp_replace(name, "[ \t\n\r\N{NO-BREAK SPACE}]+", " "))


def extract_words(text: Column) -> Column:
    """Strip markup and return the distinct lowercase words of ``text``; empty for null text.

    ``+`` and ``#`` count as part of a word to distinguish technologies such as C, C++ and C#.
    """
    plain_text = regexp_replace(lower(coalesce(text, lit(""))), "<[^<>]*>", " ")
    return array_distinct(
        regexp_extract_all(plain_text, lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}+#]*"), 0)
    )


def prefix_with_tag(tag: str, values: Column) -> Column:
    """Prefix each array element with ``tag`` so values from different fields don't collide."""
    return transform(values, lambda value: concat(lit(f"{tag}:"), value))
