"""Strict parsing of strings that must contain exactly one JSON object."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from jobtide.schemas import BOOLEAN, STRING, build_struct

NO_BODY = "no_body"
CORRUPT = "corrupt"

# A random field name, so that external input cannot spoof it.
SENTINEL = f"seal_{uuid.uuid4().hex}"

UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": UNLIMITED,
    "maxNumLen": UNLIMITED,
    "maxNestingDepth": UNLIMITED,
}


def decode_objects(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col``, adding the object as ``decoded`` or an error code as ``fault``.

    ``fault`` is ``no_body`` for null or blank input and the literal ``null``, and ``corrupt`` for
    anything else that is not a single object matching ``schema``. Unknown fields are ignored, and
    a type mismatch in any field makes the whole object corrupt.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is parsed
    as the first element of a two-element array that must end with a sentinel. Both the array and
    the sentinel use the ``SENTINEL`` key, so input cannot close the array undetected or spoof
    its end.
    """
    envelope_schema = build_struct(
        **{SENTINEL: ArrayType(build_struct(schema, **{SENTINEL: BOOLEAN}))},
        unreadable=STRING,
    )
    wrapped_json = concat(
        lit(f'{{"{SENTINEL}":['), col(json_col), lit(f',{{"{SENTINEL}":true}}]}}')
    )
    # Filters are not pushed down through a generator, so each string is parsed only once.
    parsed_df = df.select(
        "*",
        inline(array(from_json(wrapped_json, envelope_schema, STRICT_JSON_OPTIONS))),
    )

    value = get(SENTINEL, 0).dropFields(SENTINEL)
    sentinel = get(SENTINEL, 1)[SENTINEL]
    is_malformed = col("unreadable").isNotNull() | sentinel.isNull()
    is_blank = coalesce(btrim(json_col, lit(" \t\n\r")), lit("")) == ""
    error_code = when(is_malformed & ~is_blank, CORRUPT).when(
        is_malformed | value.isNull(), NO_BODY
    )
    return parsed_df.select(
        *df.columns,
        when(~is_malformed, value).alias("decoded"),
        error_code.alias("fault"),
    )
