"""Detect schema drift by comparing the fields in saved responses with the declared schema."""

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, pandas_udf
from pyspark.sql.types import ArrayType, DataType, StructType


def build_field_inventory(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return counts and first/last seen times for each JSON ``path`` and value type (``kind``).

    A path is ``$`` followed by ``.key`` or ``[]`` segments. It is ``declared`` if it exists in
    ``schema``. A body that is not a single JSON object counts only as ``unreadable`` at ``$``.
    Redelivered responses are deduplicated.
    """
    deduplicated = responses.select("seq", "fetched_at", "body").distinct()
    return (
        deduplicated.select("fetched_at", inline(_count_values(col("body"))))
        .groupBy(
            "path",
            "kind",
            col("path").isin(*_iter_schema_paths(schema, "$")).alias("declared"),
        )
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _iter_schema_paths(data_type: DataType, path: str) -> Iterator[str]:
    yield path
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(field.dataType, f"{path}.{field.name}")


def _count_values(body: Column) -> Column:
    """Count JSON values by path and type. Uses a UDF, as no built-in handles arbitrary nesting."""
    # The closures below do not reference this package, so it need not be installed on executors.
    json_types = {
        dict: "object",
        list: "list",
        str: "string",
        float: "number",
        bool: "boolean",
    }

    def parse_json(text: str | None) -> object:
        try:
            # ``int`` rejects NaN and Infinity, which are not valid JSON.
            return json.loads(text or "", parse_int=float, parse_constant=int)
        except (ValueError, RecursionError):
            return None

    def count_paths(text: str | None) -> list[dict]:
        root = parse_json(text)
        stack = [("$", root)] if isinstance(root, dict) else []
        counts = Counter() if stack else {("$", "unreadable"): 1}
        while stack:
            path, value = stack.pop()
            counts[path, json_types.get(type(value), "null")] += 1
            if isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
            if isinstance(value, dict):
                names = (key.encode(errors="replace").decode() for key in value)
                stack += [
                    (f"{path}.{name}", child)
                    for name, child in zip(names, value.values())
                ]
        return [
            {"path": path, "kind": kind, "count": n}
            for (path, kind), n in counts.items()
        ]

    def count_paths_batch(bodies: pd.Series) -> pd.Series:
        return pd.Series([count_paths(text) for text in bodies], dtype=object)

    return pandas_udf(
        count_paths_batch, "array<struct<path: string, kind: string, count: long>>"
    )(body)
