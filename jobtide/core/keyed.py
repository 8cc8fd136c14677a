"""Skew-tolerant helpers for deduplicating, ranking, joining and filtering by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc_nulls_last,
    row_number,
    shiftright,
    struct,
    when,
)

MAX_KEY_RANGES = 128


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the record with the highest ``order_by`` value for each key, ranking nulls last.

    Spark applies the limit of one row per key both before and after the shuffle, so each task
    shuffles at most one row per key, regardless of skew.
    """
    return get_top_n_per_group(df, keys, [desc_nulls_last(order_by)], 1).drop("rank")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, ordered by ``order_by``, with a 1-based ``rank``.

    Each task limits its rows to ``n`` per group before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of ``df``. Splitting requires a dedicated shuffle on both sides of
    the join, which a lookup already aggregated on the join keys would skip. Null-safe join keys
    are hashed differently from grouping keys, so they force that shuffle on both sides.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows matching ``keys``.

    The first column of ``keys`` must be an integer. Its values are covered by up to roughly
    ``MAX_KEY_RANGES`` ranges, each as narrow as possible. The range predicates are pushed down to
    the scan, so in files sorted by that column only pages that may contain a key are read.
    """
    key_col, shifts = keys.columns[0], range(0, 64, 4)
    counts = keys.agg(
        *[approx_count_distinct(shiftright(key_col, n), 0.2) for n in shifts]
    )
    shift = next(
        n for n, count in zip(shifts, counts.first()) if count <= MAX_KEY_RANGES
    )
    ranges = (
        keys.groupBy(shiftright(key_col, shift))
        .agg(F.min(key_col), F.max(key_col))
        .dropna()
    )
    predicates = [
        f"{key_col} >= {low} AND {key_col} <= {high}"
        for _, low, high in ranges.collect()
    ]
    range_filter = " OR ".join(predicates) or "false"
    distinct_keys = keys.distinct()
    return lambda df: join_lookup(
        df.filter(range_filter), distinct_keys, keys.columns, "semi"
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
