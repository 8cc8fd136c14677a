"""DataFrame helpers shared by the corpus operators."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    ifnull,
    inline,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from jobtide.core.keyed import get_top_n_per_group
from jobtide.core.scratch import materialize

# A hash table of this many ids takes about 64 MB on each executor.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` value for each non-null ``key``.

    The keys are checked first, so full rows are shuffled only if there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    packed_df = df.select(key, struct("*").alias("row"))
    order_by = [col("row")[order_col].desc_nulls_last(), to_json("row").desc()]
    return get_top_n_per_group(packed_df, [key], order_by, 1).select("row.*")


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text, *extra_cols)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join against ``ids`` on ``doc_id``.

    ``ids`` is counted first, so it should be cheap to read twice. Up to ``MAX_BROADCAST_IDS`` ids
    are broadcast to avoid shuffling the texts; larger sets use a shuffle join.
    """
    ids = ids.select("doc_id")
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def sample_by_id(df: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, for model fitting.

    With only a limit, every partition would send ``size`` rows to a single task, so hashes far
    above the expected cutoff are filtered out first.
    """
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    key_hash = xxhash64(key)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of ``text`` for equality comparisons."""
    return unhex(substring(sha2(text, 256), 1, 32))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def build_map_lookup(
    table: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a column function that looks up a small dictionary without a join; null on a miss.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets: list[dict] = [{} for _ in range(len(table) + 1)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: get(
        maps, (crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns``, preventing the optimizer inlining them into filters or lambdas."""
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def total(numbers: Column) -> Column:
    """Sum an array, treating null elements as 0."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + ifnull(x, lit(0)))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``amounts``, ordered by ``order_by``.

    ``order_by`` must have no ties. Rows are range-partitioned evenly and summed per partition, so
    only the partition totals pass through a single task. ``df`` is read twice.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    ranges_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))

    def exclusive_sum(amount: Column, window: Window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    range_totals = ranges_df.groupBy("_range").agg(*sum_exprs)
    range_offsets = range_totals.withColumns(
        {name: exclusive_sum(col(name), Window.orderBy("_range")) for name in amounts}
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: col(name) + exclusive_sum(amount, range_window)
        for name, amount in amounts.items()
    }
    return (
        ranges_df.join(broadcast(range_offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
