"""Repeated matrix-vector products with the Gram matrix ``X'X`` of a sparse binary matrix ``X``.

Each input row lists the keys at which ``X`` is 1. Rows are packed once into blocks cached on the
executors. Each product sends a block only the vector entries for its keys and sums the partial
products by key, so the matrix is not reshuffled. The vector is not broadcast, as that would
collect all of it on the driver for every product.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from jobtide.core.scratch import cached, materialize

ENTRIES_PER_BLOCK = 2_000_000


@contextmanager
def gram_product(
    rows: DataFrame, entries_per_block: int = ENTRIES_PER_BLOCK
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that multiplies ``X'X`` by a vector, given rows of ``id`` and ``keys``.

    The function expects a ``value`` for every ``key`` in ``rows`` and returns a ``product`` per key.
    """
    num_entries = rows.agg(F.sum(size("keys"))).first()[0] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_entries / entries_per_block))
    blocks = materialize(_pack_blocks(rows, num_blocks))
    routing = blocks.select("block", explode("keys").alias("key")).repartition(
        num_blocks, "key"
    )
    matrix = blocks.drop("keys").repartition(num_blocks, "block")

    def multiply(vector: DataFrame) -> DataFrame:
        routed = routing.join(vector.hint("shuffle_hash"), "key").repartition(
            num_blocks, "block"
        )
        slices = routed.groupBy("block").agg(
            collect_list(struct("key", "value")).alias("part")
        )
        partial_products = _compute_block_products(
            matrix.join(slices.hint("shuffle_hash"), "block")
        )
        return partial_products.groupBy("key").agg(F.sum("product").alias("product"))

    with cached(routing), cached(matrix):
        yield multiply


def _pack_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Pack rows into blocks of sorted ``keys``, row ``sizes`` and key indices (``slots``)."""

    def pack_block(block: pa.Table) -> pa.Table:
        key_lists = block["keys"].combine_chunks()
        keys, key_indices = np.unique(
            key_lists.flatten().to_numpy(), return_inverse=True
        )
        sizes = key_lists.value_lengths().to_numpy().astype(np.int32)
        columns = [block["block"][:1], [keys], [sizes], [key_indices.astype(np.int32)]]
        return pa.table(columns, ["block", "keys", "sizes", "slots"])

    bucketed = rows.select(pmod(xxhash64("id"), lit(num_blocks)).alias("block"), "keys")
    schema = "block long, keys array<long>, sizes array<int>, slots array<int>"
    return (
        bucketed.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )


def _compute_block_products(blocks: DataFrame) -> DataFrame:
    """Compute each block's partial ``product`` per ``key`` from its vector slice (``part``)."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in zip(*batch.columns):
                keys, values, sizes, key_indices = (
                    field.values.to_numpy() for field in block
                )
                order = np.argsort(keys)
                row_indices = np.repeat(np.arange(len(sizes)), sizes)
                row_sums = np.bincount(row_indices, values[order][key_indices])
                products = np.bincount(key_indices, row_sums[row_indices])
                yield pa.record_batch({"key": keys[order], "product": products})

    arrays = blocks.select("part.key", "part.value", "sizes", "slots")
    return arrays.mapInArrow(multiply, "key long, product double")
