"""Helpers for increasing parallelism on small inputs and small Spark jobs."""

from collections.abc import Callable, Hashable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtide.session import SHUFFLE_PARTITIONS

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    Inputs that already have enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before its rows fan out.

    Adaptive query execution only sees the size before fan-out and would coalesce it into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)))


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Map each item to its ``action`` result, using threads so small writes run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
