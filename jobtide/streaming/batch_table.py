"""A table that a stream writes incrementally, one micro-batch at a time."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, takewhile
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jobtide.core.keyed import build_key_filter, get_latest_records
from jobtide.operators.merging import upsert
from jobtide.sources.tables import (
    Version,
    writer_with_success_marker,
    create_empty_df,
    make_version_name,
    iter_versions,
)

log = logging.getLogger(__name__)

# Merges an optional snapshot with the rows of the batches written after it.
MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]

SNAPSHOT_INTERVAL = 32
PAGE_ROWS = 2048


def keep_all(snapshot: DataFrame | None, added: DataFrame) -> DataFrame:
    """Union the snapshot, if any, with the added rows. Used for append-only tables."""
    return added if snapshot is None else snapshot.unionByName(added)


def make_aggregate_merge(aggregate: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Return a merge function that combines partial aggregates using ``aggregate``."""
    return lambda snapshot, added: aggregate(keep_all(snapshot, added))


def make_upsert_merge(keys: Sequence[str], order_col: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``order_col`` per key."""

    def merge(snapshot: DataFrame | None, added: DataFrame) -> DataFrame:
        if snapshot is None:
            return get_latest_records(added, keys, order_col)
        return upsert(snapshot, added, keys, order_col).drop("action")

    return merge


UPSERT_BY_ID = make_upsert_merge(["id"], "seq")


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory per micro-batch and periodic snapshot compaction.

    Write cost scales with the batch size rather than the table size. Directories are named by batch
    ID and each ID is read once, so replaying a batch after a failure is idempotent. If the schema
    has a ``batch`` column, it is set to the batch ID. Files are sorted by ``looked_up_by``, which
    enables data skipping when ``among`` restricts a read to a few values of that column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction = keep_all
    snapshot_every: int = SNAPSHOT_INTERVAL
    looked_up_by: str | None = None

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        if self._snapshot(inf) is None:
            self._write(df, "snapshots", 0)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, compact if a snapshot is due, and read the batch back from storage."""
        written_df = self._write(
            df.withColumn("batch", lit(batch_id).cast("long")), "batches", batch_id
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot_df = self.read(before=batch_id + 1)
            if self.looked_up_by:
                snapshot_df = snapshot_df.repartitionByRange(self.looked_up_by)
            self._write(snapshot_df, "snapshots", batch_id + 1)
        return written_df

    def read(self, before: float = inf, among: DataFrame | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``.

        ``among`` holds the key values to filter on. The filter is applied before merging.
        """
        snapshot = self._snapshot(before)
        first_batch_id = snapshot.number if snapshot else 0
        recent_versions = takewhile(
            lambda v: v.number >= first_batch_id, self._versions("batches")
        )
        batch_paths = {v.number: v.path for v in recent_versions if v.number < before}
        if not snapshot and not batch_paths:
            return create_empty_df(self.spark, self.schema)

        key_filter = (lambda df: df) if among is None else build_key_filter(among)
        snapshot_df = key_filter(self._scan(snapshot.path)) if snapshot else None
        if not batch_paths:
            return snapshot_df
        return self.merge(
            snapshot_df, key_filter(self._scan(*batch_paths.values()))
        ).select(*self.schema.names)

    def current_path(self) -> str | None:
        """Return the path of the latest batch, or of the initial snapshot if there are no batches."""
        versions = chain(self._versions("batches"), self._versions("snapshots"))
        return next((v.path for v in versions), None)

    def obsolete_paths(self) -> list[str]:
        """Return paths older than the second-latest snapshot, which no batch replay can need."""
        snapshots = list(self._versions("snapshots"))
        min_retained_version = min(sorted({0, *(v.number for v in snapshots)})[-2:])
        versions = [*snapshots, *self._versions("batches")]
        return [v.path for v in versions if v.number < min_retained_version]

    def _snapshot(self, before: float) -> Version | None:
        """Return the latest snapshot up to ``before``. Snapshot ``n`` covers batch IDs below ``n``."""
        return next(
            (v for v in self._versions("snapshots") if v.number <= before), None
        )

    def _versions(self, subdir: str) -> Iterator[Version]:
        return iter_versions(self.spark, f"{self.path}/{subdir}")

    def _write(self, df: DataFrame, subdir: str, version_number: int) -> DataFrame:
        path = f"{self.path}/{subdir}/{make_version_name(version_number)}"
        if self.looked_up_by:
            df = df.sortWithinPartitions(self.looked_up_by)
        writer = writer_with_success_marker(df.select(*self.schema.names))
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
        log.info("stored %s", path)
        return self._scan(path)

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
