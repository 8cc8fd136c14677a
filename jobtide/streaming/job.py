"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobtide.sources.inputs import BATCH_BYTES, stream_input
from jobtide.streaming.batch_table import (
    SNAPSHOT_INTERVAL,
    BatchTable,
    MergeFunction,
    keep_all,
)
from jobtide.warehouse import Warehouse


class StreamJob(ABC):
    """Streams from landing directories and incrementally updates a result in the warehouse.

    Responses can arrive days late and must still be processed, so no job sets a watermark. The
    checkpoint and tables share one directory; a job restarted on the same warehouse resumes from
    its checkpoint without losing or duplicating rows.
    """

    name: str
    inputs: tuple[str, ...]
    batch_bytes = BATCH_BYTES
    snapshot_every = SNAPSHOT_INTERVAL

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/streams/{self.name}"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream per name in ``inputs``."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far. Safe to read while the job runs."""

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run at trigger interval ``every`` (e.g. "1 minute")."""
        streams = [
            stream_input(self.spark, landing_dir, table, self.batch_bytes)
            for table in self.inputs
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.save)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def table(
        self,
        name: str,
        schema: StructType,
        merge: MergeFunction = keep_all,
        by: str | None = None,
    ) -> BatchTable:
        """Return a table owned by this job, optionally sorted for lookups on column ``by``."""
        path = f"{self.folder}/{name}"
        return BatchTable(self.spark, path, schema, merge, self.snapshot_every, by)
