"""Versioned tables with atomic overwrites.

Spark's ``overwrite`` mode deletes the directory before writing, so a failed job loses the table
and concurrent readers see missing data. Here each write goes to a new version directory under the
table's path and is committed once Spark writes its ``_SUCCESS`` marker. Nothing is ever deleted.
Concurrent writers to the same table are not supported.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType

from jobtide.core import files
from jobtide.core.keyed import join_lookup
from jobtide.schemas import INT, STRING, build_struct
from jobtide.sources.json_objects import UNLIMITED

log = logging.getLogger(__name__)

VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


class Version(NamedTuple):
    """A committed table version."""

    number: int
    name: str
    path: str


def iter_versions(spark: SparkSession, directory: str) -> Iterator[Version]:
    """Yield the committed versions under ``directory``, newest first."""
    for name in reversed(files.list_directory(spark, directory)):
        match = VERSION_NAME_PATTERN.fullmatch(name)
        if match and files.exists(spark, f"{directory}/{name}/_SUCCESS"):
            yield Version(int(match[1]), name, f"{directory}/{name}")


def make_version_name(number: int) -> str:
    """Build a version directory name. A random suffix avoids collisions with failed attempts."""
    return f"v{number:010d}-{uuid.uuid4().hex[:8]}"


def next_version_name(spark: SparkSession, directory: str) -> str:
    """Return a name for the next version under ``directory``."""
    latest_version = next(iter_versions(spark, directory), None)
    return make_version_name(latest_version.number + 1 if latest_version else 0)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


@dataclass(frozen=True)
class Table:
    """A versioned table in which each write is a full overwrite."""

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"

    def with_columns(self, **columns: DataType) -> "Table":
        """Return this table with extra columns, which readers using the base schema do not see."""
        return Table(
            self.spark, self.path, build_struct(self.schema, **columns), self.format
        )

    def current_path(self) -> str | None:
        """Return the current version's directory, if any, for use by external readers."""
        latest_version = next(iter_versions(self.spark, self.path), None)
        return latest_version.path if latest_version else None

    def read(self, path: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one at ``path``. Later writes do not affect it."""
        path = path or self.current_path()
        if path is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._scan(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may derive from this table."""
        path = f"{self.path}/{next_version_name(self.spark, self.path)}"
        writer_with_success_marker(df.select(*self.schema.names)).save(
            path, self.format
        )
        log.info("stored %s", path)
        return self._scan(path)

    def obsolete_paths(self) -> list[str]:
        """List superseded version directories, which can be deleted once their readers finish."""
        return [version.path for version in iter_versions(self.spark, self.path)][1:]

    def _scan(self, path: str) -> DataFrame:
        if self.format == "json":
            # By default a very long string is read as null.
            return self.spark.read.load(
                path, self.format, self.schema, maxStringLen=UNLIMITED
            )
        return self.spark.read.load(path, self.format, self.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A table in which the rows for each ``key`` value can be read or overwritten independently.

    Each write records the key values it overwrites, so a key with no new rows is cleared, whereas
    Spark's dynamic partition overwrite would keep its old rows. Data is partitioned by key value,
    or by hash bucket if ``buckets`` is set, which suits high-cardinality or free-text keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    buckets: int | None = None

    def replace(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Overwrite the rows for every key value in ``keys_df`` with the matching rows of ``df``."""
        version_name = next_version_name(self.spark, f"{self.path}/keys")
        partition_col = "bucket" if self.buckets else self.key
        df = df.select(*self.schema.names)
        if self.buckets:
            df = df.withColumn(partition_col, self._bucket(col(self.key)))
        sorted_df = df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, self.key
        )
        sorted_df.write.parquet(
            self._rows_path(version_name), partitionBy=partition_col
        )
        manifest_df = keys_df.select(
            self.key, lit(version_name).alias("write")
        ).distinct()
        writer_with_success_marker(manifest_df).parquet(
            f"{self.path}/keys/{version_name}"
        )
        log.info("stored %s", self._rows_path(version_name))

    def read(self, value: object = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose key equals ``value``."""
        key_literal = lit(value).cast(self.schema[self.key].dataType)
        key_filter = lit(True) if value is None else col(self.key) == key_literal
        latest_writes = self._newest_writes().filter(key_filter)
        active_versions = _collect_write_names(latest_writes)
        if not active_versions:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(build_struct(self.schema, write=STRING, bucket=INT))
            .option("basePath", f"{self.path}/rows")
            .parquet(*map(self._rows_path, active_versions))
            .filter(key_filter)
        )
        if self.buckets and value is not None:
            df = df.filter(col("bucket") == self._bucket(key_literal))
        if len(active_versions) > 1:
            df = join_lookup(df, latest_writes, [self.key, "write"], "semi")
        return df.select(*self.schema.names)

    def stored_keys(self) -> DataFrame:
        """Return the key values recorded by any write. Empty before the first write."""
        if next(iter_versions(self.spark, f"{self.path}/keys"), None) is None:
            return create_empty_df(self.spark, self.schema).select(self.key)
        return self._newest_writes().select(self.key)

    def obsolete_paths(self) -> list[str]:
        """List the directories of versions whose key values have all been overwritten."""
        active_versions = _collect_write_names(self._newest_writes())
        obsolete = [
            version
            for version in iter_versions(self.spark, f"{self.path}/keys")
            if version.name not in active_versions
        ]
        return [
            path
            for version in obsolete
            for path in (version.path, self._rows_path(version.name))
        ]

    def _newest_writes(self) -> DataFrame:
        """Return the name of the latest ``write`` for each key value."""
        paths = [
            version.path for version in iter_versions(self.spark, f"{self.path}/keys")
        ]
        if not paths:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = build_struct(StructType([self.schema[self.key]]), write=STRING)
        manifest_df = self.spark.read.schema(schema).parquet(*paths)
        return manifest_df.groupBy(self.key).agg(F.max("write").alias("write"))

    def _rows_path(self, version_name: str) -> str:
        return f"{self.path}/rows/write={version_name}"

    def _bucket(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.buckets)).cast("int")


def _collect_write_names(manifest_df: DataFrame) -> list[str]:
    return manifest_df.agg(collect_set("write")).first()[0]
