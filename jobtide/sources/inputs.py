"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from jobtide.core import files
from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize
from jobtide.schemas import INPUT_TABLES, SAVED_VACANCY
from jobtide.sources.documents import read_vacancy_documents
from jobtide.sources.tables import Table
from jobtide.streaming.batch_table import UPSERT_BY_ID, BatchTable

BATCH_BYTES = 64 << 30


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet`` with the table's declared schema.

    If it is missing, ``vacancies`` falls back to the most recently written vacancy table that a
    batch or streaming job stored under ``data_dir``, and then to the JSON Lines data in
    ``<data_dir>/vacancies.json``.
    """
    path = f"{data_dir}/{table}"
    schema = INPUT_TABLES[table]
    if table == "vacancies" and not files.exists(spark, f"{path}.parquet"):
        latest_table = _find_latest_vacancy_table(spark, data_dir)
        if latest_table:
            return latest_table.read().select(*schema.names)
        if files.exists(spark, f"{path}.json"):
            return read_vacancy_documents(spark, f"{path}.json")
    return spark.read.schema(schema).parquet(f"{path}.parquet")


def _find_latest_vacancy_table(
    spark: SparkSession, root: str
) -> Table | BatchTable | None:
    tables = [Table(spark, f"{root}/vacancies", SAVED_VACANCY)] + [
        BatchTable(
            spark, f"{root}/streams/{job}/vacancies", SAVED_VACANCY, UPSERT_BY_ID
        )
        for job in files.list_directory(spark, f"{root}/streams")
    ]
    return max(
        (table for table in tables if table.current_path()),
        key=lambda table: files.get_modification_time(
            spark, f"{table.current_path()}/_SUCCESS"
        ),
        default=None,
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of one or more text files as ``line_no`` and ``doc``.

    Lines are numbered from 1 across files in name order. Each file split is numbered locally, so
    only one row per split is shuffled to a single partition to compute the global offsets.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    lines = materialize(
        spark.read.text(path).select(
            "value", split, monotonically_increasing_id().alias("row")
        )
    )
    splits = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    end_offsets = splits.withColumn(
        "last_line", F.sum("size").over(Window.orderBy("split"))
    )
    return join_lookup(lines, end_offsets, ["split"]).select(
        (col("last_line") - col("last_row") + col("row")).alias("line_no"),
        col("value").alias("doc"),
    )


def stream_input(
    spark: SparkSession, landing_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table>`` and its subdirectories.

    If the directory is missing, the saved table ``<landing_dir>/<table>.parquet`` is streamed in
    place. A backlog is processed in micro-batches of about ``batch_bytes``. Each file is read once.
    """
    path = f"{landing_dir}/{table}"
    if not files.exists(spark, path) and files.exists(spark, f"{path}.parquet"):
        # The streaming file source accepts a single file only through a glob pattern.
        path += ".{parquet}"
    return (
        spark.readStream.schema(INPUT_TABLES[table])
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
