"""Cross-document line deduplication using an LSM-style index of sorted runs.

A run is a table of line hashes, bucketed and sorted by hash, with each line's document count and
largest document id. A new batch is anti-joined against the runs with a sort-merge join that does
not shuffle them, and the remaining entries become a level 0 run. Once a level has ``fanout`` runs,
they are compacted into one run at the next level, so a batch is joined against only a logarithmic
number of runs.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from jobtide.core import files
from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import new_scratch_path, materialize
from jobtide.llm.corpus import text_digest, select_document_texts
from jobtide.session import SHUFFLE_PARTITIONS
from jobtide.sources.tables import writer_with_success_marker

MIN_LENGTH, MIN_DOCUMENTS = 20, 3
BATCHES, FANOUT = 4, 3
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
RUN_SCHEMA = "hash binary, documents long, keeper long"
RUN_NAME_PATTERN = re.compile(r"batches(\d+)-(\d+)_level(\d+)_buckets(\d+)_[0-9a-f]{8}")


class SortedRun(NamedTuple):
    """Metadata for a run of sorted line hashes covering batches ``first`` to ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` per document.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in
    the one with the largest id, which retains every occurrence. A null or empty text counts as one
    empty line. Rows with a null id are dropped, and duplicate ids count once.

    The corpus is loaded into a new ``LineIndex`` in batches. Their number, ``batches``, does not
    affect the result.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    index = LineIndex(spark, new_scratch_path(spark), min_length, min_documents)
    lines = materialize(index.hashed_lines(texts))
    for batch_id in range(batches):
        index.add(
            lines.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id), batch_id
        )
    return index.strip(texts, lines)


@dataclass(frozen=True)
class LineIndex:
    """An index of line hashes, stored as sorted runs under ``path``.

    Supports one writer at a time. Each document must appear in only one batch.
    """

    spark: SparkSession
    path: str
    min_length: int = MIN_LENGTH
    min_documents: int = MIN_DOCUMENTS
    fanout: int = FANOUT

    def deduplicate(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a new batch and deduplicate its lines against everything indexed so far.

        Previously returned batches are not updated.
        """
        texts = select_document_texts(docs)
        lines = materialize(self.hashed_lines(texts))
        self.add(lines, batch_id)
        return self.strip(texts, lines)

    def hashed_lines(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``line_no`` and ``hash`` for trimmed lines that meet ``min_length``."""
        lines = texts.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        trimmed = btrim("line", lit(ASCII_WHITESPACE))
        long_lines = lines.filter(length(trimmed) >= self.min_length)
        return long_lines.select(
            "doc_id", "line_no", text_digest(_lower_ascii(trimmed)).alias("hash")
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index hashed ``lines``. Batch ids must increase; replaying a batch is idempotent."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            n_buckets = (
                runs[0].buckets
                if runs
                else int(self.spark.conf.get(SHUFFLE_PARTITIONS))
            )
            entries = lines.groupBy("hash").agg(
                count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
            )
            for run in runs:
                entries = self.unsettled(entries, run)
            self._write(entries, batch_id, batch_id, 0, n_buckets)
        self._compact()

    def unsettled(self, entries: DataFrame, run: SortedRun) -> DataFrame:
        """Drop entries that ``run`` already marks as duplicates, unless their ``keeper`` is larger."""
        known_duplicates = self._read(run).filter(
            col("documents") >= self.min_documents
        )
        known_duplicates = known_duplicates.select(
            col("hash").alias("known"), col("keeper").alias("holder")
        )
        is_redundant = (col("hash") == col("known")) & (col("keeper") <= col("holder"))
        return entries.join(known_duplicates.hint("merge"), is_redundant, "anti")

    def strip(self, texts: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``texts``, except in each line's ``keeper`` document.

        The hashed ``lines`` of ``texts`` must already be in the index.
        """
        duplicates = self._merged(self.runs()).filter(
            col("documents") >= self.min_documents
        )
        lines_to_drop = (
            join_lookup(lines, duplicates, ["hash"])
            .filter(col("doc_id") != col("keeper"))
            .groupBy("doc_id")
            .agg(collect_list("line_no").alias("dropped"))
        )
        split_texts = texts.join(
            lines_to_drop.hint("shuffle_hash"), "doc_id", "left"
        ).select(
            "doc_id",
            split("text", "\n").alias("lines"),
            coalesce("dropped", array()).alias("dropped"),
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        return split_texts.select(
            "doc_id",
            size("lines").cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
            array_join(
                transform(retained_indices, lambda i: get("lines", i)), "\n"
            ).alias("text"),
        )

    def runs(self) -> list[SortedRun]:
        """Return the active runs (those not superseded by compaction), oldest first."""
        committed_runs = self._finished()
        return [
            run
            for run in committed_runs
            if not any(
                other.level > run.level and other.first <= run.first <= other.last
                for other in committed_runs
            )
        ]

    def obsolete_paths(self) -> list[str]:
        """Return the directories of runs superseded by compaction, which can be deleted."""
        active_runs = self.runs()
        return [run.path for run in self._finished() if run not in active_runs]

    def _finished(self) -> list[SortedRun]:
        matches = filter(
            None,
            map(
                RUN_NAME_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
            ),
        )
        runs = [
            SortedRun(*map(int, match.groups()), f"{self.path}/{match[0]}")
            for match in matches
        ]
        return sorted(
            run for run in runs if files.exists(self.spark, f"{run.path}/_SUCCESS")
        )

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < max(self.fanout, 2):
                return
            oldest_run = level_runs[0]
            newest_run = level_runs[-1]
            merged = self._merged(level_runs)
            self._write(
                merged,
                oldest_run.first,
                newest_run.last,
                newest_run.level + 1,
                newest_run.buckets,
            )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        # Use a single unbucketed scan: Spark 4.1 aggregates a union of bucketed scans run by run,
        # without merging the results.
        paths = [run.path for run in runs]
        by_hash = self.spark.read.schema(RUN_SCHEMA).parquet(*paths).groupBy("hash")
        return by_hash.agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _write(
        self,
        entries: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        n_buckets: int,
    ) -> None:
        run_name = f"batches{first_batch}-{last_batch}_level{level}_buckets{n_buckets}_{uuid.uuid4().hex[:8]}"
        writer = writer_with_success_marker(entries.repartition(n_buckets, "hash"))
        with self._table_name() as table:
            writer = writer.bucketBy(n_buckets, "hash").sortBy("hash")
            writer.saveAsTable(table, "parquet", path=f"{self.path}/{run_name}")

    def _read(self, run: SortedRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary name for an external table, and drop the table on exit.

        A table is needed because bucketing can only be declared through the catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. ``lower`` is much faster, but correct only for pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
