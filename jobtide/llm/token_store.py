"""A tokenised corpus stored as wavelet matrices, one compressed file per shard.

A shard holds whole documents with consecutive ids. It is stored as a single-row, zstd-compressed
Parquet file containing the document table, the alphabet, the bit planes and their rank directory.
Spark's writer commits the files, so any storage backend works and executor failures leave no
partial shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtide.core.keyed import join_lookup
from jobtide.llm.batches import (
    RaggedArray,
    iter_slices_by_size,
    map_text_batches,
    lengths_to_offsets,
    iter_text_slices,
)
from jobtide.llm.corpus import select_document_texts, with_prefix_sums
from jobtide.llm.tokens import Encoder
from jobtide.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 2_000_000
LOOKUP_BATCH_SIZE = 8192
SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, doc_ids array<long>, doc_lengths array<long>,"
    " length long, alphabet binary, planes binary, ranks binary"
)


class Shard(NamedTuple):
    """A deserialized shard. Document ``doc_ids[i]`` starts at ``offsets[i]`` in ``matrix``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_store(
    docs_df: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    tokens_per_shard: int = SHARD_TOKENS,
) -> "TokenStore":
    """Encode each document, append ``end_id``, and write the ids in ``doc_id`` order to ``path``.

    ``path`` must not exist. A shard is flushed once it reaches ``tokens_per_shard`` tokens, so a
    very long document produces a larger shard. A null or empty text encodes to just ``end_id``.
    Rows with a null id are dropped, repeated ids are deduplicated, and empty input produces an
    empty store.
    """
    encoder = Encoder(docs_df.sparkSession, vocabulary, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for doc_ids, texts in iter_text_slices(batches):
            tokens = encoder.encode(texts)
            for doc_slice in iter_slices_by_size(tokens.lengths(), tokens_per_shard):
                token_ids = tokens.values[
                    tokens.offsets[doc_slice.start] : tokens.offsets[doc_slice.stop]
                ]
                buffer.append(
                    (doc_ids[doc_slice], tokens.lengths()[doc_slice], token_ids)
                )
                buffered_tokens += len(token_ids)
                if buffered_tokens >= tokens_per_shard:
                    yield _serialize_shard(buffer)
                    buffer, buffered_tokens = [], 0
        if buffer:
            yield _serialize_shard(buffer)

    sorted_df = (
        select_document_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    writer = map_text_batches(sorted_df, build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="zstd")
    return TokenStore(docs_df.sparkSession, path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for the shard files at ``path``. Queries run per shard on the executors."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its token ``ids`` as little-endian 32-bit integers."""

        def decode_shard(shard: Shard) -> Iterator[dict]:
            token_ids = RaggedArray(shard.matrix.decode(), shard.offsets).as_binary()
            yield {"doc_id": shard.doc_ids, "ids": token_ids}

        return self._ask(decode_shard, "doc_id long, ids binary")

    def contents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_tokens`` and its global token offset, ``start``."""
        shards_df = self._files().select("first_doc_id", "length")
        shard_offsets_df = with_prefix_sums(
            shards_df, ["first_doc_id"], base=col("length")
        ).drop("length")

        def list_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                doc_ids = row["doc_ids"].values
                lengths = row["doc_lengths"].values
                first_doc_ids = pa.repeat(doc_ids[0], len(doc_ids))
                starts = lengths_to_offsets(lengths)[:-1]
                names = ["first_doc_id", "doc_id", "start", "n_tokens"]
                yield pa.record_batch(
                    [first_doc_ids, doc_ids, pa.array(starts), lengths], names=names
                )

        docs_df = self._files().select("doc_ids", "doc_lengths")
        docs_df = docs_df.mapInArrow(
            list_documents, "first_doc_id long, doc_id long, start long, n_tokens long"
        )
        start = (col("base") + col("start")).alias("start")
        return join_lookup(docs_df, shard_offsets_df, ["first_doc_id"]).select(
            "doc_id", start, "n_tokens"
        )

    def tokens_at(self, doc_id: int, start: int, end: int) -> DataFrame:
        """Return each ``position`` and ``token`` in ``[start, end)``, clipped to the document."""

        def read_tokens(shard: Shard) -> Iterator[dict]:
            for index in np.flatnonzero(shard.doc_ids == doc_id):
                doc_start, doc_end = shard.offsets[index : index + 2]
                for positions in _iter_position_batches(
                    max(start, 0), min(end, doc_end - doc_start)
                ):
                    tokens = shard.matrix.access(doc_start + positions).astype(np.int64)
                    yield {"position": positions, "token": tokens}

        contains_doc_id = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        return self._ask(read_tokens, "position long, token long", contains_doc_id)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each distinct requested ``token`` with its corpus ``count``, which may be 0."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "count": np.fromiter(map(shard.matrix.count, unique_tokens), np.int64),
            }

        shard_counts_df = self._ask(count_tokens, "token long, count long")
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and in-document ``position`` of every occurrence of ``token``."""

        def locate_token(shard: Shard) -> Iterator[dict]:
            for occurrence_indices in _iter_position_batches(
                0, shard.matrix.count(token)
            ):
                positions = shard.matrix.locate(token, occurrence_indices)
                doc_indices = (
                    np.searchsorted(shard.offsets, positions, side="right") - 1
                )
                yield {
                    "doc_id": shard.doc_ids[doc_indices],
                    "position": positions - shard.offsets[doc_indices],
                }

        return self._ask(locate_token, "doc_id long, position long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)

    def _ask(
        self,
        query: Callable[[Shard], Iterable[dict]],
        schema: str,
        shard_filter: Column | None = None,
    ) -> DataFrame:
        def run_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield from map(pa.record_batch, query(_deserialize_shard(row)))

        shards_df = (
            self._files()
            if shard_filter is None
            else self._files().filter(shard_filter)
        )
        return shards_df.mapInArrow(run_query, schema)


def _serialize_shard(
    chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, lengths, tokens = map(np.concatenate, zip(*chunks))
    row = {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
    row |= {
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
        **asdict(WaveletMatrix.build(tokens)),
    }
    return pa.RecordBatch.from_pylist([row])


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    buffers = (row[name].as_buffer() for name in ("alphabet", "planes", "ranks"))
    matrix = WaveletMatrix(row["length"].as_py(), *buffers)
    return Shard(
        row["doc_ids"].values.to_numpy(),
        lengths_to_offsets(row["doc_lengths"].values),
        matrix,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, LOOKUP_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + LOOKUP_BATCH_SIZE, end))
