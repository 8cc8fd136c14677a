"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan (based on Krell et al., 2021) uses only the histogram of piece lengths, so its size
depends on the sequence length rather than the corpus size. Pieces are then assigned to sequences
by joining to the plan on their length and their rank among the pieces of that length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from jobtide.core.parallel import ensure_min_partitions
from jobtide.core.scratch import materialize
from jobtide.llm.batches import (
    RaggedArray,
    map_text_batches,
    lengths_to_offsets,
    iter_text_slices,
)
from jobtide.llm.corpus import select_document_texts, with_prefix_sums
from jobtide.llm.tokens import TOKEN_DTYPE, Encoder

SEQUENCE_LENGTH = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Placement(NamedTuple):
    """A plan entry: ``repeats`` pieces of ``length`` from ``offset`` in each sequence of a run."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    repeats: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Each piece has ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens`` and its ``ids`` as little-endian 32-bit integers. Null or empty text yields one
    piece containing only the end id. Rows with a null id are dropped, and ids are deduplicated.
    """
    encoder = Encoder(docs.sparkSession, vocabulary_path, end_id)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_slices(batches):
            tokens = encoder.encode(texts)
            piece_counts = -(-tokens.lengths() // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            start = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            ) * capacity
            piece_offsets = np.append(
                tokens.offsets[doc_idx] + start, len(tokens.values)
            )
            pieces = RaggedArray(tokens.values, piece_offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": start,
                    "length": pieces.lengths(),
                    "doc_tokens": tokens.lengths()[doc_idx],
                    "ids": pieces.as_binary(),
                }
            )

    return map_text_batches(
        ensure_min_partitions(select_document_texts(docs)),
        split_into_pieces,
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces are keyed by ``doc_id`` and ``start``, which also break ties between equal lengths.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(pieces.groupBy(clamped_length).count().collect())
    if histogram.keys() & {0, capacity + 1}:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    columns = np.array(shortest_pack_first(histogram, capacity), np.int64)
    columns = columns.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )
    sort_cols = ["length", "doc_id", "start"]
    ranked = with_prefix_sums(pieces.select(*sort_cols), sort_cols, rank=lit(1))
    index = col("rank") - col("first_rank")
    repeats = col("repeats")
    assignments = (
        ranked.join(broadcast(plan), "length")
        .filter((index >= 0) & (index < col("sequences") * repeats))
        .select(
            "doc_id",
            "start",
            (col("first_sequence") + call_function("div", index, repeats)).alias(
                "sequence_id"
            ),
            (col("offset") + index % repeats * col("length")).alias("offset"),
        )
    )
    return pieces.join(assignments, ["doc_id", "start"])


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan by assigning lengths, longest first, to the least-filled sequences.

    A pattern is a run of sequences with the same layout, so one step updates any number of them.
    Pieces are ranked by ascending length. Each length adds at most three patterns, and each step
    halves a pattern's free space or the remaining piece count, so there are at most about
    ``capacity * (3 * log2(capacity) + log2(pieces))`` placements.
    """
    placements: list[Placement] = []
    patterns: list[tuple[int, int, int]] = []
    n_sequences, rank = 0, sum(histogram.values())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                offset, first_id, count = heapq.heappop(patterns)
            else:
                offset = 0
                first_id = n_sequences
                count = max(remaining // (capacity // length), 1)
                n_sequences += count
            n_used = min(count, remaining)
            repeats = min((capacity - offset) // length, remaining // n_used)
            remaining = remaining - n_used * repeats
            rank = rank - n_used * repeats
            placements.append(
                Placement(length, rank, first_id, n_used, repeats, offset)
            )
            heapq.heappush(patterns, (offset + repeats * length, first_id, n_used))
            if n_used < count:
                heapq.heappush(patterns, (offset, first_id + n_used, count - n_used))
    return placements


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``capacity``, unless the token count is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )
