"""Executor-side conversion of texts and lists between Arrow batches and flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Intermediate arrays take tens of times as much memory as their input text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as views of ``values``."""
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged_bytes(strings: pa.Array) -> RaggedArray:
    """Convert a null-free ``large_string`` or ``large_binary`` array to a ragged byte array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to rows containing full texts.

    By default a batch can reach 64 MB, with several copies held off-heap. To limit memory use,
    this sets the session's batch size limit to ``SLICE_BYTES`` unless one is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield similarly sized ``(ids, texts)`` slices of two-column batches, keeping texts intact."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = batch.column(1).cast(pa.large_string())
        for row_slice in iter_slices_by_size(pc.binary_length(texts).to_numpy()):
            yield ids[row_slice], texts[row_slice]


def iter_slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices whose ``sizes``, excluding the last row, sum to less than ``limit``."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Split on ASCII whitespace and return a 64-bit hash of each non-empty normalized word.

    Each distinct word is normalized and hashed only once.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = normalize(words.dictionary)
    indices = words.indices.to_numpy()
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    nonempty_positions = np.flatnonzero(
        pc.binary_length(vocabulary).to_numpy().astype(bool)[indices]
    )
    return RaggedArray(
        hashes[indices[nonempty_positions]],
        np.searchsorted(nonempty_positions, word_lists.offsets.to_numpy()),
    )


def combine_hashes(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine the hashes in ``columns`` into one order-sensitive 64-bit hash per row."""
    state = np.uint64(seed)
    for column in columns:
        state = (state ^ column) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state
