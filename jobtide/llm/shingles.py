"""Text processing stages of the Jaccard similarity join: count, rank and compare shingles.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``width``
consecutive words, or all words of a shorter text, and is represented by a 64-bit hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobtide.llm.batches import (
    RaggedArray,
    combine_hashes,
    iter_slices_by_size,
    map_text_batches,
    lengths_to_offsets,
    iter_text_slices,
    hash_words,
)

# Shingle frequencies are estimated with a fixed-size sketch. Any ordering shared by all tasks gives
# the same matches; more accurate frequencies only reduce the number of candidate pairs.
SKETCH_BITS, SKETCH_STRIPES = 22, 512


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = hash_words(texts, pc.ascii_lower)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = combine_hashes(
        padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
    )
    counts = np.maximum(words.lengths() - width + 1, words.lengths() > 0)
    starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    sorted_hashes = [
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]
    shingles = np.concatenate(sorted_hashes)
    offsets = lengths_to_offsets(counts)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def select_rarest_shingles(
    texts_df: DataFrame, width: int, get_prefix_length: Callable[[int], int]
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size`` and ``prefix``, rarest first."""
    sketch_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts_df, width)
    )

    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_slices(batches):
            shingle_sets = build_shingle_sets(texts, width)
            frequencies = RaggedArray(
                sketch_broadcast.value[_get_sketch_indices(shingle_sets.values)],
                shingle_sets.offsets,
            )
            prefixes = [
                shingles[
                    np.argsort(counts, kind="stable")[
                        : get_prefix_length(len(shingles))
                    ]
                ]
                for shingles, counts in zip(shingle_sets.lists(), frequencies.lists())
            ]
            offsets = lengths_to_offsets([len(prefix) for prefix in prefixes]).astype(
                np.int32
            )
            prefix_array = pa.ListArray.from_arrays(
                offsets, np.concatenate(prefixes).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": shingle_sets.lengths(),
                    "prefix": prefix_array,
                }
            )

    return map_text_batches(
        texts_df, build_prefixes, "doc_id long, size long, prefix array<long>"
    )


def compare_texts(pairs: DataFrame, width: int) -> DataFrame:
    """Compute the shingle ``intersection`` and ``union`` sizes for each pair ``a``, ``b``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[column]).to_numpy()
                for column in ("text_a", "text_b")
            )
            for chunk in map(batch.__getitem__, iter_slices_by_size(sizes)):
                left, right = (
                    build_shingle_sets(chunk[column], width)
                    for column in ("text_a", "text_b")
                )
                intersection = np.fromiter(
                    map(_count_shared, left.lists(), right.lists()), np.int64
                )
                union = left.lengths() + right.lengths() - intersection
                yield pa.record_batch(
                    {
                        "a": chunk["a"],
                        "b": chunk["b"],
                        "intersection": intersection,
                        "union": union,
                    }
                )

    return map_text_batches(
        pairs, compare_batches, "a long, b long, intersection long, union long"
    )


def _count_shared(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _build_frequency_sketch(texts_df: DataFrame, width: int) -> np.ndarray:
    """Count the shingle set members in each sketch bucket, relative to the minimum bucket count."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for _, texts in iter_text_slices(batches):
            np.add.at(
                sketch,
                _get_sketch_indices(build_shingle_sets(texts, width).values),
                np.uint32(1),
            )
        stripes = enumerate(sketch.reshape(SKETCH_STRIPES, -1))
        yield _pack_stripes(
            {stripe_id: counts for stripe_id, counts in stripes if counts.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for stripe_id, counts in _unpack_stripes(batches):
            totals[stripe_id] = totals.get(stripe_id, 0) + counts
        yield _pack_stripes(totals)

    schema = "stripe int, counts binary"
    totals_df = (
        map_text_batches(texts_df, count_shingles, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    for stripe_id, counts in _unpack_stripes(totals_df.toArrow().to_batches()):
        sketch.reshape(SKETCH_STRIPES, -1)[stripe_id] = counts
    sketch -= sketch.min()
    return sketch.clip(max=np.iinfo(np.uint16).max, out=sketch).astype(np.uint16)


def _get_sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - SKETCH_BITS)).view(np.int64)


def _pack_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each stripe as a row, using the smallest integer dtype that fits its counts."""
    packed = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in stripes.values()
    ]
    columns = [pa.array(list(stripes), pa.int32()), pa.array(packed, pa.binary())]
    return pa.record_batch(columns, names=["stripe", "counts"])


def _unpack_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for stripe_id, packed in zip(batch["stripe"].to_pylist(), batch["counts"]):
            buffer = packed.as_buffer()
            itemsize = len(buffer) * SKETCH_STRIPES >> SKETCH_BITS
            yield stripe_id, np.frombuffer(buffer, f"u{itemsize}").astype(np.int64)
