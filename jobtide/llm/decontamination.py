"""Benchmark decontamination of training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words at a mask's 1 positions, so a substitution at a 0 position does not
prevent a match. Document seeds are joined with benchmark seeds, and the context around each hit is
then verified word by word. A benchmark item shorter than every mask has a single seed, the hash of
all its words.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.parallel import ensure_min_partitions
from jobtide.core.scratch import materialize
from jobtide.llm.batches import (
    combine_hashes,
    map_text_batches,
    iter_text_slices,
    hash_words,
)
from jobtide.llm.corpus import (
    with_non_inlined_columns,
    filter_by_ids,
    deduplicate_by_key,
    select_document_texts,
)

SEED_SCHEMA = "owner long, n_words long, position long, seed long, context array<long>"
PADDING_HASH = 0
# The Bloom filter of benchmark seeds is capped at 64 MB. As it saturates, more false positives
# reach the join, which costs time but does not affect the results.
FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 1 << 29
FILTER_SHIFTS = (0, 17, 34)


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The ``masks`` are validated to leave at least one seed intact for any placement of the
    substitutions, so there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11011111", "101111011", "11110001011")

    def __post_init__(self):
        seeds = [
            {start + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(mismatches) for seed in seeds):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return one row per alignment of a document with a ``benchmark`` item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, the word offsets ``doc_start`` and ``item_start``,
    and ``n_words``, the span from the first verified word to the last. Words are split on
    whitespace and compared by their lowercased letters and digits. Out-of-bounds positions count
    as substitutions. An item too short to match that way must occur in full, and an item with no
    words never matches. Documents with a null id are dropped, and duplicate ids count once. Every
    distinct benchmark row is included, even if its id is null.
    """
    items = benchmark.select(xxhash64("text").alias("item"), "text", "item_id")
    items = items.filter(col("text").isNotNull()).distinct()
    item_texts = items.select("item", "text").distinct()
    item_seeds = materialize(
        _extract_seeds(item_texts, scheme, range(1, scheme.shortest))
    )
    short_spans_df = (
        item_seeds.select("n_words").filter(col("n_words") < scheme.shortest).distinct()
    )
    short_spans = [span for (span,) in short_spans_df.collect()]
    doc_seeds = _extract_seeds(
        ensure_min_partitions(select_document_texts(docs)),
        scheme,
        short_spans,
        _build_seed_filter(item_seeds),
    )
    item_seeds = item_seeds.toDF(
        "item", "item_words", "item_position", "seed", "item_context"
    )

    def words_match(pos: Column) -> Column:
        word = get("context", pos)
        return (word == get("item_context", pos)) & (word != PADDING_HASH)

    positions = sequence(lit(0), lit(scheme.margin + scheme.window - 1))
    hits = with_non_inlined_columns(
        doc_seeds.join(item_seeds, "seed"), equal=F.filter(positions, words_match)
    )
    min_other_matches = (
        least(lit(scheme.window - scheme.substitutions), "item_words").cast("int") - 1
    )

    def find_window_bounds(direction: int) -> Column:
        def has_enough_matches(pos: Column, index: Column) -> Column:
            return (
                F.abs(get("equal", index + direction * min_other_matches) - pos)
                < scheme.window
            )

        return F.filter("equal", has_enough_matches)

    context_start = col("position") - scheme.margin
    verified_hits = with_non_inlined_columns(
        hits,
        first=context_start + array_min(find_window_bounds(1)),
        last=context_start + array_max(find_window_bounds(-1)),
    ).filter(col("first").isNotNull())
    shift = (col("position") - col("item_position")).alias("shift")
    alignments = verified_hits.groupBy("owner", "item", shift).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return join_lookup(alignments, items.select("item", "item_id"), ["item"]).select(
        col("owner").alias("doc_id"),
        "item_id",
        col("first").alias("doc_start"),
        (col("first") - col("shift")).alias("item_start"),
        (col("last") - col("first") + 1).alias("n_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop documents that overlap any ``benchmark`` item, preserving all columns."""
    contaminated_ids = materialize(
        find_overlaps(docs, benchmark, scheme).select("doc_id").distinct()
    )
    return filter_by_ids(deduplicate_by_key(docs), contaminated_ids, "anti")


def _extract_seeds(
    texts: DataFrame,
    scheme: SeedScheme,
    short_spans: Iterable[int],
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract each text's seeds and their context words, applying ``seed_filter`` if given.

    A word n-gram whose length is in ``short_spans`` is also a seed if it passes ``seed_filter``
    or, when there is no filter, if it spans the entire text.
    """
    context_offsets = np.arange(-scheme.margin, scheme.window)
    masks = [
        (mask_id, len(mask), _get_mask_positions(mask))
        for mask_id, mask in enumerate(scheme.masks)
    ]
    masks += [
        (len(scheme.masks) + span, span, list(range(span))) for span in short_spans
    ]

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, strings in iter_text_slices(batches):
            words = hash_words(strings, _normalize_words)
            padded = np.pad(words.values, (0, max(map(len, scheme.masks))))
            for mask_id, span, positions in masks:
                seeds = combine_hashes(
                    (padded[pos:][: len(words.values)] for pos in positions), mask_id
                )
                if seed_filter:
                    seed_idx = seed_filter(seeds)
                elif span < scheme.shortest:
                    seed_idx = words.offsets[:-1][words.lengths() == span]
                else:
                    seed_idx = np.arange(len(seeds))
                row_idx = np.searchsorted(words.offsets, seed_idx, side="right") - 1
                fits_in_text = seed_idx + span <= words.offsets[row_idx + 1]
                seed_idx = seed_idx[fits_in_text]
                row_idx = row_idx[fits_in_text]
                starts = words.offsets[row_idx]
                ends = words.offsets[row_idx + 1]
                context_idx = seed_idx[:, None] + context_offsets
                in_bounds = (context_idx >= starts[:, None]) & (
                    context_idx < ends[:, None]
                )
                context = np.where(
                    in_bounds, padded.take(context_idx, mode="clip"), PADDING_HASH
                ).view(np.int64)
                list_offsets = np.arange(len(seed_idx) + 1, dtype=np.int32) * len(
                    context_offsets
                )
                yield pa.record_batch(
                    {
                        "owner": ids[row_idx],
                        "n_words": ends - starts,
                        "position": seed_idx - starts,
                        "seed": seeds[seed_idx].view(np.int64),
                        "context": pa.ListArray.from_arrays(
                            list_offsets, context.ravel()
                        ),
                    }
                )

    return map_text_batches(texts, generate_seeds, SEED_SCHEMA)


def _build_seed_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``seeds``; return a function giving indices of possible matches."""
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in FILTER_SHIFTS
    ]
    bitmap_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast_bitmap = seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def probe_filter(candidates: np.ndarray) -> np.ndarray:
        indices = np.arange(len(candidates))
        for shift in FILTER_SHIFTS:
            bits = ((candidates >> shift) & (num_bits - 1)).view(np.int64)
            hits = np.flatnonzero(
                broadcast_bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            )
            indices = indices[hits]
            candidates = candidates[hits]
        return indices

    return probe_filter


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
