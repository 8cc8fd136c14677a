"""Encode text with a ``tokenizers`` vocabulary file, caching the token ids of each word."""

import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from jobtide.llm.batches import RaggedArray, to_ragged_bytes, iter_slices_by_size

TOKEN_DTYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20
CACHE_BYTES, CACHE_CHUNKS = 32 << 20, 256
CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.binary()})
ENCODE_BYTES = 20_000

# UTF-8 lead bytes of whitespace and control characters. A space before one is not a word boundary.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]
# Sample of spacing, punctuation and scripts on which per-word and whole-text encoding must agree.
PROBE_TEXT = " It's a  test, e.g. 1,024.5 of the\n\n word's end...\t Ärger, 中文 ΟΔΟΣ.  x 'll \u0301e "


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode texts like ``Tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id``.

    Tokenizers that pre-tokenize into words before merging encode a word the same way in any
    context, so each Python worker caches the token ids across tasks, up to ``CACHE_BYTES``. Falls
    back to encoding whole texts if per-word encoding gives different ids for ``PROBE_TEXT``.
    """

    def __init__(self, spark: SparkSession, vocabulary: str, end_id: int):
        if os.path.getsize(vocabulary) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{vocabulary} is larger than {MAX_VOCABULARY_BYTES} bytes"
            )
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        state = SimpleNamespace(tokenizer=tokenizer, cache=CACHE_SCHEMA.empty_table())
        self.per_worker = spark.sparkContext.broadcast(state)
        self.end_id = end_id
        self.by_words = True
        probe_ids = (
            self.encode(pa.array([PROBE_TEXT], pa.large_string())).values[:-1].tolist()
        )
        self.by_words = (
            probe_ids == tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text in a ``large_string`` array without nulls."""
        text_bytes = to_ragged_bytes(texts)
        boundaries = self._cuts(text_bytes)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text_bytes.values)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = to_ragged_bytes(self._look_up(words.dictionary).take(words.indices))
        offsets = (
            encoded.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
            // TOKEN_DTYPE.itemsize
        )
        token_ids = np.insert(
            encoded.values.view(TOKEN_DTYPE), offsets[1:], self.end_id
        )
        return RaggedArray(token_ids, offsets + np.arange(len(offsets)))

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Find split offsets: text boundaries, spaces before words, commas or periods after a-z."""
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if self.by_words:
            spaces = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
            is_boundary[spaces] = ~np.isin(
                text_bytes.values[spaces + 1], WHITESPACE_LEAD_BYTES, kind="table"
            )
            before_punct = np.flatnonzero(
                (text_bytes.values[1:] == ord(","))
                | (text_bytes.values[1:] == ord("."))
            )
            is_boundary[before_punct + 1] = (
                text_bytes.values[before_punct] >= ord("a")
            ) & (text_bytes.values[before_punct] <= ord("z"))
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words`` as bytes, encoding any cache misses.

        The cache is an Arrow table, which takes a quarter of the memory of a ``dict``.
        """
        state = self.per_worker.value
        word_indices = pc.index_in(state.cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._learn(words.take(miss_indices))
        token_ids = pa.concat_tables(
            [state.cache.filter(word_indices.is_valid()), new_entries]
        )["ids"]
        state.cache = _trim_cache(pa.concat_tables([state.cache, new_entries]))
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return token_ids.cast(pa.large_binary()).combine_chunks().take(order)

    def _learn(self, words: pa.Array) -> pa.Table:
        """Tokenize ``words`` into a table of ``word`` and ``ids`` cache entries."""
        tokenizer = self.per_worker.value.tokenizer
        batches = []
        for chunk in map(
            words.__getitem__,
            iter_slices_by_size(to_ragged_bytes(words).lengths(), ENCODE_BYTES),
        ):
            encoding = tokenizer.encode(
                chunk.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            token_ids = RaggedArray(
                np.array(encoding.ids, TOKEN_DTYPE), offsets
            ).as_binary()
            batches.append(pa.record_batch([chunk, token_ids], schema=CACHE_SCHEMA))
        return pa.Table.from_batches(batches, CACHE_SCHEMA).combine_chunks()


def _trim_cache(cache: pa.Table) -> pa.Table:
    """Evict the newest half of a full cache, since frequent words tend to be cached first."""
    while cache.nbytes > CACHE_BYTES:
        cache = cache.take(np.arange(len(cache) // 2))
    return cache.combine_chunks() if cache["word"].num_chunks > CACHE_CHUNKS else cache
