import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from jobtide.llm import queries, tokens
from jobtide.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from jobtide.llm.token_store import write_token_store
from jobtide.llm.tokens import TOKEN_DTYPE, Encoder, get_vocabulary_path
from jobtide.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    resolve_texts_by_id,
)

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\u0301'.,!aZ1éΣİ中😀\x00"
]
FRAGMENTS += ["'s", "'ll", "word", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)


def encode(encoder, texts):
    return [
        ids.tolist()
        for ids in encoder.encode(pa.array(texts, pa.large_string())).lists()
    ]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STORE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    encoder = Encoder(spark, get_vocabulary_path(vocabulary), end_id=7)
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    assert encoder.by_words

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert encode(encoder, texts) == expected

    assert_matches_reference()


def test_word_cache_respects_byte_and_chunk_limits(spark, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    monkeypatch.setattr(tokens, "CACHE_CHUNKS", 3)
    encoder = Encoder(spark, get_vocabulary_path(STORE_VOCABULARY), end_id=0)
    texts = dict(
        enumerate(
            [
                *(generate_text(n, 10) for n in range(60)),
                "x" * 70_000,
                "",
                generate_text(0, 10),
            ]
        )
    )
    for doc_id, expected in reference_token_ids(texts, STORE_VOCABULARY, 0).items():
        assert encode(encoder, [texts[doc_id]]) == [expected]
        cache = encoder.per_worker.value.cache
        assert cache.nbytes <= 5000 and cache["word"].num_chunks <= 3


def test_falls_back_to_full_text_encoding_for_context_dependent_tokenizer(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(STORE_VOCABULARY))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "marked.json"))
    encoder = Encoder(spark, str(tmp_path / "marked.json"), end_id=0)
    assert encode(encoder, ["two words", ""]) == [
        tokenizer.encode("two words").ids + [0],
        [0],
    ]


@pytest.mark.parametrize(
    "length, symbols",
    [(1, 1), (9, 2), (512, 3), (1023, 255), (5000, 256), (300_000, 90_000)],
)
def test_wavelet_matrix_queries_match_original_sequence(length, symbols):
    rng = np.random.default_rng(length)
    sequence = rng.integers(0, symbols, length).astype(TOKEN_DTYPE) * 3
    matrix = WaveletMatrix.build(sequence)
    positions = rng.integers(0, length, 50)
    assert np.array_equal(matrix.decode(), sequence)
    assert np.array_equal(matrix.access(positions), sequence[positions])
    for token, end in zip([1, *sequence[positions[:5]]], positions):
        occurrences = np.flatnonzero(sequence == token)
        assert matrix.count(token) == len(occurrences)
        assert (
            matrix.count(token, end // 2, end)
            == (sequence[end // 2 : end] == token).sum()
        )
        assert np.array_equal(
            matrix.locate(token, np.arange(len(occurrences))), occurrences
        )


def test_token_store_round_trips_all_documents_in_order(spark, corpus):
    rows = [
        (n * 37 % 101, generate_text(n, n)) for n in range(60)
    ] + make_edge_case_rows()
    expected = dict(
        sorted(
            reference_token_ids(resolve_texts_by_id(rows), STORE_VOCABULARY, 0).items()
        )
    )
    starts = itertools.accumulate(map(len, expected.values()), initial=0)
    assert sorted(map(tuple, queries.stored_tokens(spark, corpus(rows)).collect())) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, TOKEN_DTYPE).tobytes()))
        for (doc_id, ids), start in zip(expected.items(), starts)
    ]


def test_access_counts_and_occurrences_across_shards(frame, tmp_path):
    rows = [(n, generate_text(n, 40, vocabulary=30)) for n in range(40)]
    expected = reference_token_ids(dict(rows), STORE_VOCABULARY, 0)
    path = tmp_path / "store"
    store = write_token_store(
        frame(rows), str(path), get_vocabulary_path(STORE_VOCABULARY), 0, 150
    )
    rows_per_file = [
        pq.read_metadata(shard_file).num_rows for shard_file in path.glob("*.parquet")
    ]
    assert len(rows_per_file) > 8 and set(rows_per_file) == {1}

    stored_docs = collect_by_doc_id(store.documents())
    assert {
        n: np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        for n, row in stored_docs.items()
    } == expected
    token = expected[3][5]
    positions = [
        (n, offset)
        for n in expected
        for offset, token_id in enumerate(expected[n])
        if token_id == token
    ]
    assert sorted(map(tuple, store.occurrences(token).collect())) == positions
    counts = dict(store.counts([token, 0, 0, 50_000]).collect())
    assert counts == {token: len(positions), 0: 40, 50_000: 0}
    assert dict(store.tokens_at(17, 3, 10**6).collect()) == dict(
        list(enumerate(expected[17]))[3:]
    )
    assert store.tokens_at(99, 0, 5).isEmpty()
