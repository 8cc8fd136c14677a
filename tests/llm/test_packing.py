import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from jobtide.llm.queries import PACKING_VOCABULARY
from jobtide.llm.tokens import TOKEN_DTYPE, get_vocabulary_path
from tests.llm.support import (
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    resolve_texts_by_id,
)


def get_contiguous_end_offsets(spans):
    """Return the end offset per key, asserting (key, start, length) spans are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key]
        end_offsets[key] += length
    return end_offsets


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_assigns_each_rank_once_within_capacity(histogram):
    lengths = sorted(
        length for length, count in histogram.items() for _ in range(count)
    )
    ranks, spans = [], []
    for step in shortest_pack_first(histogram, 32):
        for i in range(step.sequences * step.repeats):
            sequence, repeat = divmod(i, step.repeats)
            ranks.append((step.first_rank + i, step.length))
            offset = step.offset + repeat * step.length
            spans.append((step.first_sequence + sequence, offset, step.length))
    seq_lengths = get_contiguous_end_offsets(spans)
    assert sorted(ranks) == list(enumerate(lengths))
    assert list(seq_lengths) == list(range(len(seq_lengths))) and all(
        end <= 32 for end in seq_lengths.values()
    )


def test_assigns_piece_to_shortest_sequence():
    plan = shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)
    assert [(step.length, step.first_sequence) for step in plan] == [
        (7, 0),
        (6, 1),
        (3, 1),
    ]


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 4097)}
    assert len(shortest_pack_first(histogram, 4096)) < 100_000


def test_packs_each_token_once_with_low_padding(spark, corpus):
    rng = random.Random(5)
    rows = [(n, generate_text(n, int(rng.lognormvariate(4.5, 1)))) for n in range(300)]
    rows += [(n, "the same") for n in range(300, 500)] + make_edge_case_rows()
    expected = reference_token_ids(resolve_texts_by_id(rows), PACKING_VOCABULARY, 2)
    pieces = queries.packed_pieces(spark, corpus(rows)).collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        piece_tokens = np.array(
            ids[piece.start : piece.start + piece.length], TOKEN_DTYPE
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece_tokens.tobytes()),
        )
    doc_lengths = get_contiguous_end_offsets(
        (row.doc_id, row.start, row.length) for row in pieces
    )
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    seq_lengths = get_contiguous_end_offsets(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert max(seq_lengths.values()) <= 4096 and sum(
        seq_lengths.values()
    ) > 0.98 * 4096 * len(seq_lengths)


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    rows = [(1, "a " * 17), (2, "b " * 8)]
    ids = reference_token_ids(dict(rows), PACKING_VOCABULARY, 2)
    pieces = tokenize_and_split(
        frame(rows), get_vocabulary_path(PACKING_VOCABULARY), 2, capacity=10
    )
    sequences = assemble_sequences(pack_pieces(pieces, 10), pad_id=9, capacity=10)
    actual = [
        np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        for row in sorted(sequences.collect())
    ]
    assert actual == [ids[1][:10], ids[2] + [9], ids[1][10:]]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0L AS start, 11L AS length"), 10)
