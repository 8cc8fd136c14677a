import math
from collections import defaultdict

import numpy as np
import pytest

from jobtide.llm import neighbours, queries
from jobtide.llm.corpus import read_table
from jobtide.llm.neighbours import PolytopeIndex
from jobtide.llm.polytope import CrossPolytopeHash, hadamard_transform
from tests.llm.support import read_input_rows


def compute_recall(result, vectors):
    """Return recall@5 and the sorted query IDs, asserting correct ranks, order and scores."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        cosines = dict(
            zip(ids, (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1))
        )
        del cosines[query_id]
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-14 for row in rows)
        true_neighbours = sorted(
            cosines, key=lambda vec_id: (-cosines[vec_id], vec_id)
        )[:5]
        hits += [row.vec_id in true_neighbours for row in rows]
    return np.mean(hits), sorted(rows_by_query)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert np.allclose(hadamard_transform(np.eye(8)), np.array(signs) / math.sqrt(8))


def test_probe_sequence_starts_at_primary_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(dimension=6, bits=7, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    primary, partial, exhaustive = (
        hasher.buckets(vectors, probes) for probes in (1, 9, 128)
    )
    assert np.array_equal(primary, hasher.buckets(vectors * 8)) and np.array_equal(
        primary, partial[:, ::9]
    )
    assert np.array_equal(partial[:, :9], exhaustive[:, :9])
    assert all(sorted(row) == list(range(256)) for row in exhaustive)


def test_recall_on_sample_data(spark, large_dir):
    vectors = dict(read_input_rows(large_dir, "embeddings", "vec_id", "embedding"))
    recall, query_ids = compute_recall(
        queries.nearest_embeddings(spark, large_dir), vectors
    )
    assert recall >= 0.9 and query_ids == [
        vec_id for vec_id in sorted(vectors) if vec_id % 50 == 0
    ]


def test_recall_holds_for_queries_outside_calibration_sample(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    points = np.random.default_rng(1).normal(size=(1500, 24))
    points[:300] = points[0] + points[:300] / 50
    points[300:600] = points[300]
    vectors = dict(enumerate(points.tolist()))
    embeddings = read_table(spark, corpus(embeddings=vectors.items()), "embeddings")
    recall, query_ids = compute_recall(
        PolytopeIndex(embeddings, k=5).search(embeddings, sample=100), vectors
    )
    assert recall >= 0.9 and query_ids == list(vectors)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, corpus):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [1.0, 0.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (9, [-1e-300, 0.0]),
    ]
    result = queries.nearest_embeddings(spark, corpus(embeddings=rows))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, -1.0),
    ]


def test_rejects_query_exceeding_index_dimension(spark):
    def make_embedding_df(*components):
        return spark.sql(f"SELECT 1L AS vec_id, array{components} AS embedding")

    with pytest.raises(ValueError, match="2 components"):
        PolytopeIndex(make_embedding_df(1, 2), k=1).search(make_embedding_df(1, 2, 3))
