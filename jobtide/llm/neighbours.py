"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its nearest buckets. Vectors
and queries are shuffled by bucket into tiles of bounded size, where exact similarities are
computed. The bucket count scales with the data, and the probe count is tuned to a target recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from jobtide.core.keyed import join_lookup, get_top_n_per_group
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import deduplicate_by_key, sample_by_id
from jobtide.llm.polytope import CrossPolytopeHash

TABLES, BUCKET_ROWS, TILE_ROWS = 4, 512, 1024
RECALL, CALIBRATION_QUERIES = 0.97, 256
PAIR_BATCH_SIZE = 8192
# Upper bound on the floating-point difference between a matrix product and a plain dot product.
ROUNDING_TOLERANCE = 1e-12
SCORE_SCHEMA = "query_id long, vec_id long, score double"


class PolytopeIndex:
    """An LSH index over ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep the greatest vector. Shorter vectors are zero-padded.
    Ties are broken by the smaller id, so only the first ``k + 1`` of a set of identical vectors
    can appear in a result, and only those are indexed.
    """

    def __init__(self, vectors: DataFrame, k: int, tables: int = TABLES, seed: int = 0):
        self.k = k
        rows = materialize(
            get_top_n_per_group(
                _filter_valid_vectors(vectors), ["vector"], ["id"], k + 1
            ).drop("rank")
        )
        count, dimension = rows.agg(F.count("*"), F.max(size("vector"))).first()
        self.dimension = dimension or 1
        bits = max(
            (count // BUCKET_ROWS).bit_length(), (self.dimension - 1).bit_length() + 1
        )
        self.hash = CrossPolytopeHash(self.dimension, bits, tables, seed)
        self.rows = self._with_buckets(rows, 1)

    def search(
        self,
        queries: DataFrame,
        target_recall: float = RECALL,
        sample: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine similarity ``score``.

        Each query returns ``k`` rows, or all if there are fewer, excluding the row with its own id.
        The probe count is tuned to reach ``target_recall`` on ``sample`` calibration queries.
        """
        queries = materialize(_filter_valid_vectors(queries))
        oversized = queries.filter(size("vector") > self.dimension)
        if self.rows.isEmpty():
            queries = queries.limit(0)
        elif not oversized.isEmpty():
            raise ValueError(
                f"a query has more than the index's {self.dimension} components"
            )
        neighbours = self._search(
            queries, self._fit_probes(queries, target_recall, sample)
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _fit_probes(self, queries: DataFrame, target_recall: float, sample: int) -> int:
        """Increase the probe count until a sample meets the target recall against an exact scan."""
        k, dimension = self.k, self.dimension
        sampled = sample_by_id(queries, sample, "id").toArrow().sort_by("id")

        def exact_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    sampled, pa.table(batch), k, dimension
                ).to_batches()

        exact_neighbours = self._best(
            self.rows.drop("buckets").mapInArrow(exact_scan, SCORE_SCHEMA)
        )
        vector_buckets = self.rows.select(col("id").alias("vec_id"), "buckets")
        ground_truth = vector_buckets.join(
            broadcast(exact_neighbours), "vec_id"
        ).collect()
        if not ground_truth:
            return 1
        query_idx = np.searchsorted(
            sampled["id"].to_numpy(), [row.query_id for row in ground_truth]
        )
        probes = 1
        while probes < self.hash.buckets_per_table:
            probed = self.hash.buckets(_to_scaled_matrix(sampled, dimension), probes)
            hits = [
                np.isin(row.buckets, probed[i]).any()
                for row, i in zip(ground_truth, query_idx)
            ]
            if np.mean(hits) >= target_recall:
                break
            probes = math.ceil(probes * 1.2)
        return probes

    def _search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Search the index, retrying queries with fewer than ``k`` results using more probes."""
        neighbours = materialize(
            self._best(self._score_tiles(self._with_buckets(queries, probes)))
        )
        complete = neighbours.filter(col("rank") == self.k).select("query_id")
        incomplete = queries.join(complete.toDF("id"), "id", "anti")
        if probes >= self.hash.buckets_per_table or incomplete.isEmpty():
            return neighbours
        return neighbours.join(complete, "query_id", "semi").unionByName(
            self._search(incomplete, probes * 8)
        )

    def _score_tiles(self, queries: DataFrame) -> DataFrame:
        """Return each query's top ``k`` rows in every tile of the buckets it probes."""
        k, dimension = self.k, self.dimension

        def explode_buckets(df: DataFrame) -> DataFrame:
            return df.select("id", "vector", explode("buckets").alias("bucket"))

        def count_splits(df: DataFrame, name: str) -> DataFrame:
            return (
                explode_buckets(df)
                .groupBy("bucket")
                .agg(ceil(F.count("*") / TILE_ROWS).alias(name))
            )

        grid = materialize(
            count_splits(queries, "down").join(
                count_splits(self.rows, "across"), "bucket"
            )
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            return (
                join_lookup(explode_buckets(df), grid, ["bucket"])
                .withColumn(salt_col, pmod(xxhash64("id"), salt_col))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
                .groupBy("bucket", "down", "across")
            )

        tiles = group_by_tile(queries, "down", "across").cogroup(
            group_by_tile(self.rows, "across", "down")
        )
        return tiles.applyInArrow(
            lambda left, right: _find_k_nearest(left, right, k, dimension), SCORE_SCHEMA
        )

    def _best(self, scored: DataFrame) -> DataFrame:
        deduplicated = scored.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return get_top_n_per_group(
            deduplicated, ["query_id"], [desc("score"), "vec_id"], self.k
        )

    def _with_buckets(self, df: DataFrame, probes: int) -> DataFrame:
        hasher, dimension = self.hash, self.dimension

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                buckets = hasher.buckets(
                    _to_scaled_matrix(pa.table(batch), dimension), probes
                )
                bucket_lists = pa.FixedSizeListArray.from_arrays(
                    buckets.ravel(), buckets.shape[1]
                )
                yield batch.append_column(
                    "buckets", bucket_lists.cast(pa.list_(pa.int64()))
                )

        return materialize(
            df.mapInArrow(assign_buckets, f"{df.schema.toDDL()}, buckets array<long>")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the finite, non-zero vectors as ``id`` and ``vector``, deduplicated by id."""
    df = vectors.select(col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    return deduplicate_by_key(df.filter(is_finite & is_nonzero), "id", "vector")


def _to_scaled_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_k_nearest(
    queries: pa.Table, rows: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return the ``k`` nearest neighbours in ``rows`` for each query.

    A matrix product selects the candidates. Its rounding error depends on the tile shape, so the
    candidates are then rescored pairwise, which gives a pair the same score in every tile.
    """
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    left = _to_scaled_matrix(queries, dimension)
    right = _to_scaled_matrix(rows, dimension)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    approx_scores = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx_scores[query_ids[:, None] == row_ids] = -np.inf
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, [-k]] if len(row_ids) > k else -2.0
    )
    query_idx, row_idx = np.nonzero(approx_scores >= threshold - ROUNDING_TOLERANCE)

    scores = np.empty(len(row_idx))
    for start in range(0, len(row_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        scores[batch] = (left[query_idx[batch]] * right[row_idx[batch]]).sum(axis=1)
    scores /= left_norms[query_idx] * right_norms[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )
