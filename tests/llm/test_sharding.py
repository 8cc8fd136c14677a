import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from jobtide.llm import queries
from jobtide.llm.sharding import GroupEdges, assign_shards, find_minimax_boundaries
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
    resolve_texts_by_id,
)


def brute_force_min_capacity(edges, shards):
    """Return the minimum size of the largest shard over all contiguous partitionings."""

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return edges[-1] - edges[start]
        splits = range(start, len(edges))
        return min(
            max(edges[split] - edges[start], min_capacity(split, remaining_shards - 1))
            for split in splits
        )

    return min_capacity(0, shards)


@pytest.mark.parametrize(
    "sizes, shards",
    [
        ([random.Random(n).randint(1, 60) for n in range(120)], 7),
        ([int(random.Random(n).paretovariate(0.8)) for n in range(80)], 9),
        ([5, 5, 900, 5, 5, 5], 4),
        ([3, 4], 5),
        ([8, 1, 8], 1),
    ],
)
def test_boundaries_are_optimal_when_groups_are_loaded_incrementally(
    spark, sizes, shards
):
    edges = list(itertools.accumulate(sizes, initial=0))
    groups = spark.createDataFrame(pa.table({"start": edges[:-1], "end": edges[1:]}))
    boundaries = [
        0,
        *find_minimax_boundaries(GroupEdges(groups, groups_per_gap=4), shards),
        edges[-1],
    ]
    assert (
        len(boundaries) == shards + 1
        and boundaries == sorted(boundaries)
        and set(boundaries) <= set(edges)
    )
    max_shard_size = max(end - start for start, end in itertools.pairwise(boundaries))
    assert max_shard_size == brute_force_min_capacity(edges, shards)


def test_boundary_search_loads_small_fraction_of_groups(spark):
    start = col("id") * 20
    edges = GroupEdges(
        spark.range(1_000_001).select(start, start + 20).toDF("start", "end")
    )
    boundaries = [0, *find_minimax_boundaries(edges, 4), edges.total]
    assert (
        max(end - start for start, end in itertools.pairwise(boundaries))
        == 250_001 * 20
    )
    assert len(edges.known) < 20_000


def test_edge_case_rows_get_contiguous_slots_and_duplicates_are_colocated(
    spark, corpus
):
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n, 20)) for n in range(600)
    ] + make_edge_case_rows()
    texts = resolve_texts_by_id(rows)
    actual = collect_by_doc_id(queries.balanced_shards(spark, corpus(rows)))
    assert actual.keys() == texts.keys()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for doc_id, row in actual.items():
        text_bytes = texts[doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.grown_shard) == ("bytes", None)
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text_bytes].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert len(slots_by_shard[actual[0].shard]) == 200
    balanced_sizes = sorted(shard_sizes.values())[:-3]
    assert balanced_sizes[-1] - balanced_sizes[0] <= 2 * max(
        actual[n].size for n in range(600)
    )


def test_distributes_spare_capacity_to_avoid_empty_shards(frame):
    docs = frame([(n, f"text {n:03}") for n in range(41)])
    docs_per_shard = Counter(row.shard for row in assign_shards(docs, 40).collect())
    assert sorted(docs_per_shard.values()) == [1] * 39 + [2]
