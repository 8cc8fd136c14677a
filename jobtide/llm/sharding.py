"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split. Groups occupy consecutive byte
ranges, ordered by their minimum document id. Oversized groups, which fill a shard alone, are placed
first so that small groups are not isolated between them. A binary search finds the minimum
capacity at which greedy packing fits all groups into the available shards.
"""

import bisect
import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, octet_length

from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import (
    nested_literal,
    text_digest,
    select_document_texts,
    with_prefix_sums,
)

ROW_OVERHEAD = 16
GROUPS_PER_GAP, GAPS_PER_FETCH = 1024, 64


def assign_shards(
    docs_df: DataFrame, num_shards: int, overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``shard`` and ``slot``.

    ``slot`` is a consecutive zero-based index within the shard, and ``size`` is the UTF-8 length of
    the text plus ``overhead``. Null and empty texts form one group. A group that exceeds the
    capacity gets its own shard, and the other shards stay balanced. With fewer groups than shards,
    some shards are empty. Rows with a null id are dropped, and repeated ids are deduplicated.
    """
    if num_shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be positive")
    size = (octet_length("text").cast("long") + overhead).alias("size")
    sizes_df = materialize(
        select_document_texts(docs_df).select(
            "doc_id", size, text_digest(col("text")).alias("text")
        )
    )
    leaders_df = materialize(
        sizes_df.groupBy("text").agg(
            F.min("doc_id").alias("leader"), F.sum("size").alias("bytes")
        )
    )
    fits_in_shard = (
        col("bytes") <= _compute_target_shard_size(leaders_df, num_shards)
    ).alias("fits")
    grouped_df = join_lookup(
        sizes_df, leaders_df.select("text", "leader", fits_in_shard), ["text"]
    ).drop("text")
    offsets_df = materialize(
        with_prefix_sums(
            grouped_df, ["fits", "leader", "doc_id"], start=col("size"), nth=lit(1)
        )
    )
    groups_df = offsets_df.groupBy("leader").agg(
        F.min("start").alias("start"), F.max(col("start") + col("size")).alias("end")
    )
    boundaries = find_minimax_boundaries(
        GroupEdges(groups_df.drop("leader")), num_shards
    )

    preceding_boundaries = F.filter(
        nested_literal(boundaries, "array<long>"),
        lambda boundary: boundary <= col("start"),
    )
    assigned_df = offsets_df.withColumn("shard", F.size(preceding_boundaries))
    shard_starts_df = assigned_df.groupBy("shard").agg(F.min("nth").alias("first"))
    slot = (col("nth") - col("first")).alias("slot")
    return assigned_df.join(broadcast(shard_starts_df), "shard").select(
        "doc_id", "size", "shard", slot
    )


def _compute_target_shard_size(groups_df: DataFrame, num_shards: int) -> int:
    """Return the average bytes per remaining shard after each oversized group gets its own."""
    remaining_bytes = groups_df.agg(F.sum("bytes")).first()[0] or 0
    for group in groups_df.orderBy(desc("bytes")).head(num_shards - 1):
        if group.bytes * num_shards > remaining_bytes:
            remaining_bytes = remaining_bytes - group.bytes
            num_shards = num_shards - 1
    return remaining_bytes // num_shards


class GroupEdges:
    """Lazily loaded index that maps a byte offset to the group containing it.

    The groups stay in a DataFrame of ``start`` and ``end`` offsets, and fetched ranges are cached
    on the driver. A lookup in a gap between cached ranges is approximated as if a group started at
    that offset. The gap is then sampled at ``GROUPS_PER_GAP`` evenly spaced points, leaving much
    smaller gaps, so the data fetched grows logarithmically with the corpus size.
    """

    def __init__(self, groups_df: DataFrame, groups_per_gap: int = GROUPS_PER_GAP):
        self.groups = materialize(groups_df.orderBy("start"))
        self.groups_per_gap = groups_per_gap
        extents = self.groups.agg(
            F.max("end"), F.max(col("end") - col("start"))
        ).first()
        self.total, self.largest = (extent or 0 for extent in extents)
        self.known = [(0, 0), (self.total, self.total)]
        self.guessed: set[tuple[int, int]] = set()

    def around(self, position: int) -> tuple[int, int]:
        """Return the range of the group containing ``position``, approximated on a cache miss."""
        position = min(max(position, 0), self.total)
        index = (
            bisect.bisect_right(self.known, position, key=operator.itemgetter(0)) - 1
        )
        start, end = self.known[index]
        if position < end or position == self.total:
            return start, end
        self.guessed.add((end, self.known[index + 1][0]))
        return position, position + 1

    def settled(
        self,
        compute_boundaries: Callable[[], list[int]],
        should_stop: Callable[[list[int]], bool] = lambda _: False,
    ) -> list[int]:
        """Rerun ``compute_boundaries`` until it has no cache misses or ``should_stop`` is true."""
        while True:
            self.guessed = set()
            boundaries = compute_boundaries()
            if not self.guessed or should_stop(boundaries):
                return boundaries
            predicates = map(self._on_grid, sorted(self.guessed)[:GAPS_PER_FETCH])
            fetched_rows = self.groups.filter(
                reduce(operator.or_, predicates)
            ).collect()
            self.known = sorted([*self.known, *map(tuple, fetched_rows)])

    def _on_grid(self, gap: tuple[int, int]) -> Column:
        low, high = gap
        step = -(-(high - low) // self.groups_per_gap)
        contains_sample_point = f"pmod({low} - start, {step}) < `end` - start"
        return expr(f"start >= {low} AND start < {high} AND {contains_sample_point}")


def find_minimax_boundaries(edges: GroupEdges, num_shards: int) -> list[int]:
    """Return the start offset of each shard after the first, minimizing the largest shard."""

    def is_incomplete(boundaries: list[int]) -> bool:
        return boundaries[-1] < edges.total

    def compute_greedy_ends(capacity: int) -> list[int]:
        return edges.settled(
            lambda: _fill_greedily(edges, num_shards, capacity), is_incomplete
        )

    def is_feasible(capacity: int) -> bool:
        return not is_incomplete(compute_greedy_ends(capacity))

    upper_bound = edges.total // num_shards + edges.largest + 1
    capacity = bisect.bisect_left(range(upper_bound), True, lo=1, key=is_feasible)
    greedy_ends = compute_greedy_ends(capacity)
    return edges.settled(lambda: _rebalance_boundaries(edges, greedy_ends, capacity))


def _fill_greedily(edges: GroupEdges, num_shards: int, capacity: int) -> list[int]:
    """Return the shard end offsets when each shard takes all groups that fit, and at least one."""
    ends = [0]
    for _ in range(num_shards):
        start, end = edges.around(ends[-1] + capacity)
        ends.append(start if start > ends[-1] else end)
    return ends[1:]


def _rebalance_boundaries(
    edges: GroupEdges, greedy_ends: list[int], capacity: int
) -> list[int]:
    """Shift the greedy boundaries back towards equal sizes to avoid empty trailing shards."""
    boundaries = [edges.total]
    for shard in range(len(greedy_ends) - 1, 0, -1):
        target, lower_bound = (
            boundaries[-1] * shard // (shard + 1),
            boundaries[-1] - capacity,
        )
        nearest = min(edges.around(target), key=lambda edge: abs(edge - target))
        earliest = min(
            edge for edge in edges.around(lower_bound) if edge >= lower_bound
        )
        boundaries.append(min(greedy_ends[shard - 1], max(nearest, earliest)))
    return boundaries[:0:-1]
