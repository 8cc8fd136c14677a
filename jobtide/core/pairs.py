"""Exact co-occurrence counts for results with one row per pair.

To avoid a full self-join, the members of each list or group are split into blocks, and each pair
of blocks forms a *tile*. Identical tiles are merged into one weighted tile and repartitioned before
being exploded into pairs. A list with a million duplicates is therefore expanded only once, and
the work for a very long list is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.parallel import repartition_for_fanout

BLOCK_SIZE = 64


def count_pairs_in_sets(
    df: DataFrame,
    members: Column,
    block_size: int = BLOCK_SIZE,
    wanted: Column | str = "true",
) -> DataFrame:
    """Count the rows containing each member pair ``a`` < ``b``, as ``together``.

    ``members`` must be a sorted array of distinct values. Pairs that fail the ``wanted`` predicate
    are dropped before they are counted or shuffled.
    """

    def slice_block(start_col: str) -> Column:
        return F.slice("members", col(start_col), block_size)

    def explode_offsets(start: Column) -> Column:
        return explode(sequence(start, size("members"), lit(block_size)))

    tiles = (
        df.select(members.alias("members"))
        .filter(size("members") > 1)
        .withColumn("i", explode_offsets(lit(1)))
        .withColumn("j", explode_offsets(col("i")))
        .select(
            slice_block("i").alias("left"),
            when(col("j") > col("i"), slice_block("j")).alias("right"),
        )
    )
    return _count_pairs_in_tiles(tiles, wanted)


def count_pairs_in_groups(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count the groups containing each member pair ``a`` < ``b``, as ``together``.

    ``memberships`` has one row per group and member. Large groups are hashed into enough blocks
    that no row holds many more than ``block_size`` members.
    """
    large_groups = (
        memberships.groupBy(group_col)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    blocks = (
        join_lookup(memberships, large_groups, [group_col], "left")
        .fillna({"blocks": 1})
        .groupBy(
            group_col, "blocks", pmod(xxhash64(member_col), "blocks").alias("block")
        )
        .agg(sort_array(collect_list(member_col)).alias("members"))
    )
    replicated_blocks = blocks.filter(col("blocks") > 1).withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )

    def build_join_side(name: str, i: str, j: str) -> DataFrame:
        return replicated_blocks.filter(col(i) < col(j)).select(
            group_col, col(i).alias("i"), col(j).alias("j"), col("members").alias(name)
        )

    within_block = blocks.filter(size("members") > 1).select(
        col("members").alias("left")
    )
    cross_block = build_join_side("left", "block", "partner").join(
        build_join_side("right", "partner", "block").hint("merge"),
        [group_col, "i", "j"],
    )
    return _count_pairs_in_tiles(
        cross_block.select("left", "right").unionByName(within_block, True)
    )


def _count_pairs_in_tiles(tiles: DataFrame, wanted: Column | str = "true") -> DataFrame:
    """Count pairs between ``left`` and ``right``, or within ``left`` where ``right`` is null."""
    remaining = F.slice("left", col("position") + 2, size("left"))
    return (
        repartition_for_fanout(
            tiles.groupBy("left", "right").agg(count("*").alias("copies"))
        )
        .select("*", posexplode("left").alias("position", "one"))
        .select("copies", "one", explode(coalesce("right", remaining)).alias("other"))
        .withColumns({"a": least("one", "other"), "b": greatest("one", "other")})
        .filter(wanted)
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("together"))
    )


def with_member_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b`` to pairs from a lookup of ``member`` and ``count``."""
    for side in ("a", "b"):
        lookup = counts.select(
            col("member").alias(side), col("count").alias(f"count_{side}")
        )
        pairs = join_lookup(pairs, lookup, [side])
    return pairs
