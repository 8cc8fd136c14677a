"""Generate candidate pairs for set similarity joins by prefix filtering, with no false negatives.

Members of every set are sorted by ascending global frequency. Two sets with cosine similarity
``t`` share at least a fraction ``t * t`` of each set, so their first common member cannot be in a
suffix shorter than that. Only the prefixes before those suffixes are joined, in tiles, and
identical sets are deduplicated before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    sort_array,
    sqrt,
    struct,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.pairs import count_pairs_in_groups
from jobtide.core.parallel import repartition_for_fanout
from jobtide.core.scratch import materialize

# Prevents floating-point rounding from dropping pairs that lie exactly on the threshold.
EPSILON = 1e-9


def find_candidate_pairs(sets: DataFrame, min_cosine: float) -> DataFrame:
    """Return distinct key pairs ``a`` < ``b``, including all whose sets meet ``min_cosine``.

    ``min_cosine`` must be positive. ``sets`` has one row per ``key`` with its distinct ``members``.
    Empty sets never match.
    """
    sets = sets.filter(F.size("members") > 0).select(
        "key", sort_array("members").alias("members")
    )
    distinct = materialize(sets.groupBy("members").agg(F.min("key").alias("set")))
    set_keys = materialize(
        join_lookup(sets, distinct, ["members"]).select("set", "key")
    )
    pairs = _join_on_prefix_overlap(
        materialize(_build_prefixes(distinct, min_cosine - EPSILON)),
        min_cosine - EPSILON,
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            repartition_for_fanout(pairs),
            set_keys.withColumnRenamed("set", side),
            [side],
        )
        pairs = pairs.drop(side).withColumnRenamed("key", side)
    inexact_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return inexact_pairs.unionByName(
        count_pairs_in_groups(set_keys, "set", "key").select("a", "b")
    )


def _build_prefixes(sets: DataFrame, min_cosine: float) -> DataFrame:
    """Return each ``prefix`` with a ``set`` struct: ``key``, ``size``, ``tail`` (suffix length)."""
    entries = sets.select("set", explode("members").alias("member"))
    with_counts = join_lookup(entries, entries.groupBy("member").count(), ["member"])
    by_frequency = sort_array(collect_list(struct("count", "member")))["member"]
    sorted_sets = with_counts.groupBy(col("set").alias("key")).agg(
        by_frequency.alias("members")
    )
    size = F.size("members").cast("long")
    suffix_length = ceil(size * min_cosine**2) - 1
    return sorted_sets.select(
        struct("key", size.alias("size"), suffix_length.alias("tail")).alias("set"),
        F.slice("members", 1, (size - suffix_length).cast("int")).alias("prefix"),
    )


def _join_on_prefix_overlap(prefixes: DataFrame, min_cosine: float) -> DataFrame:
    """Return set pairs ``a`` < ``b`` with enough prefix overlap to possibly reach ``min_cosine``.

    A common member that is not in both prefixes must be in the suffix that starts earlier in the
    global order, so the total overlap is at most the prefix overlap plus the longer suffix length.
    """
    entries = prefixes.select("set.key", explode("prefix").alias("member"))
    pairs = count_pairs_in_groups(entries, "member", "key")
    for side, alias in (("a", "x"), ("b", "y")):
        pairs = join_lookup(
            pairs, prefixes.select("set.key", "set").toDF(side, alias), [side]
        )
    max_overlap = least(
        col("together") + greatest("x.tail", "y.tail"), "x.size", "y.size"
    )
    required_overlap = min_cosine * sqrt(col("x.size") * col("y.size"))
    return pairs.filter(max_overlap >= required_overlap).select("a", "b")
