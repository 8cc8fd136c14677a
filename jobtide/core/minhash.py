"""Pairs of similar sets from banded MinHash, at a cost that is linear in the sets.

A band puts two sets in one bucket if they agree on a few MinHashes, each of which they do with a
chance equal to their Jaccard similarity. The sets of a small bucket are paired with each other. In
a crowded one, each set meets a delegate, and the bucket is then split by further hashes.

A set is shuffled once per band, however crowded its buckets are: the task that gathers a bucket
also splits it and measures its pairs. A *giant* bucket, too large to gather, is split in the same
way before that shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobtide.core.keyed import union_all
from jobtide.core.scratch import materialize
from jobtide.functions.numbers import jaccard
from jobtide.session import SHUFFLE_PARTITIONS

MAX_BUCKET_SIZE = 16
# Sets that still crowd a bucket after this many splits are so alike that a delegate serves them.
BUCKET_SPLITS = 3

# A bucket is a giant if a sample of the sets crowds it. That decides where it is split, not how,
# and the sample's greatest size bounds the number of giants.
SAMPLE_STRIDE = 1024
MAX_SAMPLE = 100_000
ENTRIES_PER_TASK = 250_000


def find_similar_pairs(
    sets: DataFrame, bands: int, hashes: int, min_similarity: float = 0.0
) -> DataFrame:
    """Keys ``a`` < ``b`` with their ``similarity`` if it is enough, once for each time they meet.

    ``sets`` has rows of ``key``, ``members`` and ``owner``, and is read more than once. Sets with
    the same owner are not paired. Members are compared by their 64-bit hashes.
    """
    count = sets.count()
    partitions = int(sets.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    tasks = max(partitions, math.ceil(count * bands / ENTRIES_PER_TASK))
    sampled = xxhash64("set.key") % max(SAMPLE_STRIDE, count // MAX_SAMPLE) == 0

    members = transform("members", lambda member: xxhash64(member)).alias("members")
    hashed = sets.select(struct(size("members").alias("size"), "key", "owner", members))
    # Sets that begin alike are sent off together, so that the shuffle compresses well.
    order = ["set.members", "set.key"]
    entries = (
        hashed.toDF("set")
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
    )
    entries = entries.withColumn("bucket", explode(sequence(lit(1), lit(bands))))
    finer = _sub_bucket_key(col("set"), hashes)
    gatherable, groups = [], []
    for splits in range(BUCKET_SPLITS + 1):
        entries = entries.withColumns({"bucket": finer, "splits": lit(splits)})
        counts = entries.filter(sampled).groupBy("bucket").count()
        giants = broadcast(materialize(counts.filter(col("count") > MAX_BUCKET_SIZE)))
        gatherable.append(entries.join(giants, "bucket", "anti"))
        if giants.isEmpty():
            break
        entries = materialize(entries.join(giants, "bucket", "semi"))
        groups.append(_pair_oversized_buckets(entries))

    gathered = union_all(gatherable).repartition(tasks, "bucket").groupBy("bucket")
    buckets = gathered.agg(
        F.max("splits").alias("splits"), collect_list("set").alias("sets")
    )
    for _ in range(BUCKET_SPLITS + 1):
        buckets = _split_large_buckets(buckets, hashes)
    return _find_pairs_within_groups(
        union_all([buckets.select("sets"), *groups]), min_similarity
    )


def _sub_bucket_key(each: Column, hashes: int) -> Column:
    """The part of ``bucket`` that a set goes to, by MinHashes that are new for each bucket."""

    def minhash(number: int) -> Column:
        draws = transform(
            each.members, lambda one: xxhash64("bucket", lit(number), one)
        )
        return array_min(draws)

    return xxhash64(*map(minhash, range(hashes)))


def _pair_with_representative(each: Column) -> Column:
    """A set and the first of its bucket's three ``delegates`` that is of another owner.

    The smallest set has the least beside what the bucket shares. The others are of the first and
    the last owner, so every set finds a foreign delegate if the bucket has a foreign set.
    """
    return array(
        each, get(F.filter("delegates", lambda other: other.owner != each.owner), 0)
    )


def _pair_oversized_buckets(entries: DataFrame) -> DataFrame:
    """As ``sets``, each entry's set with its delegate."""
    by_owner = struct("set.owner", "set")
    delegates = array(F.min("set"), F.min(by_owner)["set"], F.max(by_owner)["set"])
    chosen = materialize(entries.groupBy("bucket").agg(delegates.alias("delegates")))
    pair = _pair_with_representative(col("set")).alias("sets")
    return entries.join(broadcast(chosen), "bucket").select(pair)


def _split_large_buckets(buckets: DataFrame, hashes: int) -> DataFrame:
    """Replace each crowded row of ``sets`` by its finer buckets and a pair per set and delegate."""
    splits = col("splits")
    tagged = col("tagged")
    cuts = col("cuts")
    crowded = size("sets") > MAX_BUCKET_SIZE

    def tag(value: Column, each: Column) -> Column:
        return struct(value.alias("tag"), each.alias("set"))

    def row(bucket: Column, sets: Column) -> Column:
        return struct(
            bucket.alias("bucket"), (splits + 1).alias("splits"), sets.alias("sets")
        )

    def is_cut(at: Column) -> Column:
        return ~get(tagged, at - 1).tag.eqNullSafe(get(tagged, at).tag)

    def part(start: Column, number: Column) -> Column:
        return row(
            tagged[start].tag, F.slice(tagged, start + 1, cuts[number + 1] - start).set
        )

    by_owner = transform("sets", lambda each: tag(each.owner, each))
    delegates = array(
        array_min("sets"), array_min(by_owner).set, array_max(by_owner).set
    )
    by_part = sort_array(
        transform("sets", lambda each: tag(_sub_bucket_key(each, hashes), each))
    )
    prepared = buckets.withColumns(
        {
            "delegates": when(crowded, delegates),
            "tagged": when(crowded & (splits < BUCKET_SPLITS), by_part),
        }
    ).withColumn("cuts", F.filter(sequence(lit(0), array_size(tagged)), is_cut))
    parts = transform(F.slice(cuts, 1, array_size(cuts) - 1), part)
    pairs = transform(
        "sets", lambda each: row(col("bucket"), _pair_with_representative(each))
    )
    unchanged = array(struct("bucket", "splits", "sets"))
    replaced = concat(pairs, coalesce(parts, array()))
    return prepared.select(inline(when(crowded, replaced).otherwise(unchanged)))


def _find_pairs_within_groups(groups: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs in each row of ``sets`` that are of different owners and similar enough."""
    own = col("sets")[col("i")]
    other = col("sets")[col("j")]
    at_best = try_divide(least(own.size, other.size), greatest(own.size, other.size))
    pairs = (
        groups.filter(size("sets") > 1)
        .withColumn("i", explode(sequence(lit(1), size("sets") - 1)))
        .withColumn("j", explode(sequence(lit(0), col("i") - 1)))
        .filter((own.owner != other.owner) & (at_best >= min_similarity))
    )
    # As a generator's output, the intersection is not worked out again for each use.
    common = explode(array(size(array_intersect(own.members, other.members))))
    similarity = jaccard(col("common"), own.size, other.size).alias("similarity")
    ends = least(own.key, other.key).alias("a"), greatest(own.key, other.key).alias("b")
    measured = pairs.withColumn("common", common).select(*ends, similarity)
    return measured.filter(col("similarity") >= min_similarity)
