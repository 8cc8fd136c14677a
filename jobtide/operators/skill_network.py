"""Skill co-occurrence analysis. Each vacancy counts once per distinct skill name."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from jobtide.core.graph import page_rank, with_connected_components
from jobtide.core.keyed import join_lookup, union_all
from jobtide.core.pairs import count_pairs_in_sets, with_member_counts
from jobtide.core.scratch import materialize
from jobtide.functions.fields import skill_set
from jobtide.functions.numbers import jaccard, percent

MIN_LINK_VACANCIES = 3
MIN_LINK_JACCARD = 0.25
MIN_SET_VACANCIES = 10
MIN_SET_SUPPORT = Fraction(1, 500)


def count_vacancies_per_skill(vacancies: DataFrame) -> DataFrame:
    """Return the vacancy ``count`` for each skill, with the skill name in ``member``."""
    return (
        vacancies.select(explode(skill_set()).alias("member")).groupBy("member").count()
    )


def compute_skill_pairs(vacancies: DataFrame) -> DataFrame:
    """Compute the ``share`` and ``lift`` of every pair of co-occurring skills."""
    base_count = vacancies.agg(count("key_skills")).scalar()
    pairs = count_pairs_in_sets(vacancies, skill_set())
    pair_count = col("together")
    count_a = col("count_a")
    count_b = col("count_b")
    return with_member_counts(pairs, count_vacancies_per_skill(vacancies)).select(
        col("a").alias("skill_a"),
        col("b").alias("skill_b"),
        pair_count,
        count_a.alias("vacancies_a"),
        count_b.alias("vacancies_b"),
        percent(pair_count, base_count).alias("share"),
        (
            pair_count.cast("double") * base_count / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def compute_skill_centrality(vacancies: DataFrame) -> DataFrame:
    """Compute PageRank on the skill graph, with edges weighted by co-occurrence count."""
    pairs = count_pairs_in_sets(vacancies, skill_set())
    return page_rank(pairs.withColumnRenamed("together", "weight")).withColumnRenamed(
        "node", "skill"
    )


def cluster_skills(
    vacancies: DataFrame,
    min_vacancies: int = MIN_LINK_VACANCIES,
    min_jaccard: float = MIN_LINK_JACCARD,
) -> DataFrame:
    """Cluster skills into connected components, using frequently co-occurring pairs as edges."""
    skill_counts = materialize(count_vacancies_per_skill(vacancies))
    edges = build_skill_edges(vacancies, skill_counts, min_vacancies, min_jaccard)
    skills = with_connected_components(
        skill_counts.withColumnRenamed("member", "node"), edges
    )
    clusters = skills.groupBy("component").agg(
        F.min("node").alias("cluster"), count("*").alias("cluster_size")
    )
    return join_lookup(skills, clusters, ["component"]).select(
        col("node").alias("skill"),
        "cluster",
        "cluster_size",
        col("count").alias("vacancies"),
    )


def build_skill_edges(
    vacancies: DataFrame,
    skill_counts: DataFrame,
    min_vacancies: int,
    min_jaccard: float,
) -> DataFrame:
    """Return the skill pairs (``a``, ``b``) that meet the co-occurrence and Jaccard thresholds.

    A pair's count cannot exceed that of its less frequent skill. Rare skills are therefore pruned
    before pairing, and pairs whose skill counts differ too much are pruned before aggregation.
    """
    mentions = vacancies.select("id", explode(skill_set()).alias("member"))
    skill_lists = (
        join_lookup(
            mentions, skill_counts.filter(col("count") >= min_vacancies), ["member"]
        )
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "member"))).alias("skills"))
    )
    smaller_count = col("a.count")
    larger_count = col("b.count")
    pair_count = col("together")
    return (
        count_pairs_in_sets(
            skill_lists,
            col("skills"),
            wanted=smaller_count / larger_count >= min_jaccard,
        )
        .filter(
            (pair_count >= min_vacancies)
            & (jaccard(pair_count, smaller_count, larger_count) >= min_jaccard)
        )
        .select(col("a.member").alias("a"), col("b.member").alias("b"))
    )


def find_frequent_skill_sets(
    vacancies: DataFrame,
    min_vacancies: int = MIN_SET_VACANCIES,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Find all itemsets of two or more skills that meet the count and support thresholds.

    Itemsets grow by one skill per iteration. Each row holds a frequent ``prefix`` and, in ``rest``,
    a vacancy's candidate skills for extending it. Identical rows are merged into one weighted row.
    Unlike FP-growth, no task has to hold all the vacancies of a popular skill in memory.
    """
    transactions = materialize(
        vacancies.filter(col("key_skills").isNotNull())
        .groupBy(
            array().cast("array<string>").alias("prefix"), skill_set().alias("rest")
        )
        .agg(count("*").alias("copies"))
        .withColumn("row", monotonically_increasing_id())
    )
    base_count = transactions.agg(F.sum("copies")).first()[0] or 0
    threshold = max(min_vacancies, math.ceil(base_count * min_support))
    itemsets_by_level = []
    while True:
        candidates = transactions.select(
            "row", "prefix", "copies", explode("rest").alias("skill")
        )
        frequent = materialize(
            candidates.groupBy("prefix", "skill")
            .agg(F.sum("copies").alias("vacancies"))
            .filter(col("vacancies") >= threshold)
        )
        itemsets_by_level.append(frequent)
        if frequent.isEmpty():
            break
        transactions = materialize(
            _extend_prefixes(
                join_lookup(candidates, frequent, ["prefix", "skill"], "left_semi")
            )
        )

    itemset = array_append("prefix", col("skill"))
    return (
        union_all(itemsets_by_level)
        .filter(size("prefix") > 0)
        .select(
            array_join(itemset, "|").alias("skills"),
            size(itemset).alias("size"),
            "vacancies",
            percent(col("vacancies"), lit(base_count)).alias("share"),
        )
    )


def _extend_prefixes(frequent_extensions: DataFrame) -> DataFrame:
    """Extend each row's prefix by each frequent skill, keeping subsequent skills in ``rest``."""
    return (
        frequent_extensions.groupBy("row", "prefix", "copies")
        .agg(sort_array(collect_list("skill")).alias("skills"))
        .select("*", posexplode("skills").alias("position", "skill"))
        .filter(col("position") + 1 < size("skills"))
        .groupBy(
            array_append("prefix", col("skill")).alias("prefix"),
            F.slice("skills", col("position") + 2, size("skills")).alias("rest"),
        )
        .agg(F.sum("copies").alias("copies"))
        .withColumn("row", monotonically_increasing_id())
    )
