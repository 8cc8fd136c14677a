"""Find skills that can substitute for one another.

Substitutes appear in similar postings but rarely co-occur. Similarity is based on a skill's
*contexts*: the title words, description words and other skills that co-occur with it frequently
and with high lift. Skills and contexts are counted by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from jobtide.core.graph import symmetrize_edges
from jobtide.core.keyed import join_lookup, get_top_n_per_group
from jobtide.core.prefix_join import find_candidate_pairs
from jobtide.core.scratch import materialize
from jobtide.functions.text import folded, extract_words
from jobtide.operators.skills import compute_normalized_shares

NUM_SUBSTITUTES = 5

MIN_MENTIONS = 10

# A context's minimum share of a skill's postings, lift over its base rate, and posting count.
MIN_CONTEXT_RATE = 0.05
MIN_CONTEXT_LIFT = 2
MIN_CONTEXT_POSTINGS = 3

MIN_SIMILARITY = 0.3

# Maximum ratio of observed co-occurrences to those expected from the pair's shared contexts.
MAX_COOCCURRENCE_RATIO = 0.5
# Maximum p-value: the probability that independent skills co-occur as rarely as a reported pair.
SIGNIFICANCE = 0.01

# Sentinel for "any skill" or "any context", so totals and pair counts share one aggregation.
WILDCARD_KEY = 0


def find_substitute_skills(
    vacancies: DataFrame, top_n: int = NUM_SUBSTITUTES, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return the ``top_n`` substitutes by ``rank`` per ``skill`` with at least ``min_mentions``.

    ``similarity`` is the cosine similarity of the two skills' context sets. ``together`` counts the
    postings that list both, and ``expected`` is that count if the skills were independent within
    their shared contexts. ``score`` is ``similarity * (1 - together / expected)``.
    Case and whitespace variants count as one skill, reported under its most frequent spelling.
    """
    frequent_skills = materialize(
        compute_normalized_shares(vacancies)
        .filter(col("mentions") >= min_mentions)
        .select(_hash_key("skill", col("skill")).alias("skill"), "spelling")
    )
    counts = materialize(_count_contexts(vacancies, frequent_skills))
    observed = col("together")
    expected = col("expected")
    cooccurrence_deficit = 1 - observed / expected
    # Chernoff bound on the lower tail of a Poisson distribution.
    log_ratio = log(expected / greatest(observed, lit(1)))
    p_value_bound = exp(observed * log_ratio + observed - expected)
    pairs = (
        _find_similar_skills(_select_typical_contexts(counts))
        .join(counts.toDF("a", "b", "together"), ["a", "b"], "left")
        .fillna({"together": 0})
        .filter(
            (observed <= MAX_COOCCURRENCE_RATIO * expected)
            & (p_value_bound <= SIGNIFICANCE)
        )
        .withColumn("score", col("similarity") * cooccurrence_deficit)
    )
    for side in ("a", "b"):
        with_spelling = join_lookup(
            pairs, frequent_skills.withColumnRenamed("skill", side), [side]
        )
        pairs = with_spelling.drop(side).withColumnRenamed("spelling", side)
    metric_cols = ("similarity", "together", "expected", "score")
    candidates = symmetrize_edges(pairs, *metric_cols).toDF(
        "skill", "substitute", *metric_cols
    )
    ranked = get_top_n_per_group(
        candidates, ["skill"], [desc("score"), "substitute"], top_n
    )
    return ranked.select("skill", "rank", "substitute", *metric_cols)


def _hash_key(namespace: str, text: Column) -> Column:
    return xxhash64(lit(namespace), text)


def _hash_keys(namespace: str, texts: Column) -> Column:
    return transform(texts, lambda text: _hash_key(namespace, text))


def _count_contexts(vacancies: DataFrame, frequent_skills: DataFrame) -> DataFrame:
    """Count postings per ``skill`` and ``context``, where either may be ``WILDCARD_KEY``."""
    names = array_distinct(array_compact(transform("key_skills.name", folded)))
    text_keys = [
        _hash_keys(field, extract_words(col(field)))
        for field in ("name", "description")
    ]
    postings = (
        vacancies.filter(size("key_skills") > 0)
        .withColumn("skills", array_append(_hash_keys("skill", names), WILDCARD_KEY))
        .select("skills", concat("skills", *text_keys).alias("contexts"))
        .select("contexts", explode_outer("skills").alias("skill"))
    )
    return (
        join_lookup(postings, frequent_skills, ["skill"], "left")
        .filter(col("spelling").isNotNull() | (col("skill") == WILDCARD_KEY))
        .select("skill", explode_outer("contexts").alias("context"))
        .groupBy("skill", "context")
        .count()
    )


def _select_typical_contexts(counts: DataFrame) -> DataFrame:
    """Return each skill's contexts that meet the count, rate and lift thresholds.

    The product of two skills' ``presence`` values is their expected co-occurrence in that context.
    """
    skill = col("skill")
    context = col("context")
    count = col("count")
    total = (
        counts.filter((skill == WILDCARD_KEY) & (context == WILDCARD_KEY))
        .select(count)
        .scalar()
    )
    skill_totals = counts.filter(context == WILDCARD_KEY).select(
        skill, count.alias("with_skill")
    )
    context_totals = counts.filter(skill == WILDCARD_KEY).select(
        context, count.alias("with_context")
    )
    pair_counts = counts.filter(
        (skill != WILDCARD_KEY)
        & (context != WILDCARD_KEY)
        & (count >= MIN_CONTEXT_POSTINGS)
    )
    rate = count / col("with_skill")
    frequent_pairs = join_lookup(pair_counts, skill_totals, ["skill"]).filter(
        rate >= MIN_CONTEXT_RATE
    )
    return (
        join_lookup(frequent_pairs, context_totals, ["context"])
        .filter(rate >= MIN_CONTEXT_LIFT * col("with_context") / total)
        .select(skill, context, (count / sqrt("with_context")).alias("presence"))
    )


def _find_similar_skills(contexts: DataFrame) -> DataFrame:
    """Return similar skills ``a`` < ``b`` with ``similarity`` and ``expected`` co-occurrences."""
    presence_map = map_from_entries(collect_list(struct("context", "presence")))
    context_vectors = materialize(
        contexts.groupBy("skill").agg(presence_map.alias("presences"))
    )
    context_sets = context_vectors.select("skill", map_keys("presences"))
    pairs = find_candidate_pairs(context_sets.toDF("key", "members"), MIN_SIMILARITY)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, context_vectors.toDF(side, f"presence_{side}"), [side]
        )
    shared = array_intersect(map_keys("presence_a"), map_keys("presence_b"))
    similarity = size(shared) / sqrt(
        size("presence_a").cast("long") * size("presence_b")
    )
    expected_by_context = map_zip_with(
        "presence_a", "presence_b", lambda _, a, b: a * b
    )
    expected = array_max(map_values(expected_by_context))
    scored_pairs = pairs.select(
        "a", "b", similarity.alias("similarity"), expected.alias("expected")
    )
    return materialize(scored_pairs.filter(col("similarity") >= MIN_SIMILARITY))
