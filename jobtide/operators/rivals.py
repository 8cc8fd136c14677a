"""Match each vacancy to the vacancy at another employer with the most similar skills.

Vacancies with the same skill set are grouped into one *profile*. Profiles of any size are matched
using MinHash LSH banding, and the best match's exact similarity is computed from the skill names.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from jobtide.core.graph import symmetrize_edges
from jobtide.core.keyed import join_lookup
from jobtide.core.minhash import find_similar_pairs
from jobtide.core.scratch import materialize
from jobtide.functions.fields import skill_set
from jobtide.functions.numbers import jaccard

MIN_SKILLS = 3
MIN_SIMILARITY = 0.6

# The band count is chosen so profiles at the similarity threshold collide with this probability.
HASHES_PER_BAND = 3
TARGET_COLLISION_PROBABILITY = 0.99


def find_similar_vacancies(
    vacancies: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the best match found (``rival_id``) and its Jaccard similarity per vacancy ``id``."""
    eligible_vacancies = vacancies.select(
        "id", col("employer.id").alias("employer"), skill_set().alias("skills")
    ).filter(col("employer").isNotNull() & (size("skills") >= MIN_SKILLS))
    profiles = materialize(_build_skill_profiles(eligible_vacancies))

    # A profile shared by several employers is its own best match.
    self_matches = profiles.filter("shared").select("profile", "profile", lit(1.0))
    matches = symmetrize_edges(
        _find_similar_profiles(profiles, min_similarity), "similarity"
    ).union(self_matches)
    best_matches = matches.groupBy("node").agg(
        F.max(struct("similarity", "neighbour")).alias("best")
    )
    query_profiles = profiles.select(col("profile").alias("node"), "skills").join(
        best_matches, "node"
    )
    candidate_profiles = profiles.select(
        col("profile").alias("neighbour"),
        col("skills").alias("offered"),
        "first",
        "last",
    )
    intersection_size = size(array_intersect("skills", "offered"))
    verified_matches = (
        join_lookup(
            query_profiles.select("skills", "best.neighbour"),
            candidate_profiles,
            ["neighbour"],
        )
        .withColumn(
            "similarity", jaccard(intersection_size, size("skills"), size("offered"))
        )
        .filter(col("similarity") >= min_similarity)
        .drop("neighbour", "offered")
    )

    first, last = col("first"), col("last")
    matched_vacancy = when(first["employer"] != col("employer"), first).otherwise(last)
    return join_lookup(eligible_vacancies, verified_matches, ["skills"]).select(
        "id", matched_vacancy["id"].alias("rival_id"), "similarity"
    )


def _build_skill_profiles(vacancies: DataFrame) -> DataFrame:
    """Return one row per skill set, with its ``first`` and ``last`` vacancy by employer and id.

    Two profiles have the same ``owner`` only if both are posted exclusively by the same employer.
    """
    vacancy_key = struct("employer", "id")
    is_shared = col("first.employer") != col("last.employer")
    return (
        vacancies.groupBy("skills")
        .agg(F.min(vacancy_key).alias("first"), F.max(vacancy_key).alias("last"))
        .select(
            "*",
            col("first.id").alias("profile"),
            is_shared.alias("shared"),
            xxhash64("first.employer", when(is_shared, col("first.id"))).alias("owner"),
        )
    )


def _find_similar_profiles(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Find profiles ``a`` and ``b`` with different owners and ``similarity >= min_similarity``."""
    num_bands = math.ceil(
        -math.log1p(-TARGET_COLLISION_PROBABILITY) / min_similarity**HASHES_PER_BAND
    )
    skill_sets = profiles.select("profile", "skills", "owner").toDF(
        "key", "members", "owner"
    )
    return find_similar_pairs(skill_sets, num_bands, HASHES_PER_BAND, min_similarity)
