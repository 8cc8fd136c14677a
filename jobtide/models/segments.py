"""Cluster vacancies into roles by their required skills."""

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from jobtide.core.scratch import materialize
from jobtide.functions.fields import skill_set
from jobtide.models.features import ITERATION_LIMIT, TOLERANCE, warn_unless_converged
from jobtide.operators.skill_network import count_vacancies_per_skill

NUM_SEGMENTS = 12
MIN_SUPPORT = Fraction(1, 200)
SEED = 1


def segment_vacancies(
    vacancies: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return the ``segment`` and common skill count of each vacancy that has a common skill.

    A vacancy's profile is the unit vector over its common skills. K-means runs on the distinct
    profiles, weighted by frequency. Regardless of table size, the number of common skills cannot
    exceed the mean number of skills per vacancy divided by ``min_support``.
    """
    total = vacancies.agg(count("*")).scalar()
    is_common = col("count") * min_support.denominator >= total * min_support.numerator
    skill_counts = count_vacancies_per_skill(vacancies)
    vocabulary = sorted(
        row["member"] for row in skill_counts.filter(is_common).collect()
    )
    profile = F.filter(skill_set(), lambda name: name.isin(vocabulary))
    profiles = (
        vacancies.select("id", profile.alias("skills"))
        .withColumn("common_skills", size("skills"))
        .filter(col("common_skills") > 0)
    )
    if not vocabulary:
        return profiles.select("id", "common_skills", lit(0).alias("segment"))

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="skills", outputCol="marks"
    )
    normalizer = Normalizer(inputCol="marks", outputCol="features")

    def vectorize(df: DataFrame) -> DataFrame:
        return normalizer.transform(vectorizer.transform(df))

    model = KMeans(
        k=num_segments,
        seed=SEED,
        tol=TOLERANCE,
        maxIter=ITERATION_LIMIT,
        weightCol="count",
        predictionCol="segment",
        # The block solver fails when there are fewer distinct profiles than segments.
        solver="row",
    ).fit(vectorize(materialize(profiles.groupBy("skills").count())))
    warn_unless_converged("segment", model.summary.numIter)
    return model.transform(vectorize(profiles)).select("id", "common_skills", "segment")
