"""Predict the experience level from a posting's text."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, concat, get, lit

from jobtide.core.scratch import materialize
from jobtide.functions.text import extract_words
from jobtide.models.features import (
    FEATURE_SLOTS,
    ITERATION_LIMIT,
    TOLERANCE,
    split_train_test,
    title_words,
    warn_unless_converged,
    with_features,
)
from jobtide.operators.reports import report
from jobtide.operators.statistics import EXPERIENCE, compute_statistic

NUM_LEVELS = 4

# L2 regularization strength for word weights, expressed as a number of postings.
SHRINKAGE_ROWS = 10


def _tokens() -> Column:
    return concat(title_words(), extract_words(col("description")))


def predict_level(
    vacancies_df: DataFrame,
    cutoff: date,
    num_levels: int = NUM_LEVELS,
    slots: int = FEATURE_SLOTS,
) -> DataFrame:
    """Return the actual ``experience`` and ``predicted`` level of each vacancy from ``cutoff`` on.

    The classes are the ``num_levels`` most frequent experience levels before ``cutoff``. A
    multinomial logistic regression is trained on the words in the title and description. The
    prediction is null if the training data has no classes.
    """
    train_df, test_df = split_train_test(vacancies_df, cutoff)
    top_levels = report(compute_statistic(train_df, EXPERIENCE), num_levels).collect()
    classes = lit([row["keyword"] for row in top_levels]).cast("array<string>")

    if len(top_levels) < 2:
        scored_df = test_df.withColumn("prediction", lit(0))
    else:
        label = array_position(classes, col("experience.name")) - 1
        labeled_df = train_df.withColumn("label", label).filter(col("label") >= 0)
        model = LogisticRegression(
            family="multinomial",
            regParam=SHRINKAGE_ROWS / sum(row["count"] for row in top_levels),
            standardization=False,
            tol=TOLERANCE,
            maxIter=ITERATION_LIMIT,
        ).fit(
            materialize(
                with_features(labeled_df, _tokens(), slots).select("features", "label")
            )
        )
        warn_unless_converged("experience", model.summary.totalIterations)
        scored_df = model.transform(with_features(test_df, _tokens(), slots))
    return scored_df.select(
        "id",
        col("experience.name").alias("experience"),
        get(classes, col("prediction").cast("int")).alias("predicted"),
    )
