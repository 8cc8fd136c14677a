"""Predict pay from a posting's other fields."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    transform,
    when,
)

from jobtide.core.scratch import materialize
from jobtide.functions.fields import salary_midpoint, skill_names
from jobtide.functions.text import lower_trimmed, prefix_with_tag
from jobtide.models.features import (
    FEATURE_SLOTS,
    ITERATION_LIMIT,
    TOLERANCE,
    split_train_test,
    title_words,
    warn_unless_converged,
    with_features,
)
from jobtide.operators.salaries import SALARY_OUTLIER_FACTOR

CURRENCY = "RUR"
CATEGORICAL_FIELDS = (
    "area.id",
    "employer.id",
    "experience.name",
    "schedule.name",
    "employment.name",
)

# Regularization halves the coefficient of a token that appears in only this many postings.
SHRINKAGE_ROWS = 5

# Fallback when there is no training data. One currency unit cannot be mistaken for a real salary.
PLACEHOLDER_PAY = 1.0


def _tokens() -> Column:
    categories = [
        prefix_with_tag(name, array(lower_trimmed(col(name))))
        for name in CATEGORICAL_FIELDS
    ]
    skills = prefix_with_tag(
        "skill", transform(coalesce(skill_names(), array()), lower_trimmed)
    )
    return array_compact(concat(title_words(), skills, *categories))


def predict_pay(
    vacancies: DataFrame,
    cutoff: date,
    currency: str = CURRENCY,
    num_features: int = FEATURE_SLOTS,
) -> DataFrame:
    """Return actual ``pay``, if any, and ``predicted_pay`` for vacancies from ``cutoff`` onward.

    Role, seniority and location affect pay multiplicatively, so the model is a ridge regression on
    log pay. It is trained on salaries posted before ``cutoff``, excluding outliers. The tokens
    include employers and skills, so ``num_features`` should grow with their cardinality.
    """
    with_pay = vacancies.withColumn(
        "pay", when(col("salary.currency") == currency, salary_midpoint())
    )
    train_df, test_df = split_train_test(with_pay, cutoff)
    labeled = train_df.dropna(subset="pay").withColumn("label", log("pay"))
    training_data = materialize(
        with_features(labeled, _tokens(), num_features).select("features", "label")
    )
    row_count, median = training_data.agg(
        count("*"), percentile_approx("label", 0.5)
    ).first()
    if row_count == 0:
        return test_df.select("id", "pay", lit(PLACEHOLDER_PAY).alias("predicted_pay"))

    low = median - math.log(SALARY_OUTLIER_FACTOR)
    high = median + math.log(SALARY_OUTLIER_FACTOR)
    model = LinearRegression(
        solver="l-bfgs",
        regParam=SHRINKAGE_ROWS / row_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=ITERATION_LIMIT,
    ).fit(training_data.filter(col("label").between(low, high)))
    warn_unless_converged("pay", model.summary.totalIterations)
    predicted_pay = exp(least(greatest("prediction", lit(low)), lit(high)))
    return model.transform(with_features(test_df, _tokens(), num_features)).select(
        "id", "pay", predicted_pay.alias("predicted_pay")
    )
