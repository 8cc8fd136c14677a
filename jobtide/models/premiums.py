"""Estimate each skill's salary premium, controlling for experience, area and other skills.

Log pay is modelled as an intercept per currency plus a coefficient per experience name, area and
skill. There are too many rare skills for a single-machine model, so the coefficients stay in a
DataFrame. Each solver iteration joins them to blocks of postings, and the driver collects only
aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    sqrt,
    transform,
    when,
    xxhash64,
)

from jobtide.core.gram import gram_product
from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize
from jobtide.core.solver import solve_conjugate_gradient
from jobtide.functions.fields import salary_midpoint, skill_set
from jobtide.operators.salaries import summarize_pay

# Ridge penalty on the coefficients, in units of postings. Currency intercepts are not penalized.
L2_PENALTY = 10.0
OUTLIER_FACTOR = 10
TOLERANCE = 2e-4


def estimate_skill_premiums(
    vacancies: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return the pay multiplier (``factor``) and number of supporting ``vacancies`` per ``skill``.

    Pay that differs from its currency's median by more than ``OUTLIER_FACTOR`` times is excluded.
    """
    postings = materialize(_prepare_training_data(vacancies))
    features = postings.select("id", explode("keys").alias("key"), "log_pay")
    ridge = when(col("key") % 2 != 0, penalty).otherwise(0.0)
    initial_state = features.groupBy("key").agg(
        (count("*") + ridge).alias("total"),
        lit(0.0).alias("score"),
        F.sum("log_pay").alias("residual"),
    )

    # The penalty bounds the coefficient error for a given residual.
    error = sqrt(F.sum(col("residual") ** 2)) / penalty
    with gram_product(postings) as multiply:

        def apply_operator(state: DataFrame) -> DataFrame:
            step = col("residual") / col("total")
            products = multiply(state.select("key", step.alias("value"))).hint(
                "shuffle_hash"
            )
            return state.join(products, "key").withColumn(
                "image", col("product") + ridge * step
            )

        solution = solve_conjugate_gradient(
            materialize(initial_state), apply_operator, error, TOLERANCE
        )
    skill_counts = (
        postings.select(explode("skills").alias("skill")).groupBy("skill").count()
    )
    factor = exp(col("score") / col("total")).alias("factor")
    keyed_skills = skill_counts.withColumn("key", _feature_key("skill", col("skill")))
    return keyed_skills.join(solution, "key").select(
        "skill", col("count").alias("vacancies"), factor
    )


def _prepare_training_data(vacancies: DataFrame) -> DataFrame:
    """Return ``skills``, feature ``keys`` and ``log_pay`` for vacancies with valid pay."""
    with_pay = vacancies.withColumns(
        {"currency": col("salary.currency"), "pay": salary_midpoint()}
    )
    with_pay = with_pay.dropna(subset=["currency", "pay"])
    medians = materialize(
        summarize_pay(with_pay, ["currency"]).select("currency", "median_pay")
    )
    median = col("median_pay")
    skills = coalesce(skill_set(), array())
    field_keys = [
        _feature_key(field, col(field))
        for field in ("currency", "experience.name", "area.id")
    ]
    keys = concat(
        array(*field_keys), transform(skills, lambda name: _feature_key("skill", name))
    )
    return (
        join_lookup(with_pay, medians, ["currency"])
        .filter(col("pay").between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR))
        .select("id", skills, keys, log(col("pay") / median))
        .toDF("id", "skills", "keys", "log_pay")
    )


def _feature_key(field: str, value: Column) -> Column:
    """Hash a field value, including null. Keys are even for currency intercepts, otherwise odd."""
    return xxhash64(lit(field), value).bitwiseOR(1) - int(field == "currency")
