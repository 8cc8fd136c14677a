"""Pay statistics. Currencies are never converted or mixed, and outliers are not removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    first,
    floor,
    least,
    log2,
    percentile_approx,
    when,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize
from jobtide.functions.fields import salary_midpoint, skill_set

# Pay values from 1 to 2**63 fall into at most 63 times this many bands, each about 1% wide.
BANDS_PER_DOUBLING = 64

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Pay beyond this factor from the median is treated as a typo, such as an amount in thousands.
SALARY_OUTLIER_FACTOR = 30.0


def _select_pay(vacancies: DataFrame, *columns: Column) -> DataFrame:
    return vacancies.select(
        *columns, "salary.currency", salary_midpoint().alias("pay")
    ).dropna()


def summarize_pay(salaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count and the minimum, exact median, mean and maximum ``pay`` per group.

    Spark's exact median holds all values of a group in one task's memory. Instead, a histogram of
    narrow pay bands locates the median's band, and only that band's distinct values are sorted.
    """
    count, pay = col("count"), col("pay")
    pay_counts = salaries.groupBy(*group_cols, "pay").count()
    pay_counts = pay_counts.withColumn("band", floor(log2(pay) * BANDS_PER_DOUBLING))

    group_window = Window.partitionBy(*group_cols)
    histogram = pay_counts.groupBy(*group_cols, "band").agg(
        F.sum(count).alias("count"),
        F.sum(pay * count).alias("payroll"),
        F.min(pay).alias("lowest"),
        F.max(pay).alias("highest"),
    )
    histogram = histogram.select(
        *group_cols,
        "band",
        count,
        (F.sum(count).over(group_window.orderBy("band")) - count).alias("below"),
        F.sum(count).over(group_window).alias("vacancies"),
        F.min("lowest").over(group_window).alias("min_pay"),
        (F.sum("payroll").over(group_window) / F.sum(count).over(group_window)).alias(
            "mean_pay"
        ),
        F.max("highest").over(group_window).alias("max_pay"),
    )

    # True for the one or two rows whose cumulative count range includes the median position.
    contains_median = col("vacancies").between(
        2 * col("below"), 2 * (col("below") + count)
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy("pay")
    return (
        join_lookup(
            pay_counts,
            histogram.filter(contains_median).drop("count"),
            [*group_cols, "band"],
        )
        .withColumn("below", col("below") + F.sum(count).over(band_window) - count)
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(
            first("vacancies").alias("vacancies"),
            first("min_pay").alias("min_pay"),
            avg(pay).alias("median_pay"),
            first("mean_pay").alias("mean_pay"),
            first("max_pay").alias("max_pay"),
        )
    )


def summarize_pay_by_skill(vacancies: DataFrame) -> DataFrame:
    """Apply ``summarize_pay`` per skill and currency. A vacancy counts once per distinct skill."""
    salaries = _select_pay(vacancies, explode(skill_set()).alias("skill"))
    return summarize_pay(salaries, ["skill", "currency"])


def find_suspect_salaries(
    vacancies: DataFrame, outlier_factor: float = SALARY_OUTLIER_FACTOR
) -> DataFrame:
    """Return the vacancies whose salary has a ``problem``, with the currency's ``median_pay``.

    The first matching rule is reported: a ``not_positive`` bound, ``swapped`` bounds, pay with
    ``no_currency``, or pay ``too_low`` or ``too_high`` by more than ``outlier_factor``.
    """
    salary_from = col("salary_from")
    salary_to = col("salary_to")
    pay = col("pay")
    problem = (
        when(least(salary_from, salary_to) <= 0, "not_positive")
        .when(salary_from > salary_to, "swapped")
        .when(pay.isNotNull() & col("currency").isNull(), "no_currency")
        .when(pay * outlier_factor < col("median_pay"), "too_low")
        .when(pay > col("median_pay") * outlier_factor, "too_high")
    )
    salaries = vacancies.filter(col("salary").isNotNull()).select(
        "id",
        col("salary.from").alias("salary_from"),
        col("salary.to").alias("salary_to"),
        "salary.currency",
        salary_midpoint().alias("pay"),
    )
    medians = summarize_pay(_select_pay(vacancies), ["currency"]).select(
        "currency", "median_pay"
    )
    with_medians = join_lookup(salaries, materialize(medians), ["currency"], "left")
    return (
        with_medians.withColumn("problem", problem).dropna(subset="problem").drop("pay")
    )


def estimate_pay_quantiles(vacancies: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of pay per experience level and currency."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx("pay", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        _select_pay(vacancies, col("experience.name").alias("experience"))
        .groupBy("experience", "currency")
        .agg(
            F.count("*").alias("vacancies"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
