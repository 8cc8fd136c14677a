"""Machine learning jobs for imputation, clustering and forecasting, trained on past postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.core.parallel import ensure_min_partitions
from jobtide.models import (
    experience,
    forecast,
    premiums,
    salary,
    segments,
    substitutes,
    suggestions,
)
from jobtide.models.features import FEATURE_SLOTS
from jobtide.plans.defaults import COLLECTION_START
from jobtide.sources.inputs import read_input

CUTOFF = date(2024, 3, 1)


def predict_salary(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    currency: str = salary.CURRENCY,
    feature_slots: int = FEATURE_SLOTS,
) -> DataFrame:
    """Predict salaries for new postings, including those with no stated salary.

    ``feature_slots`` should be a few times the number of employers, skills and title words.
    """
    vacancies = read_input(spark, data_dir, "vacancies")
    return salary.predict_pay(vacancies, cutoff, currency, feature_slots)


def skill_pay_premiums(
    spark: SparkSession, data_dir: str, *, penalty: float = premiums.L2_PENALTY
) -> DataFrame:
    """Estimate each skill's multiplicative effect on pay, controlling for other features."""
    return premiums.estimate_skill_premiums(
        read_input(spark, data_dir, "vacancies"), penalty
    )


def predict_experience(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    feature_slots: int = FEATURE_SLOTS,
) -> DataFrame:
    """Predict the experience level of new postings from their title and description.

    ``feature_slots`` should be a few times the number of distinct words.
    """
    vacancies = read_input(spark, data_dir, "vacancies")
    return experience.predict_level(vacancies, cutoff, slots=feature_slots)


def suggest_skills(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    top: int = suggestions.NUM_SUGGESTIONS,
) -> DataFrame:
    """Suggest skills for new postings from their text, to fill missing and empty lists."""
    vacancies = ensure_min_partitions(read_input(spark, data_dir, "vacancies"))
    return suggestions.suggest_skills(vacancies, cutoff, top)


def segment_vacancies(
    spark: SparkSession, data_dir: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster vacancies into role segments by skill profile."""
    return segments.segment_vacancies(read_input(spark, data_dir, "vacancies"), count)


def forecast_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = COLLECTION_START,
    last_day: date = date(2024, 3, 17),
    horizon_days: int = forecast.HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily mentions of the top skills for ``horizon_days`` after the training period."""
    vacancies = read_input(spark, data_dir, "vacancies")
    return forecast.forecast_demand(vacancies, first_day, last_day, horizon_days)


def substitute_skills(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = substitutes.NUM_SUBSTITUTES,
    min_mentions: int = substitutes.MIN_MENTIONS,
) -> DataFrame:
    """Find skills that appear in similar postings but rarely co-occur."""
    vacancies = ensure_min_partitions(read_input(spark, data_dir, "vacancies"))
    return substitutes.find_substitute_skills(vacancies, top, min_mentions)
