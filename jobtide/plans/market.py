"""Jobs that analyze employers, salaries, work schedules and experience levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import employers, labels, reposts, rivals, salaries
from jobtide.plans.defaults import COLLECTION_START, QUARTER_END
from jobtide.sources.inputs import read_input


def schedule_experience_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate work schedules and experience levels, with subtotals and a grand total."""
    return labels.compute_cross_totals(read_input(spark, data_dir, "vacancies"))


def merged_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the schedule and experience statistics with translations and variants merged."""
    return labels.count_by_canonical_label(read_input(spark, data_dir, "vacancies"))


def schedule_counts_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = COLLECTION_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Replay an incremental load to compute the schedule statistic as of each day."""
    updates = read_input(spark, data_dir, "vacancy_updates")
    return labels.build_schedule_timeline(updates, first_day, last_day)


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's hiring: volume, areas, top skill and most frequent schedule."""
    return employers.build_employer_profiles(read_input(spark, data_dir, "vacancies"))


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer accounts linked by name to count vacancies per company."""
    return employers.resolve_employer_groups(read_input(spark, data_dir, "vacancies"))


def repost_chains(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = reposts.MAX_GAP_DAYS
) -> DataFrame:
    """Find vacancies that are reposted under new ids, which inflates the counts."""
    return reposts.find_repost_chains(
        read_input(spark, data_dir, "vacancies"), max_gap_days
    )


def skill_share_without_reposts(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = reposts.MAX_GAP_DAYS
) -> DataFrame:
    """Measure how much reposts distort skill demand by deduplicating each repost chain."""
    return reposts.compute_deduplicated_skill_shares(
        read_input(spark, data_dir, "vacancies"), max_gap_days
    )


def similar_vacancies(
    spark: SparkSession, data_dir: str, *, min_similarity: float = rivals.MIN_SIMILARITY
) -> DataFrame:
    """Match each vacancy to the competing vacancy with the most similar skill set."""
    return rivals.find_similar_vacancies(
        read_input(spark, data_dir, "vacancies"), min_similarity
    )


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, mean and maximum salary per skill and currency."""
    return salaries.summarize_pay_by_skill(read_input(spark, data_dir, "vacancies"))


def suspect_salaries(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = salaries.SALARY_OUTLIER_FACTOR,
) -> DataFrame:
    """List salaries that are likely data entry errors and would distort the salary statistics."""
    return salaries.find_suspect_salaries(
        read_input(spark, data_dir, "vacancies"), factor
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per experience level and currency."""
    return salaries.estimate_pay_quantiles(read_input(spark, data_dir, "vacancies"))
