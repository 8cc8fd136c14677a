"""Jobs that analyze skill demand by area, experience level, time, spelling and co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.operators import sketches, skill_network, skills, trends
from jobtide.operators.reports import REPORT_SIZE, build_skill_reports
from jobtide.operators.statistics import count_skill_mentions
from jobtide.plans.defaults import QUARTER_END, QUARTER_START
from jobtide.sources.inputs import read_input
from jobtide.warehouse import Warehouse


def skill_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill statistic per word, aggregating phrases that share a word."""
    return skills.compute_word_shares(read_input(spark, data_dir, "vacancies"))


def folded_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill statistic after normalizing case and whitespace."""
    return skills.compute_normalized_shares(read_input(spark, data_dir, "vacancies"))


def skill_report_by_area(
    spark: SparkSession, data_dir: str, *, top: int = REPORT_SIZE
) -> DataFrame:
    """Report the most in-demand skills in each area."""
    vacancies = read_input(spark, data_dir, "vacancies").withColumn(
        "area_id", col("area.id")
    )
    mention_counts = count_skill_mentions(
        vacancies.dropna(subset="area_id"), ["area_id"]
    )
    return build_skill_reports(mention_counts, ["area_id"], top)


def skill_share_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each skill's share per experience level with its overall share."""
    return skills.compute_shares_by_experience(read_input(spark, data_dir, "vacancies"))


def skills_in_descriptions(
    spark: SparkSession, data_dir: str, *, min_listed: int = skills.MIN_LISTED
) -> DataFrame:
    """Count skills found in a description but not in its skill list, which the statistic misses."""
    return skills.count_described_skills(
        read_input(spark, data_dir, "vacancies"), min_listed
    )


def rolling_month_skill_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_as_of: date = QUARTER_START,
    last_as_of: date = QUARTER_END,
    top: int = REPORT_SIZE,
) -> DataFrame:
    """Write the trailing-month skill report for each date in a range, preserving other dates."""
    vacancies = read_input(spark, data_dir, "vacancies")
    dates = trends.build_report_calendar(spark, first_as_of, last_as_of)
    table = Warehouse(spark, out_dir).monthly_skill_reports
    table.replace(
        trends.build_rolling_skill_reports(vacancies, first_as_of, last_as_of, top),
        dates,
    )
    return table.read().filter(col("as_of").between(first_as_of, last_as_of))


def skill_movers(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 3, 15)
) -> DataFrame:
    """Compare two consecutive months to find rising, falling, new and vanished skills."""
    return trends.compare_monthly_skill_shares(
        read_input(spark, data_dir, "vacancies"), as_of
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring skill pairs and compute their lift."""
    return skill_network.compute_skill_pairs(read_input(spark, data_dir, "vacancies"))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by their centrality in the co-occurrence graph."""
    return skill_network.compute_skill_centrality(
        read_input(spark, data_dir, "vacancies")
    )


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills into connected components of strongly co-occurring pairs."""
    return skill_network.cluster_skills(read_input(spark, data_dir, "vacancies"))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of skills across vacancies."""
    return skill_network.find_frequent_skill_sets(
        read_input(spark, data_dir, "vacancies")
    )


def approx_skill_report(
    spark: SparkSession, data_dir: str, *, top: int = REPORT_SIZE
) -> DataFrame:
    """Estimate the skill report with bounded error, for high-cardinality skill names."""
    return sketches.estimate_skill_report(read_input(spark, data_dir, "vacancies"), top)


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, to distinguish broad demand from mass posting."""
    return sketches.estimate_employers_per_skill(
        read_input(spark, data_dir, "vacancies")
    )
