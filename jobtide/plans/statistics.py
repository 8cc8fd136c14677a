"""Jobs that compute, store and report the skill, schedule and experience statistics.

With ``strict``, an unnamed label fails the job and nothing is written.
"""

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtide.core.parallel import map_concurrently
from jobtide.core.scratch import materialize
from jobtide.operators import quality, reports, statistics
from jobtide.operators.reports import REPORT_SIZE, stack_statistics
from jobtide.operators.statistics import (
    EXPERIENCE,
    SCHEDULE,
    SKILL,
    STATISTIC_NAMES,
    STATISTICS,
    Statistic,
)
from jobtide.sources.documents import (
    decode_statistic_documents,
    encode_statistic_documents,
)
from jobtide.sources.inputs import read_input
from jobtide.warehouse import Warehouse


def _calculate_statistic(
    warehouse: Warehouse, data_dir: str, statistic: Statistic, strict: bool
) -> DataFrame:
    vacancies = read_input(warehouse.spark, data_dir, "vacancies")
    return warehouse.calculate(vacancies, [statistic], strict)[statistic]


def _generate_report(
    warehouse: Warehouse, data_dir: str, statistic: Statistic, top: int, strict: bool
) -> DataFrame:
    vacancies = read_input(warehouse.spark, data_dir, "vacancies")
    return warehouse.generate_reports(vacancies, [statistic], top, strict)[statistic]


def calculate_skill_stat(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute and store each skill's mentions per 100 vacancies that have a skill list."""
    return _calculate_statistic(Warehouse(spark, out_dir), data_dir, SKILL, strict)


def calculate_schedule_stat(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute and store the number of vacancies per work schedule."""
    return _calculate_statistic(Warehouse(spark, out_dir), data_dir, SCHEDULE, strict)


def calculate_experience_stat(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute and store the number of vacancies per experience level."""
    return _calculate_statistic(Warehouse(spark, out_dir), data_dir, EXPERIENCE, strict)


def calculate_named_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    names: Sequence[str] = STATISTIC_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Compute and store the named statistics in one scan. Unknown names fail before any write."""
    requested_stats = statistics.get_statistics_by_name(names)
    vacancies = read_input(spark, data_dir, "vacancies")
    return stack_statistics(
        Warehouse(spark, out_dir).calculate(vacancies, requested_stats, strict)
    )


def generate_skill_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    top: int = REPORT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Recompute and store the skill statistic, then export the most in-demand skills."""
    return _generate_report(Warehouse(spark, out_dir), data_dir, SKILL, top, strict)


def generate_schedule_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    top: int = REPORT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Recompute and store the schedule statistic, then export the most common schedules."""
    return _generate_report(Warehouse(spark, out_dir), data_dir, SCHEDULE, top, strict)


def generate_experience_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    top: int = REPORT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Recompute and store the experience statistic, then export the most common levels."""
    return _generate_report(
        Warehouse(spark, out_dir), data_dir, EXPERIENCE, top, strict
    )


def strict_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    top: int = REPORT_SIZE,
) -> DataFrame:
    """Run strict reports on all vacancies, quarantine invalid rows and rerun on the valid ones.

    A failed report is returned as a single row with rank 0 and the ``bad_vacancies`` count.
    """
    warehouse = Warehouse(spark, out_dir)
    vacancies = read_input(spark, data_dir, "vacancies")

    def try_generate_report(df: DataFrame, statistic: Statistic) -> DataFrame:
        try:
            report_df = warehouse.generate_reports(df, [statistic], top, strict=True)[
                statistic
            ]
        except (PySparkException, Py4JJavaError) as error:
            if quality.UNNAMED_LABEL_MESSAGE not in str(error):
                raise
            return quality.build_failed_report(df, statistic.field)
        return report_df.withColumn("bad_vacancies", lit(0).cast("long"))

    def run_reports(run_name: str, df: DataFrame) -> DataFrame:
        results = stack_statistics(
            map_concurrently(spark, STATISTICS, partial(try_generate_report, df))
        )
        return results.select(lit(run_name).alias("run"), "*")

    unfiltered_reports = run_reports("all", vacancies)
    warehouse.mislabelled_vacancies.replace(
        vacancies.filter(quality.has_unnamed_label())
    )
    return unfiltered_reports.unionByName(
        run_reports("clean", vacancies.filter(~quality.has_unnamed_label()))
    )


def stat_documents_roundtrip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the statistics as documents with string counts, and read them back as typed rows."""
    warehouse = Warehouse(spark, out_dir)
    counts = materialize(statistics.tally(read_input(spark, data_dir, "vacancies")))

    def write_and_read_back(statistic: Statistic) -> DataFrame:
        encoded_df = encode_statistic_documents(
            statistics.extract_statistic(counts, statistic)
        )
        stored_df = warehouse.statistic_documents(statistic).replace(encoded_df)
        return decode_statistic_documents(stored_df, statistic.count_type)

    return stack_statistics(map_concurrently(spark, STATISTICS, write_and_read_back))


def report_slice_shares(
    spark: SparkSession, data_dir: str, *, top: int = REPORT_SIZE
) -> DataFrame:
    """Compute the pie-chart percentages for the schedule and experience reports."""
    return reports.compute_pie_shares(read_input(spark, data_dir, "vacancies"), top)


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the skill lists into one row per mention."""
    return statistics.explode_skill_mentions(read_input(spark, data_dir, "vacancies"))


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancies with each field populated, which is each statistic's sample size."""
    return quality.compute_field_completeness(read_input(spark, data_dir, "vacancies"))


def strict_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vacancies whose unnamed labels would fail a strict run."""
    return quality.find_unnamed_labels(read_input(spark, data_dir, "vacancies"))
