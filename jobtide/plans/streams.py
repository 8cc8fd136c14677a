"""Jobs that run a stream until all available input is processed, then return its result.

With ``landing_dir``, a job processes the files added to ``<landing_dir>/<table>`` since its last
run with the same ``out_dir``. Without it, the job is backfilled by copying the saved input table
in several batches (deliveries), with a stop and restart after each. To backfill a large table
without copying it, set ``landing_dir`` to ``data_dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobtide.core.keyed import union_all
from jobtide.functions.dates import utc_day
from jobtide.functions.fields import flat_content_columns
from jobtide.operators.reports import REPORT_SIZE, report, stack_statistics
from jobtide.sources.inputs import read_input
from jobtide.streaming.crawl import (
    CrawlSessions,
    FetchHealth,
    HitsWithDetails,
    PagingProgress,
)
from jobtide.streaming.job import StreamJob
from jobtide.streaming.replay import replay
from jobtide.streaming.statistics import LabelCounts, SkillReport, WeeklyDemand
from jobtide.streaming.vacancies import DetailLoad, KeywordAlerts, VacancyUpsert
from jobtide.warehouse import Warehouse

Folder = str | None

OVERVIEW_COLUMNS = (
    "name",
    "salary_from",
    "experience_name",
    "schedule_name",
    "skill_count",
    "skills",
    "employer_id",
    "created_at",
)


def _run_stream_job(job: StreamJob, data_dir: str, landing_dir: Folder) -> DataFrame:
    if landing_dir is None:
        return replay(job, data_dir)
    job.start(landing_dir).awaitTermination()
    return job.result()


def load_incrementally(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Incrementally load detail responses into a vacancy table as their files arrive.

    Other jobs can read vacancies from ``out_dir`` during the load and see only committed batches.
    """
    vacancies = _run_stream_job(
        DetailLoad(Warehouse(spark, out_dir)), data_dir, landing_dir
    )
    return vacancies.select("id", "seq", *flat_content_columns())


def reports_during_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    second_from: date = date(2024, 2, 1),
    third_from: date = date(2024, 3, 1),
    top: int = REPORT_SIZE,
) -> DataFrame:
    """Load detail responses in three deliveries split by fetch date, and report after each one.

    The reports read the stream's output table. A rerun with the same ``out_dir`` keeps a
    delivery's existing reports unless it has loaded new data by that point.
    """
    warehouse = Warehouse(spark, out_dir)
    job = DetailLoad(warehouse)
    initial_path = job.vacancies.current_path()
    fetch_date = utc_day(col("fetched_at"))
    assigned_delivery = (
        when(fetch_date < second_from, 1).when(fetch_date < third_from, 2).otherwise(3)
    )

    def load_and_report(delivery: int) -> DataFrame:
        replay(job, data_dir, deliveries=1, only=assigned_delivery == delivery)
        report_table = warehouse.delivery_reports(delivery)
        if (
            report_table.current_path() is None
            or job.vacancies.current_path() != initial_path
        ):
            exported_reports = warehouse.generate_reports(job.result(), top=top)
            # Reuse the exported top-N rows to avoid scanning and ranking each full statistic again.
            top_rows = {
                stat: report(warehouse.report(stat).read(), top)
                for stat in exported_reports
            }
            report_table.replace(stack_statistics(top_rows))
        return report_table.read().select(lit(delivery).alias("delivery"), "*")

    return union_all(map(load_and_report, (1, 2, 3)))


def stream_upsert_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Upsert into the vacancy table, handling late, duplicate and out-of-order updates."""
    job = VacancyUpsert(
        Warehouse(spark, out_dir), read_input(spark, data_dir, "vacancies")
    )
    vacancies = _run_stream_job(job, data_dir, landing_dir)
    return vacancies.select("id", "seq", *flat_content_columns()).select(
        "id", "seq", *OVERVIEW_COLUMNS
    )


def stream_keyword_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Emit one alert per incoming vacancy and matching saved keyword."""
    job = KeywordAlerts(
        Warehouse(spark, out_dir), read_input(spark, data_dir, "searches")
    )
    return _run_stream_job(job, data_dir, landing_dir)


def stream_skill_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Update the skill report as detail responses arrive."""
    return _run_stream_job(
        SkillReport(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_label_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Update the schedule and experience statistics as vacancy labels change."""
    return _run_stream_job(
        LabelCounts(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_weekly_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Aggregate skill demand over seven-day sliding windows by posting date."""
    return _run_stream_job(
        WeeklyDemand(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_paging_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Track pagination progress for each search day as its pages arrive."""
    return _run_stream_job(
        PagingProgress(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_hits_with_details(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Join search hits to detail responses to find hits with no response within ten minutes."""
    return _run_stream_job(
        HitsWithDetails(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Monitor a load with hourly counts of usable, skipped and rejected detail responses."""
    return _run_stream_job(
        FetchHealth(Warehouse(spark, out_dir)), data_dir, landing_dir
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: Folder = None,
    landing_dir: Folder = None,
) -> DataFrame:
    """Sessionize each search's fetches on gaps of over five minutes to detect stalled loads."""
    return _run_stream_job(
        CrawlSessions(Warehouse(spark, out_dir)), data_dir, landing_dir
    )
