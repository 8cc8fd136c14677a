"""Streaming jobs that update statistics incrementally."""

from pyspark.sql import DataFrame

from jobtide.core.scratch import cached
from jobtide.operators.merging import filter_updates_with_id
from jobtide.operators.reports import report
from jobtide.operators.statistics import (
    EXPERIENCE,
    SCHEDULE,
    SKILL,
    Statistic,
    add_tallies,
    extract_statistic,
    tally_change,
)
from jobtide.operators.trends import aggregate_daily_demand, aggregate_weekly_demand
from jobtide.schemas import DATE, LONG, STRING, VACANCY, build_struct
from jobtide.sources.responses import decode_details, select_usable
from jobtide.streaming.batch_table import make_aggregate_merge, make_upsert_merge
from jobtide.streaming.job import StreamJob
from jobtide.streaming.state import track_row_changes
from jobtide.warehouse import TALLY, Warehouse


class RunningStatistics(StreamJob):
    """Maintains ``statistics`` incrementally as vacancies are inserted and updated.

    The state store holds the counted fields of each vacancy. A batch adds the contributions of its
    vacancies to the running counts and retracts those of their previous versions, so unaffected
    vacancies are never recounted.
    """

    statistics: tuple[Statistic, ...]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counted = [
            "id",
            "seq",
            *(statistic.field for statistic in self.statistics),
        ]
        self.tally = self.table("tally", TALLY, make_aggregate_merge(add_tallies))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache first. The old and new rows are read concurrently, so each
            # read would otherwise run the stateful operator for any uncached partitions.
            batch_df.write.format("noop").mode("append").save()
            old_df = filter_updates_with_id(batch_df.select("old.*"))
            new_df = batch_df.select("new.*")
            self.tally.add(tally_change(old_df, new_df, self.statistics), batch_id)
        self.warehouse.store_statistics(self.tally.read(), self.statistics)


class SkillReport(RunningStatistics):
    """Writes the skill statistic and its report after every batch of detail responses."""

    name = "skill_report"
    inputs = ("raw_details",)
    statistics = (SKILL,)

    def transform(self, raw_details: DataFrame) -> DataFrame:
        return track_row_changes(
            select_usable(decode_details(raw_details)).select(*self.counted)
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        super().save(batch_df, batch_id)
        self.warehouse.export_reports(self.statistics)

    def result(self) -> DataFrame:
        return report(extract_statistic(self.tally.read(), SKILL))


class LabelCounts(RunningStatistics):
    """Writes the schedule and experience statistics after every batch of updates."""

    name = "label_counts"
    inputs = ("vacancy_updates",)
    statistics = (SCHEDULE, EXPERIENCE)

    def transform(self, updates: DataFrame) -> DataFrame:
        return track_row_changes(filter_updates_with_id(updates).select(*self.counted))

    def result(self) -> DataFrame:
        return self.tally.read().withColumnRenamed("mentions", "count")


class WeeklyDemand(StreamJob):
    """Counts mentions per day and skill, then aggregates them over sliding seven-day windows."""

    name = "weekly_demand"
    inputs = ("vacancies",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = self.table(
            "days",
            build_struct(day=DATE, skill=STRING, mentions=LONG, batch=LONG),
            make_upsert_merge(["day", "skill"], "batch"),
        )

    def transform(self, vacancies: DataFrame) -> DataFrame:
        return aggregate_daily_demand(vacancies)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return aggregate_weekly_demand(self.days.read())
