"""Streaming jobs that maintain vacancy tables and emit keyword alerts."""

from pyspark.sql import DataFrame

from jobtide.core.keyed import get_latest_records
from jobtide.core.scratch import cached
from jobtide.operators.merging import (
    with_null_seq,
    filter_updates_with_id,
    filter_updates_without_id,
)
from jobtide.operators.search import KeywordMatcher
from jobtide.schemas import INPUT_TABLES, LONG, SAVED_VACANCY, STRING, build_struct
from jobtide.sources.responses import decode_details, select_rejected, select_usable
from jobtide.streaming.batch_table import UPSERT_BY_ID, make_upsert_merge
from jobtide.streaming.job import StreamJob
from jobtide.streaming.state import deduplicate_stream
from jobtide.warehouse import REJECTED_DETAIL, Warehouse

UPSERT_BY_SEQ = make_upsert_merge(["seq"], "batch")


class DetailLoad(StreamJob):
    """Upserts incoming detail responses into a vacancy table and quarantines rejected ones."""

    name = "detail_load"
    inputs = ("raw_details",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.vacancies = self.table("vacancies", SAVED_VACANCY, UPSERT_BY_ID)
        self.quarantine = self.table(
            "quarantine", build_struct(REJECTED_DETAIL, batch=LONG), UPSERT_BY_SEQ
        )

    def transform(self, raw_details: DataFrame) -> DataFrame:
        return decode_details(raw_details)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.add(select_rejected(batch_df), batch_id)
            self.vacancies.add(
                get_latest_records(select_usable(batch_df), ["id"]), batch_id
            )

    def result(self) -> DataFrame:
        return self.vacancies.read()


class VacancyUpsert(StreamJob):
    """Upserts full-record updates into a table seeded with ``initial``.

    The record with the highest ``seq`` per ID is kept, regardless of batch order. Updates without
    an ID are quarantined.
    """

    name = "vacancy_upsert"
    inputs = ("vacancy_updates",)

    def __init__(self, warehouse: Warehouse, initial: DataFrame):
        super().__init__(warehouse)
        quarantine_schema = build_struct(INPUT_TABLES["vacancy_updates"], batch=LONG)
        self.quarantine = self.table("quarantine", quarantine_schema, UPSERT_BY_SEQ)
        self.vacancies = self.table("vacancies", SAVED_VACANCY, UPSERT_BY_ID)
        self.vacancies.seed(with_null_seq(initial))

    def transform(self, updates: DataFrame) -> DataFrame:
        return updates

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(filter_updates_without_id(batch_df), batch_id)
        self.vacancies.add(
            get_latest_records(filter_updates_with_id(batch_df), ["id"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.vacancies.read()


class KeywordAlerts(StreamJob):
    """Appends one alert per saved keyword and vacancy, on the first matching update."""

    name = "keyword_alerts"
    inputs = ("vacancy_updates",)

    def __init__(self, warehouse: Warehouse, searches: DataFrame):
        super().__init__(warehouse)
        self.watch = KeywordMatcher(searches)
        self.alerts = self.table("alerts", build_struct(keyword=STRING, id=LONG))

    def transform(self, updates: DataFrame) -> DataFrame:
        return deduplicate_stream(self.watch.matches(filter_updates_with_id(updates)))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
