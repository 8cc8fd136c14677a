"""Output tables written by the jobs, all under one root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.core.parallel import map_concurrently
from jobtide.core.scratch import new_scratch_path, materialize
from jobtide.operators.reports import REPORT_SIZE, report
from jobtide.operators.statistics import STATISTICS, Statistic, extract_statistic, tally
from jobtide.schemas import (
    BINARY,
    CONTENT_FIELDS,
    DATE,
    DOUBLE,
    INPUT_TABLES,
    INT,
    LONG,
    SAVED_VACANCY,
    STRING,
    VACANCY,
    build_struct,
)
from jobtide.sources.tables import PartitionedTable, Table

KEYWORD_BUCKETS = 16

DOCUMENT = build_struct(doc=STRING)
TALLY = build_struct(stat=STRING, keyword=STRING, mentions=LONG)
REJECTED_DETAIL = build_struct(seq=LONG, reason=STRING, body=STRING)
REJECTED_LINE = build_struct(line_no=LONG, reason=STRING, doc=STRING)
PAGE_REQUEST = build_struct(
    search_id=LONG, date_from=DATE, keyword=STRING, page=INT, reason=STRING
)
DETAIL_REQUEST = build_struct(id=LONG, hits=LONG, searches=LONG, url=STRING)
REACH_SKETCH = build_struct(keyword=STRING, date_from=DATE, sketch=BINARY)
KEYWORD_VACANCY = build_struct(SAVED_VACANCY, keyword=STRING, searches=LONG)
MONTHLY_REPORT = build_struct(
    as_of=DATE, rank=INT, skill=STRING, mentions=LONG, share=DOUBLE
)
STACKED_REPORTS = build_struct(stat=STRING, rank=INT, keyword=STRING, count=DOUBLE)
VACANCY_VERSION = build_struct(
    build_struct(
        id=LONG,
        version=INT,
        from_seq=LONG,
        to_seq=LONG,
        saves=LONG,
        changed_fields=STRING,
    ),
    **{name: VACANCY[name].dataType for name in CONTENT_FIELDS},
)


class Warehouse:
    """Output tables under ``root``, by default a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)

        self.vacancies = self.table("vacancies", SAVED_VACANCY)
        self.vacancy_history = self.table("vacancy_history", VACANCY_VERSION)
        self.vacancy_documents = self.table("documents/vacancies", DOCUMENT, "text")
        self.vacancies_by_keyword = PartitionedTable(
            spark,
            f"{self.root}/vacancies_by_keyword",
            KEYWORD_VACANCY,
            "keyword",
            KEYWORD_BUCKETS,
        )

        self.rejected_details = self.table("quarantine/details", REJECTED_DETAIL)
        self.rejected_lines = self.table("quarantine/dump_lines", REJECTED_LINE)
        self.rejected_updates = self.table(
            "quarantine/updates", INPUT_TABLES["vacancy_updates"]
        )
        self.mislabelled_vacancies = self.table("quarantine/mislabelled", VACANCY)

        self.outstanding_pages = self.table("outstanding/pages", PAGE_REQUEST)
        self.outstanding_details = self.table("outstanding/details", DETAIL_REQUEST)

        self.reach_sketches = self.table("reach_sketches", REACH_SKETCH)
        self.monthly_skill_reports = PartitionedTable(
            spark, f"{self.root}/monthly_skill_reports", MONTHLY_REPORT, "as_of"
        )

    def table(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> Table:
        """Return the table at path ``name``, relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema, file_format)

    def statistic(self, statistic: Statistic) -> Table:
        """Return the table holding all rows of a statistic."""
        return self.table(f"statistics/{statistic.name}", statistic.schema)

    def statistic_documents(self, statistic: Statistic) -> Table:
        """Return the JSON Lines table for a statistic, with counts encoded as strings."""
        return self.table(f"documents/{statistic.name}", DOCUMENT, "text")

    def report(self, statistic: Statistic) -> Table:
        """Return the JSON Lines table of a statistic's top rows in rank order, with numeric counts."""
        return self.table(f"reports/{statistic.name}", statistic.schema, "json")

    def delivery_reports(self, delivery: int) -> Table:
        """Return the table of all three reports as of one delivery of an incremental load."""
        return self.table(f"reports/delivery_{delivery}", STACKED_REPORTS)

    def current_tally(self) -> Table:
        """Return the counts table for the current vacancy table version. Each version has its own."""
        version = (self.vacancies.current_path() or "input").rpartition("/")[2]
        return self.table(f"tallies/{version}", TALLY)

    def generate_reports(
        self,
        vacancies: DataFrame,
        statistics: Sequence[Statistic] = STATISTICS,
        top: int = REPORT_SIZE,
        strict: bool = False,
    ) -> dict[Statistic, DataFrame]:
        """Compute and store statistics, then export and return the top rows of each."""
        self.calculate(vacancies, statistics, strict)
        return self.export_reports(statistics, top)

    def calculate(
        self,
        vacancies: DataFrame,
        statistics: Sequence[Statistic] = STATISTICS,
        strict: bool = False,
    ) -> dict[Statistic, DataFrame]:
        """Compute statistics from one scan of ``vacancies``, store them and read them back."""
        counts_df = tally(vacancies, statistics, strict)
        if len(statistics) > 1:
            counts_df = materialize(counts_df)
        return self.store_statistics(counts_df, statistics)

    def store_statistics(
        self, counts_df: DataFrame, statistics: Sequence[Statistic] = STATISTICS
    ) -> dict[Statistic, DataFrame]:
        """Overwrite each statistic with its rows from ``counts_df``, even if there are none."""

        def write_statistic(statistic: Statistic) -> DataFrame:
            return self.statistic(statistic).replace(
                extract_statistic(counts_df, statistic)
            )

        return map_concurrently(self.spark, statistics, write_statistic)

    def export_reports(
        self, statistics: Sequence[Statistic] = STATISTICS, top: int = REPORT_SIZE
    ) -> dict[Statistic, DataFrame]:
        """Rank stored statistics, then export and return the top rows of each."""

        def export_report(statistic: Statistic) -> DataFrame:
            ranked_df = report(self.statistic(statistic).read(), top)
            self.report(statistic).replace(ranked_df)
            return ranked_df

        return map_concurrently(self.spark, statistics, export_report)
