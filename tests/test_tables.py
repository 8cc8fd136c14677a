from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, day

from jobtide.core.scratch import materialize, get_shared_dir
from jobtide.operators.statistics import SCHEDULE
from jobtide.plans.skills import rolling_month_skill_reports
from jobtide.schemas import LONG, build_struct
from jobtide.sources.tables import Table
from jobtide.warehouse import Warehouse
from tests.support import rows, make_vacancy


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, build_struct(id=LONG))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_by_rows_derived_from_it(spark, table):
    previous_df = table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert rows(table.read()) == [(10,), (11,)]
    assert rows(previous_df) == [(0,), (1,)]
    assert rows(spark.read.parquet(*table.obsolete_paths())) == rows(previous_df)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert rows(table.read()) == [(0,)]


def test_replace_preserves_unrelated_files(spark, table):
    unrelated_file = Path(table.path) / "note.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert unrelated_file.exists() and table.read().count() == 2


def test_rerunning_one_date_replaces_only_its_partition(spark, tables, out_dir):
    def run_reports(skills, first_day, last_day):
        data_dir = tables(vacancies=[make_vacancy(1, skills, created_at="2024-01-01")])
        period = {
            "first_as_of": date(2024, 1, first_day),
            "last_as_of": date(2024, 1, last_day),
        }
        rolling_month_skill_reports(spark, data_dir, out_dir=out_dir, **period)

    run_reports(["Go"], 2, 5)
    run_reports(["Rust"], 3, 3)
    run_reports([], 4, 4)
    reports_table = Warehouse(spark, out_dir).monthly_skill_reports
    assert rows(reports_table.read(), day("as_of"), "skill") == [
        (2, "Go"),
        (3, "Rust"),
        (5, "Go"),
    ]
    assert rows(reports_table.read(date(2024, 1, 3)), "skill") == [("Rust",)]
    assert reports_table.obsolete_paths() == []

    run_reports(["Zig"], 3, 3)
    _, obsolete_data_path = reports_table.obsolete_paths()
    assert rows(spark.read.parquet(obsolete_data_path), "skill") == [("Rust",)]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_dir(session) == get_shared_dir(session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work"}
    )
    assert get_shared_dir(configured_session) == "hdfs:/work"


def test_report_round_trips_very_long_keyword(spark, out_dir):
    length = 20_000_001
    long_keyword_df = spark.range(1).selectExpr(
        f"repeat(id, {length}) AS keyword", "id AS count"
    )
    stored = Warehouse(spark, out_dir).report(SCHEDULE).replace(long_keyword_df)
    assert rows(stored.selectExpr("length(keyword)")) == [(length,)]
