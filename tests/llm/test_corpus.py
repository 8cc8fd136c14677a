import inspect

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from jobtide.cli import build_parser
from jobtide.llm import corpus as steps
from jobtide.llm import queries
from tests.llm.support import get_executed_plan

JOBS = [
    job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, corpus, job):
    assert job(spark, corpus()).collect() == []


def test_cli_help_lists_all_jobs():
    help_text = build_parser([queries]).format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_prefix_sums_handle_skewed_keys(spark):
    df = spark.range(1000).select("id", (col("id") < 900).alias("hot"))
    result_df = steps.with_prefix_sums(df, ["hot", "id"], before=col("id"), nth=lit(1))
    ordered_ids = [*range(900, 1000), *range(900)]
    expected = [
        (i, row_id, sum(ordered_ids[:i])) for i, row_id in enumerate(ordered_ids)
    ]
    assert (
        sorted(map(tuple, result_df.select("nth", "id", "before").collect()))
        == expected
    )


@pytest.mark.parametrize("count", [0, 7, 50_000])
def test_sample_by_id_selects_rows_with_lowest_hashes(spark, count):
    df = spark.range(count).toDF("doc_id")
    expected = df.orderBy(xxhash64("doc_id")).head(20)
    assert steps.sample_by_id(df, 20).collect() == expected


def test_filter_by_ids_skips_broadcast_above_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(steps, "MAX_BROADCAST_IDS", 5)
    for num_ids in (5, 6):
        df, ids_df = (spark.range(size).toDF("doc_id") for size in (10, num_ids))
        filtered_df = steps.filter_by_ids(df, ids_df, "anti")
        assert filtered_df.count() == 10 - num_ids and (
            "Broadcast" in get_executed_plan(filtered_df)
        ) == (num_ids == 5)
