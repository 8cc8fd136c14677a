"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import least, lit

from jobtide.cli import jobs
from jobtide.core.keyed import join_lookup, get_latest_records
from jobtide.operators.reports import report
from jobtide.operators.skill_network import build_skill_edges, count_vacancies_per_skill
from jobtide.operators.statistics import SCHEDULE, SKILL, compute_statistic
from jobtide.sources.inputs import read_input
from tests.support import get_final_plan, rows


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_label_report_prunes_nested_fields_and_avoids_global_sort(spark, sample_dir):
    vacancies = read_input(spark, sample_dir, "vacancies")
    plan = get_final_plan(report(compute_statistic(vacancies, SCHEDULE)))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<schedule:struct<name:string>>"
    ]
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


def test_skill_counts_and_denominator_share_one_scan(spark, sample_dir):
    vacancies = read_input(spark, sample_dir, "vacancies")
    plan = get_final_plan(compute_statistic(vacancies, SKILL))
    assert "ReusedExchange" in plan and "description" not in plan


def test_trailing_month_filter_is_pushed_down(spark, sample_dir):
    plan = get_final_plan(jobs()["trailing_month_vacancies"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(created_at,2024-02-29), LessThan(created_at,2024-03-31)"
        in plan
    )


def test_saved_search_date_range_is_pushed_down(spark, tables, monkeypatch):
    monkeypatch.setattr("jobtide.operators.reports.materialize", lambda df: df)
    days = [date(2024, 2, 10), date(2024, 3, 31)]
    searches = [
        {"search_id": n, "keyword": "cook", "as_of": day} for n, day in enumerate(days)
    ]
    matches = jobs()["match_saved_searches"](spark, tables(searches=searches))
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert (
        "GreaterThanOrEqual(created_at,2024-01-10), LessThan(created_at,2024-03-31)"
        in plan
    )


def test_ineligible_skills_are_filtered_before_counting_pairs(spark, sample_dir):
    vacancies = read_input(spark, sample_dir, "vacancies")
    plan = get_final_plan(
        build_skill_edges(vacancies, count_vacancies_per_skill(vacancies), 3, 0.25)
    )
    top_down_pattern = r"partial_sum\(copies.*Filter [^\n]*>= 0.25.*posexplode\(left.*Filter [^\n]*>= 3"
    assert re.search(top_down_pattern, plan, re.DOTALL)


@pytest.mark.parametrize(
    ("name", "inputs"),
    [
        ("accepted_pages", 1),
        ("detail_requests", 1),
        ("parse_vacancy_details", 1),
        ("reload_diff", 1),
        ("skill_report_per_keyword", 2),
    ],
)
def test_responses_are_parsed_once(spark, sample_dir, name, inputs):
    assert get_final_plan(jobs()[name](spark, sample_dir)).count("from_json") == inputs


def test_get_latest_records_drops_rows_before_shuffle(spark, sample_dir):
    plan = get_final_plan(
        get_latest_records(read_input(spark, sample_dir, "vacancy_updates"), ["id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_splits_hot_key_when_lookup_cannot_be_broadcast(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts = spark.range(0, 100_000, 1, 8).withColumn("key", least("id", lit(2000)))
    joined = join_lookup(facts, facts.groupBy("key").count(), ["key"], how)
    result = joined.groupBy("key").max(*joined.drop("key").columns)
    assert "skew=true" in get_final_plan(result)
    assert [row[:2] for row in rows(result)[-2:]] == [(1999, 1999), (2000, 99_999)]
