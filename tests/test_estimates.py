import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from jobtide.plans import crawl, market, skills, sql
from tests.support import (
    get_final_plan,
    make_page_response,
    load_reference_vacancies,
    rows,
    run_sql,
    make_vacancy,
)


def _assert_close_counts(pairs):
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 3) for estimate, exact in pairs
    )
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)
    close_count = sum(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    )
    assert close_count >= 0.95 * len(pairs)


def _assert_skill_report(report_df, data_dir):
    records = load_reference_vacancies(data_dir)
    denominator = sum(record["key_skills"] is not None for record in records)
    mentions = Counter(name for record in records for name in record["mentions"])
    exact_pct = {name: count / denominator * 100 for name, count in mentions.items()}

    ranked = rows(report_df)
    reported_pct = {keyword: count for _, keyword, count in ranked}
    assert [row[0] for row in ranked] == list(range(1, min(50, len(exact_pct)) + 1))
    assert list(reported_pct) == sorted(
        reported_pct, key=lambda name: (-reported_pct[name], name)
    )
    assert all(
        abs(count - exact_pct[name]) <= 0.25 for name, count in reported_pct.items()
    )
    cutoff_pct = min((exact_pct[name] for name in reported_pct), default=0)
    assert all(
        exact_pct[name] <= cutoff_pct + 0.5
        for name in exact_pct.keys() - reported_pct.keys()
    )


def test_approx_skill_report_is_within_error_bounds(spark, any_dir):
    _assert_skill_report(skills.approx_skill_report(spark, any_dir), any_dir)


@pytest.mark.parametrize(("count", "length"), [(20_000, 1), (5000, 50)])
def test_top_k_sketch_is_within_error_bounds_for_flat_distribution(
    spark, tables, count, length
):
    def make_skills(vacancy_id):
        return [f"own {vacancy_id}.{i}" for i in range(length)] + ["Go"] * (
            vacancy_id % 9 == 0
        )

    data_dir = tables(vacancies=[make_vacancy(i, make_skills(i)) for i in range(count)])
    report_df = skills.approx_skill_report(spark, data_dir)
    assert "approx_top_k" in get_final_plan(report_df)
    _assert_skill_report(report_df, data_dir)


@pytest.mark.parametrize("data", ["large_dir", "odd_dir", "empty_dir"])
def test_approx_employers_per_skill_is_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mentions, employers = Counter(), defaultdict(set)
    for record in load_reference_vacancies(data_dir):
        mentions.update(record["mentions"])
        for name in record["skills"]:
            employers[name].add(record["employer_id"])

    result = rows(skills.approx_employers_per_skill(spark, data_dir))
    assert [row[:2] for row in result] == sorted(mentions.items())
    _assert_close_counts(
        [(count, len(employers[name] - {None})) for name, _, count in result]
    )


@pytest.mark.parametrize("data", ["large_dir", "odd_dir", "empty_dir"])
def test_approx_salary_quantiles_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for record in load_reference_vacancies(data_dir):
        if None not in (record["pay"], record["currency"], record["level"]):
            groups[record["level"], record["currency"]].append(record["pay"])

    result = rows(market.approx_salary_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(salaries)) for key, salaries in groups.items()
    )
    for level, currency, count, *estimates in result:
        salaries = sorted(groups[level, currency])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            lower = salaries[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper = salaries[min(math.ceil((quantile + 0.01) * count) + 1, count) - 1]
            assert lower <= estimate <= upper or estimate == pytest.approx(
                upper, rel=1e-15
            )


def _assert_monthly_reach(spark, data_dir):
    ids_by_keyword_day = defaultdict(set)
    for hit in run_sql(data_dir, sql.build_statement("shared/hits")).to_pylist():
        ids_by_keyword_day[hit["keyword"], hit["date_from"]].add(hit["id"])
    expected = defaultdict(list)
    for as_of in pd.date_range("2024-01-01", "2024-03-31"):
        first_day = (as_of - pd.DateOffset(months=1)).date()
        for (keyword, day), ids in ids_by_keyword_day.items():
            if first_day <= day < as_of.date():
                expected[keyword, as_of.date()].append(ids)

    result = rows(crawl.approx_monthly_reach(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(ids)) for key, ids in expected.items()
    )
    _assert_close_counts(
        [(row[3], len(set().union(*expected[row[:2]]))) for row in result]
    )


def test_monthly_reach_is_within_error_bounds(spark, any_dir):
    _assert_monthly_reach(spark, any_dir)


def test_monthly_reach_deduplicates_vacancies_across_high_volume_days(spark, tables):
    first_day = date(2023, 11, 25)
    responses = [
        make_page_response(
            day,
            5,
            list(range(100 * day, 100 * day + 1500)),
            date_from=first_day + timedelta(day),
        )
        for day in range(0, 135, 3)
    ]
    _assert_monthly_reach(spark, tables(raw_pages=responses * 2))
