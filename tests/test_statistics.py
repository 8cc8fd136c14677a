from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from jobtide.operators.statistics import EXPERIENCE, SCHEDULE, SKILL, STATISTICS
from jobtide.plans import skills, statistics
from jobtide.warehouse import Warehouse
from tests.support import read_json_lines, rows, make_vacancy

SAMPLE_VACANCIES = [
    make_vacancy(1, ["Java", "SQL"], schedule="Full day", experience="1-3 years"),
    make_vacancy(
        2, ["Java", "Java", "Spring Boot"], schedule="Full day", experience="3-6 years"
    ),
    make_vacancy(3, ["java", "SQL"], schedule="Remote", experience="1-3 years"),
    make_vacancy(4, [], experience="Нет опыта"),
    make_vacancy(5, None, schedule="Remote"),
    make_vacancy(
        6,
        ["Java", "SQL "],
        schedule={"id": "x", "name": "Full day"},
        experience="1-3 years",
    ),
    make_vacancy(7, ["Spring"], schedule="Shift", experience="3-6 years"),
    make_vacancy(8),
]


def test_skill_report_divides_mentions_by_vacancies_with_non_null_skills(spark, tables):
    report = statistics.generate_skill_report(spark, tables(vacancies=SAMPLE_VACANCIES))
    assert [tuple(row) for row in report.collect()] == [
        (1, "Java", 66.66666666666666),
        (2, "SQL", 33.33333333333333),
        (3, "SQL ", 16.666666666666664),
        (4, "Spring", 16.666666666666664),
        (5, "Spring Boot", 16.666666666666664),
        (6, "java", 16.666666666666664),
    ]


def test_label_reports_group_by_name_and_not_by_id(spark, tables):
    data_dir = tables(vacancies=SAMPLE_VACANCIES)
    assert rows(statistics.generate_schedule_report(spark, data_dir)) == [
        (1, "Full day", 3),
        (2, "Remote", 2),
        (3, "Shift", 1),
    ]
    assert rows(statistics.generate_experience_report(spark, data_dir)) == [
        (1, "1-3 years", 3),
        (2, "3-6 years", 2),
        (3, "Нет опыта", 1),
    ]


def test_slice_shares_are_normalized_over_top_n_rows(spark, tables):
    slices = statistics.report_slice_shares(
        spark, tables(vacancies=SAMPLE_VACANCIES), top=2
    )
    assert rows(slices.filter(slices["stat"] == SCHEDULE.name), "keyword", "slice") == [
        ("Full day", 60.0),
        ("Remote", 40.0),
    ]


def test_skill_word_share_aggregates_tokens_across_phrases(spark, tables):
    shares = dict(
        rows(skills.skill_word_share(spark, tables(vacancies=SAMPLE_VACANCIES)))
    )
    assert (shares["SQL"], shares["Spring"]) == (50.0, 33.33333333333333)


def test_duplicate_skill_share_can_exceed_100_percent(spark, tables):
    data_dir = tables(vacancies=[make_vacancy(1, ["Go", None, "Go"])])
    assert rows(statistics.calculate_skill_stat(spark, data_dir)) == [("Go", 200.0)]


def test_report_exports_top_n_and_stores_full_statistic(spark, tables, out_dir):
    names = [f"s{i:02d}" for i in range(60)]
    data_dir = tables(
        vacancies=[make_vacancy(1, names[::-1]), make_vacancy(2, ["s59"])]
    )
    statistics.generate_skill_report(spark, data_dir, out_dir=out_dir)

    warehouse = Warehouse(spark, out_dir)
    assert warehouse.statistic(SKILL).read().count() == 60
    assert read_json_lines(warehouse.report(SKILL).current_path()) == [
        {"keyword": "s59", "count": 100.0},
        *[{"keyword": name, "count": 50.0} for name in names[:49]],
    ]


def test_skill_can_rank_first_monthly_without_ranking_first_daily(spark, tables):
    vacancies = [
        make_vacancy(
            day, ["Steady", *[f"Trend {day}"] * 4], created_at=f"2024-01-0{day}"
        )
        for day in range(1, 6)
    ]
    period = {"first_as_of": date(2024, 1, 4), "last_as_of": date(2024, 1, 6)}
    reports = skills.rolling_month_skill_reports(
        spark, tables(vacancies=vacancies), top=1, **period
    )
    assert rows(reports, "as_of", "skill", "mentions") == [
        (date(2024, 1, 4), "Trend 1", 4),
        (date(2024, 1, 5), "Steady", 4),
        (date(2024, 1, 6), "Steady", 5),
    ]


def test_empty_input_replaces_old_results(spark, tables, empty_dir, out_dir):
    statistics.calculate_named_stats(
        spark, tables(vacancies=SAMPLE_VACANCIES), out_dir=out_dir
    )
    statistics.calculate_named_stats(spark, empty_dir, out_dir=out_dir)
    for statistic in STATISTICS:
        assert Warehouse(spark, out_dir).statistic(statistic).read().isEmpty()


def test_stores_only_requested_statistics_without_duplicates(spark, tables, out_dir):
    names = [SCHEDULE.name, SKILL.name, SCHEDULE.name]
    result = statistics.calculate_named_stats(
        spark, tables(vacancies=SAMPLE_VACANCIES), out_dir=out_dir, names=names
    )
    assert result.count() == 3 + 6

    warehouse = Warehouse(spark, out_dir)
    assert warehouse.statistic(EXPERIENCE).current_path() is None
    stored = spark.read.parquet(warehouse.statistic(SCHEDULE).current_path())
    assert stored.dtypes == [("keyword", "string"), ("count", "bigint")]


def test_unknown_statistic_fails_before_any_write(spark, empty_dir, out_dir):
    names = [SKILL.name, "salaryWordCount"]
    with pytest.raises(ValueError, match="salaryWordCount"):
        statistics.calculate_named_stats(spark, empty_dir, out_dir=out_dir, names=names)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(
    ("record", "failing"),
    [
        (make_vacancy(9, ["Go", None]), SKILL),
        ({"id": 9, "key_skills": [None]}, SKILL),
        (make_vacancy(9, schedule={"id": "s"}), SCHEDULE),
        (make_vacancy(9, experience={}), EXPERIENCE),
    ],
)
def test_strict_mode_fails_only_for_fields_flagged_by_label_check(
    spark, tables, out_dir, record, failing
):
    data_dir = tables(vacancies=[*SAMPLE_VACANCIES, record])
    assert rows(statistics.strict_label_check(spark, data_dir), "id", "field") == [
        (9, failing.field)
    ]

    def run_strict(requested):
        names = [stat.name for stat in requested]
        statistics.calculate_named_stats(
            spark, data_dir, out_dir=out_dir, names=names, strict=True
        )

    for requested in ([failing], STATISTICS):
        with pytest.raises(
            PySparkException, match="vacancy 9 has a label without a name"
        ):
            run_strict(requested)
    assert not any(
        Warehouse(spark, out_dir).statistic(stat).current_path() for stat in STATISTICS
    )
    run_strict([stat for stat in STATISTICS if stat != failing])


def test_failed_strict_report_commits_no_output(spark, tables, out_dir):
    data_dir = tables(vacancies=[make_vacancy(1, ["Go", None])])
    with pytest.raises(PySparkException, match="vacancy 1 has a label without a name"):
        statistics.generate_skill_report(spark, data_dir, out_dir=out_dir, strict=True)
    assert not list(Path(out_dir).rglob("_SUCCESS"))


def test_invalid_label_fails_only_affected_report_and_clean_run_passes(
    spark, tables, out_dir
):
    vacancies = [
        make_vacancy(1, ["Go", None, None], schedule="Shift"),
        make_vacancy(2, [""], schedule="Shift"),
    ]
    assert rows(
        statistics.strict_reports(spark, tables(vacancies=vacancies), out_dir=out_dir)
    ) == [
        ("all", "scheduleWordCount", 1, "Shift", 2.0, 0),
        ("all", "skillWordCount", 0, None, None, 1),
        ("clean", "scheduleWordCount", 1, "Shift", 1.0, 0),
        ("clean", "skillWordCount", 1, "", 100.0, 0),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert rows(warehouse.mislabelled_vacancies.read(), "id") == [(1,)]
    assert read_json_lines(warehouse.report(SKILL).current_path()) == [
        {"keyword": "", "count": 100.0}
    ]
