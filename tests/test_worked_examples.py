"""Edge-case tests with expected results calculated by hand from each job's definition.

The malformed response bodies are synthetic.
"""

from datetime import date, datetime, timedelta

from jobtide.plans import crawl, maintenance, market, skills, statistics
from tests.support import (
    DAY,
    make_detail_response,
    make_page_response,
    rows,
    update,
    make_vacancy,
)

WEEK_SECONDS = timedelta(days=7).total_seconds()
URL = "https://api.jobs.example/vacancies"


def test_coverage_and_pending_details_count_only_accepted_pages(spark, tables):
    first_page = make_page_response(
        1, 0, '{"items":[{"id":1},{"id":"2"},{"id":2},{}],"pages":1,"found":9}'
    )
    pages = [
        first_page,
        first_page,
        make_page_response(2, 1, [7]),
        make_page_response(3, 1, [3]),
        make_page_response(4, 2, [4]),
    ]
    pages += [
        make_page_response(5, 0, [2], search_id=2),
        make_page_response(6, 1, [5], search_id=3),
    ]
    details = [
        make_detail_response(1, make_vacancy(1)),
        make_detail_response(2, '{"id":2'),
        make_detail_response(3, make_vacancy(4)),
    ]
    data_dir = tables(raw_pages=pages, raw_details=details)
    assert rows(crawl.crawl_coverage(spark, data_dir)) == [
        (1, "developer", DAY, 3, 2, 9, 3, 1),
        (2, "developer", DAY, 1, 1, None, 1, 0),
        (3, "developer", DAY, 1, 0, None, 0, 0),
    ]
    pending_requests = rows(crawl.resume_detail_requests(spark, data_dir))
    assert pending_requests == [(2, 3, 2, f"{URL}/2"), (3, 1, 1, f"{URL}/3")]


def test_record_is_stale_only_when_older_than_seven_days(spark, tables):
    details = [
        make_detail_response(1, make_vacancy(1)),
        make_detail_response(2, make_vacancy(2), after=-43_200),
        make_detail_response(3, '{"id":2'),
    ]
    data_dir = tables(
        raw_pages=[make_page_response(1, 0, [1, 2, 3], after=WEEK_SECONDS)],
        raw_details=details,
    )
    assert rows(crawl.stale_detail_requests(spark, data_dir)) == [(2, 7.5, f"{URL}/2")]


def test_schema_drift_counts_every_value_in_deduplicated_responses(spark, tables):
    body = '{"id":"7","key_skills":[{"name":null},3,4],"n\\u0065w":{"on":true}}'
    details = [
        make_detail_response(1, body),
        make_detail_response(1, body),
        make_detail_response(2, '{"id":1e999}', after=60),
    ]
    details += [
        make_detail_response(seq, invalid_body)
        for seq, invalid_body in enumerate([None, "[]", "{} x", '{"a":NaN}'], 3)
    ]
    data_dir = tables(
        raw_details=details,
        raw_pages=[make_page_response(1, 0, '{"items":[{"name":"a"}]}')],
    )
    result = crawl.response_schema_drift(spark, data_dir)
    assert rows(result.drop("first_seen", "last_seen")) == [
        ("details", "$", "object", True, 2, 2),
        ("details", "$", "unreadable", True, 4, 4),
        ("details", "$.id", "number", True, 1, 1),
        ("details", "$.id", "string", True, 1, 1),
        ("details", "$.key_skills", "list", True, 1, 1),
        ("details", "$.key_skills[]", "number", True, 2, 1),
        ("details", "$.key_skills[]", "object", True, 1, 1),
        ("details", "$.key_skills[].name", "null", True, 1, 1),
        ("details", "$.new", "object", False, 1, 1),
        ("details", "$.new.on", "boolean", False, 1, 1),
        ("pages", "$", "object", True, 1, 1),
        ("pages", "$.items", "list", True, 1, 1),
        ("pages", "$.items[]", "object", True, 1, 1),
        ("pages", "$.items[].name", "string", False, 1, 1),
    ]
    assert rows(result)[0][-2:] == (
        datetime(2024, 2, 15, 12),
        datetime(2024, 2, 15, 12, 1),
    )


def test_reload_diff_distinguishes_null_from_empty_and_detects_reordered_skills(
    spark, tables
):
    stored = [
        make_vacancy(1, ["a"]),
        make_vacancy(2),
        make_vacancy(3, ["a", "b"], name="x"),
        make_vacancy(4),
    ]
    incoming = [make_vacancy(1), make_vacancy(1, ["a"]), make_vacancy(2, [], area={})]
    incoming += [make_vacancy(3, ["b", "a"], name="X"), make_vacancy(5)]
    data_dir = tables(
        vacancies=stored,
        raw_details=[make_detail_response(*args) for args in enumerate(incoming)],
    )
    assert rows(maintenance.reload_diff(spark, data_dir)) == [
        (1, "same", None),
        (2, "changed", "area,key_skills"),
        (3, "changed", "name,key_skills"),
        (4, "dropped", None),
        (5, "added", None),
    ]


def test_field_presence_counts_empty_values_as_present(spark, tables):
    data_dir = tables(
        vacancies=[make_vacancy(1, [], name="", salary={}), make_vacancy(2, name="x")]
    )
    result = rows(statistics.field_presence(spark, data_dir))
    assert len(result) == 10
    assert [row for row in result if row[1:] != (0, 2, 0.0)] == [
        ("key_skills", 1, 2, 50.0),
        ("name", 2, 2, 100.0),
        ("salary", 1, 2, 50.0),
    ]


def test_folded_skill_share_normalizes_case_and_whitespace_and_drops_blank_names(
    spark, tables
):
    skill_lists = [
        ["ms sql", "MS SQL", "MS SQL"],
        [" Ms\t\N{NO-BREAK SPACE}Sql\n", "ms sql", " "],
    ]
    data_dir = tables(
        vacancies=[
            make_vacancy(*args) for args in enumerate([*skill_lists, [], [], None])
        ]
    )
    assert rows(skills.folded_skill_share(spark, data_dir)) == [
        ("ms sql", "MS SQL", 3, 5, 125.0)
    ]


def test_skill_movers_compares_monthly_windows_starting_on_the_fifteenth(spark, tables):
    skills_by_date = {
        "2024-01-14": ["early"],
        "2024-01-15": ["down", "flat", "gone", "up"],
        "2024-02-14T23:59:59-1100": ["down"],
        "2024-02-15": ["down", "flat", "up"],
        "2024-03-14": ["new", "up"],
        "2024-03-15": ["late"],
    }
    vacancies = [
        make_vacancy(n, names, created_at=day)
        for n, (day, names) in enumerate(skills_by_date.items())
    ]
    assert rows(skills.skill_movers(spark, tables(vacancies=vacancies))) == [
        ("down", 100.0, 50.0, -50.0, "down"),
        ("flat", 50.0, 50.0, 0.0, "flat"),
        ("gone", 50.0, 0.0, -50.0, "gone"),
        ("new", 0.0, 50.0, 50.0, "new"),
        ("up", 50.0, 100.0, 50.0, "up"),
    ]


def test_skill_shares_use_separate_denominator_per_area_and_experience_level(
    spark, tables
):
    group_skills = [
        ("A", ["b", "a", "a", "B", None]),
        ("A", []),
        ("A", None),
        ("B", []),
        (None, ["b"]),
    ]
    vacancies = [
        make_vacancy(n, names, area=key, experience=key)
        for n, (key, names) in enumerate(group_skills)
    ]
    data_dir = tables(vacancies=vacancies)
    assert rows(skills.skill_report_by_area(spark, data_dir)) == [
        ("A", 1, "a", 2, 100.0),
        ("A", 2, "B", 1, 50.0),
        ("A", 3, "b", 1, 50.0),
    ]
    assert rows(skills.skill_share_by_experience(spark, data_dir)) == [
        ("A", "B", 1, 50.0, 25.0, 2.0),
        ("A", "a", 2, 100.0, 50.0, 2.0),
        ("A", "b", 1, 50.0, 50.0, 1.0),
    ]


def test_frequent_skill_sets_require_minimum_count_and_support(spark, tables):
    skill_lists = [["b", "a", "a"]] * 10 + [["a", "c"]] * 9

    def find_frequent_sets(total):
        vacancies = [
            make_vacancy(*args)
            for args in enumerate(skill_lists + [[]] * (total - len(skill_lists)))
        ]
        return rows(skills.frequent_skill_sets(spark, tables(vacancies=vacancies)))

    assert find_frequent_sets(20) == [("a|b", 2, 10, 50.0)]
    assert find_frequent_sets(5000) == [("a|b", 2, 10, 0.2)]
    assert find_frequent_sets(5001) == []


def test_skill_cluster_edges_require_minimum_cooccurrence_and_jaccard_similarity(
    spark, tables
):
    skill_lists = (
        [["a", "b"]] * 3
        + [["b"]] * 9
        + [["c", "d"]] * 3
        + [["d"]] * 10
        + [["e", "f"]] * 2
    )
    data_dir = tables(
        vacancies=[make_vacancy(*args) for args in enumerate(skill_lists)]
    )
    clusters = rows(skills.skill_clusters(spark, data_dir), "skill", "cluster")
    assert clusters == list(zip("abcdef", "aacdef"))


def test_employer_profiles_use_latest_name_and_break_ties_lexicographically(
    spark, tables
):
    vacancies = [
        make_vacancy(
            1,
            ["b", "a"],
            employer={"id": "1", "name": "Old"},
            area="x",
            schedule="Shift",
        ),
        make_vacancy(
            2, ["b", "a"], employer={"id": "1", "name": "New"}, area="x", schedule=""
        ),
        make_vacancy(3, ["c"], employer="1", area="y"),
        make_vacancy(4, employer={"id": "2", "name": "New"}),
        make_vacancy(5, employer={"name": "Undisclosed"}),
    ]
    assert rows(market.employer_profiles(spark, tables(vacancies=vacancies))) == [
        ("1", "New", 3, 2, 3, "a", ""),
        ("2", "New", 1, 0, 0, None, None),
    ]


def test_repost_chain_splits_when_gap_exceeds_thirty_days(spark, tables):
    dates_by_id = {4: "2024-01-01", 3: "2024-01-01", 2: "2024-01-31", 1: "2024-03-02"}
    shared_fields = {"employer": "e", "area": "a", "name": "Cook"}
    vacancies = [
        make_vacancy(n, [f"skill {n}"], created_at=day, **shared_fields)
        for n, day in dates_by_id.items()
    ]
    data_dir = tables(vacancies=vacancies)
    chains = rows(market.repost_chains(spark, data_dir))
    assert chains == [("e", "a", "Cook", date(2024, 1, 1), date(2024, 1, 31), 3, 2)]
    assert rows(market.skill_share_without_reposts(spark, data_dir)) == [
        ("skill 1", 25.0, 50.0),
        ("skill 2", 25.0, 0.0),
        ("skill 3", 25.0, 50.0),
        ("skill 4", 25.0, 0.0),
    ]


def test_schedule_counts_use_utc_day_boundaries_and_ignore_stale_updates(spark, tables):
    seconds_to_midnight = 12 * 3600
    day_seconds = 24 * 3600
    updates = [
        update(2, 1, schedule="Remote", after=seconds_to_midnight - 1),
        update(1, 1, schedule="Stale", after=seconds_to_midnight),
        update(3, 1, schedule="Shift", after=seconds_to_midnight + day_seconds),
        update(4, 1, after=seconds_to_midnight + 2 * day_seconds),
    ]
    assert rows(
        market.schedule_counts_over_time(spark, tables(vacancy_updates=updates * 2))
    ) == [
        (date(2024, 2, 15), "Remote", 1),
        (date(2024, 2, 16), "Remote", 1),
        (date(2024, 2, 17), "Shift", 1),
    ]


def test_totals_treat_null_label_as_separate_group(spark, tables):
    vacancies = [
        make_vacancy(1, schedule="Shift", experience="None"),
        make_vacancy(2, schedule="Shift"),
    ]
    vacancies += [make_vacancy(3, schedule={}), make_vacancy(4)]
    assert rows(
        market.schedule_experience_totals(spark, tables(vacancies=vacancies))
    ) == [
        ("experience", None, None, 3, 75.0),
        ("experience", None, "None", 1, 25.0),
        ("pair", None, None, 2, 50.0),
        ("pair", "Shift", None, 1, 25.0),
        ("pair", "Shift", "None", 1, 25.0),
        ("schedule", None, None, 2, 50.0),
        ("schedule", "Shift", None, 2, 50.0),
        ("total", None, None, 4, 100.0),
    ]


def test_label_name_is_merged_under_its_most_frequent_id(spark, tables):
    labels = [
        ("r", "Remote"),
        ("r", "Remote"),
        ("x", "Remote"),
        ("r", "Удалённо"),
        (None, "Odd"),
    ]
    vacancies = [
        make_vacancy(n, schedule={"id": label_id, "name": name})
        for n, (label_id, name) in enumerate(labels)
    ]
    assert rows(market.merged_label_counts(spark, tables(vacancies=vacancies))) == [
        ("scheduleWordCount", None, "Odd", 1, 1),
        ("scheduleWordCount", "r", "Remote", 2, 4),
    ]


def test_salary_is_outlier_only_beyond_factor_of_thirty_from_median(spark, tables):
    amounts = [99, 100, 3000, 3000, 3000, 90_000, 90_001, 0]
    salaries = [{"from": amount, "currency": "RUR"} for amount in amounts]
    salaries += [{"from": 4000, "to": 2000, "currency": "RUR"}, {"to": 3000}]
    data_dir = tables(
        vacancies=[make_vacancy(n, salary=salary) for n, salary in enumerate(salaries)]
    )
    assert rows(market.suspect_salaries(spark, data_dir), "id", "problem") == [
        (0, "too_low"),
        (6, "too_high"),
        (7, "not_positive"),
        (8, "swapped"),
        (9, "no_currency"),
    ]
