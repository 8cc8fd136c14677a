from datetime import date

import pytest

from jobtide.operators.statistics import SCHEDULE, STATISTICS
from jobtide.plans import loading, maintenance, statistics
from jobtide.schemas import VACANCY
from jobtide.sources.tables import Table
from jobtide.warehouse import Warehouse
from tests.support import (
    make_detail_response,
    read_json_lines,
    make_page_response,
    rows,
    update,
    make_vacancy,
)

KEYWORDS = ["developer", "Developer", "", " ", "a/b=%2F", "Разработчик C#", "x" * 400]


@pytest.fixture
def crawl_dir(tables):
    # The truncated body is synthetic test data.
    return tables(
        raw_pages=[
            make_page_response(1, 0, [1, 2, 3, 1]),
            make_page_response(2, 0, [4], keyword="analyst"),
            make_page_response(3, 0, [5], date_from=date(2024, 2, 15)),
        ],
        raw_details=[
            make_detail_response(
                1, make_vacancy(1, ["Go"], name="first", schedule="Remote")
            ),
            make_detail_response(2, make_vacancy(1, ["Rust"], name="second")),
            make_detail_response(3, '{"id":1,"name":"thi'),
            make_detail_response(4, make_vacancy(2, [], schedule="Shift")),
            make_detail_response(5, None),
            make_detail_response(6, make_vacancy(4, name="analyst")),
            make_detail_response(7, make_vacancy(5)),
        ],
    )


def test_load_keeps_latest_valid_record_and_quarantines_corrupt_records(
    spark, crawl_dir, out_dir
):
    loaded_df = loading.load_vacancies(spark, crawl_dir, out_dir=out_dir)
    assert rows(loaded_df, "id", "seq", "name", "schedule_name", "skills") == [
        (1, 2, "second", None, "Rust"),
        (2, 4, None, "Shift", ""),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert rows(warehouse.rejected_details.read()) == [
        (3, "corrupt", '{"id":1,"name":"thi')
    ]
    assert (
        spark.read.parquet(warehouse.vacancies.current_path()).drop("seq").schema
        == VACANCY
    )


def test_statistics_run_on_loaded_table(spark, crawl_dir, out_dir):
    loading.load_vacancies(spark, crawl_dir, out_dir=out_dir)
    assert rows(statistics.generate_skill_report(spark, out_dir)) == [(1, "Rust", 50.0)]


def test_upsert_replaces_loaded_rows_regardless_of_seq(
    spark, tables, crawl_dir, out_dir
):
    loading.load_vacancies(spark, crawl_dir, out_dir=out_dir)
    updates_dir = tables(vacancy_updates=[update(0, 1, name="edited")])
    merged_df = maintenance.upsert_vacancies(spark, updates_dir, out_dir=out_dir)
    assert rows(merged_df, "id", "action", "name") == [
        (1, "replaced", "edited"),
        (2, "kept", None),
    ]


def test_new_search_overwrites_table_even_with_no_results(spark, crawl_dir):
    assert rows(loading.replace_search(spark, crawl_dir), "id") == [(4,)]
    assert loading.replace_search(spark, crawl_dir, keyword="nothing").isEmpty()


@pytest.mark.parametrize(
    "stopped_at", ["vacancies", f"statistics/{SCHEDULE.name}", "reports"]
)
def test_rerun_after_interruption_produces_same_outputs(
    spark, crawl_dir, out_dir, monkeypatch, stopped_at
):
    original_replace = Table.replace

    def replace_or_interrupt(table, content):
        if table.path.startswith(f"{out_dir}/{stopped_at}"):
            raise InterruptedError
        return original_replace(table, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", replace_or_interrupt)
        loading.search_to_reports(spark, crawl_dir, out_dir=out_dir)
    loading.search_to_reports(spark, crawl_dir, out_dir=out_dir)

    warehouse = Warehouse(spark, out_dir)
    assert [
        read_json_lines(warehouse.report(stat).current_path()) for stat in STATISTICS
    ] == [
        [{"keyword": "Rust", "count": 50.0}],
        [{"keyword": "Shift", "count": 1}],
        [],
    ]


def test_keyword_partition_can_be_read_and_reloaded_independently(
    spark, tables, out_dir
):
    searches = [
        {"search_id": i, "keyword": keyword, "as_of": date(2024, 2, 15)}
        for i, keyword in enumerate(KEYWORDS)
    ]
    data_dir = tables(
        searches=searches,
        raw_pages=[
            make_page_response(i, 0, [i], search_id=i, keyword=keyword)
            for i, keyword in enumerate(KEYWORDS)
        ],
        raw_details=[
            make_detail_response(i, make_vacancy(i)) for i in range(len(KEYWORDS))
        ],
    )
    loading.load_all_keywords(spark, data_dir, out_dir=out_dir)
    table = Warehouse(spark, out_dir).vacancies_by_keyword
    for i, keyword in enumerate(KEYWORDS):
        assert rows(table.read(keyword), "keyword", "id") == [(keyword, i)]

    loading.load_all_keywords(
        spark, tables(searches=searches), out_dir=out_dir, keyword=""
    )
    assert {keyword for (keyword,) in rows(table.read(), "keyword")} == set(
        KEYWORDS
    ) - {""}


def test_reload_deletes_rows_for_removed_keywords(spark, tables, out_dir):
    keywords = dict(enumerate(["kept", "dropped", "dropped alone"]))
    searches = [
        {"search_id": i, "keyword": keyword, "as_of": date(2024, 2, 2)}
        for i, keyword in keywords.items()
    ]
    responses = {
        "raw_pages": [
            make_page_response(i, 0, [i], search_id=i, keyword=keyword)
            for i, keyword in keywords.items()
        ],
        "raw_details": [make_detail_response(i, make_vacancy(i)) for i in keywords],
    }
    loading.load_all_keywords(
        spark, tables(searches=searches, **responses), out_dir=out_dir
    )
    subset_dir = tables(searches=searches[:1], **responses)
    assert loading.load_all_keywords(
        spark, subset_dir, out_dir=out_dir, keyword=keywords[2]
    ).isEmpty()
    reloaded_df = loading.load_all_keywords(spark, subset_dir, out_dir=out_dir)
    assert rows(reloaded_df, "keyword", "id") == [("kept", 0)]


def test_strict_search_writes_no_statistics_if_label_has_no_name(
    spark, tables, out_dir
):
    data_dir = tables(
        raw_pages=[make_page_response(1, 0, [1])],
        raw_details=[make_detail_response(1, make_vacancy(1, [None]))],
    )
    with pytest.raises(Exception, match="vacancy 1 has a label without a name"):
        loading.search_to_reports(spark, data_dir, out_dir=out_dir, strict=True)
    assert not any(
        Warehouse(spark, out_dir).statistic(stat).current_path() for stat in STATISTICS
    )
