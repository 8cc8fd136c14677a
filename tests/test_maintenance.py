import json
import random
from functools import partial

import pytest

from jobtide.operators.history import build_version_history
from jobtide.operators.statistics import SCHEDULE, SKILL
from jobtide.plans import maintenance, sql, statistics
from jobtide.schemas import CONTENT_FIELDS, VACANCY
from jobtide.sources.documents import decode_vacancy_documents
from jobtide.sources.inputs import read_input
from jobtide.warehouse import Warehouse
from tests.support import assert_same_table, rows, run_sql, update, make_vacancy


def test_upsert_replaces_whole_records_and_is_idempotent(spark, tables, out_dir):
    data_dir = tables(
        vacancies=[
            make_vacancy(1, name="old", schedule="Remote"),
            make_vacancy(2, name="untouched"),
        ],
        vacancy_updates=[
            update(5, 1, name="new"),
            update(4, 1, name="stale", after=60),
            update(6, 3, name="added"),
            *[update(7, None, name="lost")] * 2,
        ],
    )
    expected = [
        (1, 5, "new", None),
        (2, None, "untouched", None),
        (3, 6, "added", None),
    ]
    for _ in range(2):
        merged_df = maintenance.upsert_vacancies(spark, data_dir, out_dir=out_dir)
        assert rows(merged_df, "id", "seq", "name", "schedule_name") == expected
    assert rows(Warehouse(spark, out_dir).rejected_updates.read(), "seq", "name") == [
        (7, "lost")
    ]

    stale_updates_dir = tables(vacancy_updates=[update(3, 1, name="older")])
    merged_df = maintenance.upsert_vacancies(spark, stale_updates_dir, out_dir=out_dir)
    assert rows(merged_df, "id", "seq", "name", "schedule_name") == expected


def test_refresh_removes_keywords_that_no_longer_occur(spark, tables, out_dir):
    data_dir = tables(
        vacancies=[
            make_vacancy(1, ["Go"], schedule="Remote"),
            make_vacancy(2, ["SQL"]),
        ],
        vacancy_updates=[update(1, 1, None, schedule="Shift")],
    )
    maintenance.refresh_stats_after_upsert(spark, data_dir, out_dir=out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert rows(warehouse.statistic(SKILL).read()) == [("SQL", 100.0)]
    assert rows(warehouse.statistic(SCHEDULE).read()) == [("Shift", 1)]


@pytest.mark.parametrize("merged_first", [False, True])
def test_second_refresh_updates_stored_counts_incrementally(
    spark, tables, out_dir, monkeypatch, merged_first
):
    def refresh(*updates):
        data_dir = tables(
            vacancies=[make_vacancy(1, schedule="A")], vacancy_updates=updates
        )
        if merged_first:
            maintenance.upsert_vacancies(spark, data_dir, out_dir=out_dir)
        changes_df = maintenance.refresh_stats_after_upsert(
            spark, data_dir, out_dir=out_dir
        )
        return rows(changes_df.drop("stat"))

    assert refresh(update(1, 2, schedule="B")) == [("A", 1.0, 1.0), ("B", 0.0, 1.0)]
    monkeypatch.delattr(maintenance, "tally")
    changes = refresh(update(2, 3, schedule="C"), update(3, 1, schedule="C"))
    assert changes == [("A", 1.0, 0.0), ("B", 1.0, 1.0), ("C", 0.0, 2.0)]
    stored_rows = rows(Warehouse(spark, out_dir).statistic(SCHEDULE).read())
    assert stored_rows == rows(statistics.calculate_schedule_stat(spark, out_dir))


def test_history_stores_content_of_each_version(spark, tables, out_dir):
    skill_lists = [None, None, [], None]
    data_dir = tables(
        vacancy_updates=[
            update(seq, 1, skills) for seq, skills in enumerate(skill_lists)
        ]
    )
    maintenance.vacancy_history(spark, data_dir, out_dir=out_dir)
    history_df = Warehouse(spark, out_dir).vacancy_history.read()
    assert rows(history_df, "version", "from_seq", "to_seq", "saves", "key_skills") == [
        (1, 0, 2, 2, None),
        (2, 2, 3, 1, []),
        (3, 3, None, 1, None),
    ]


@pytest.mark.parametrize("slice_rows", [1, 4, 25])
def test_slicing_skewed_ids_does_not_change_history(spark, tables, slice_rows):
    rng = random.Random(slice_rows)
    titles = {1: "a", 2: "aaaaaaab", 3: "abc", 4: "ab"}
    ids = rng.choices(list(titles), [5, 9, 9, 1], k=240)
    updates = [
        update(seq**3, vacancy_id, name=rng.choice(titles[vacancy_id]))
        for seq, vacancy_id in enumerate(ids)
    ]
    data_dir = tables(vacancy_updates=updates + updates[:20])

    history_df = build_version_history(
        read_input(spark, data_dir, "vacancy_updates"), slice_rows
    )
    expected = run_sql(data_dir, sql.build_statement("vacancy_history"))
    assert_same_table(history_df.drop(*CONTENT_FIELDS), expected)


def test_import_quarantines_invalid_lines(spark, tables, out_dir):
    # The truncated line is synthetic test data.
    lines = [
        '{"_id":1,"id":9,"area":{"_id":"a"},"employer":{"id":"e"}}',
        "",
        '{"_id":2',
        "{}",
    ]
    data_dir = tables(
        vacancy_export=[{"line_no": n, "doc": doc} for n, doc in enumerate(lines)]
    )
    imported_df = maintenance.import_vacancy_export(spark, data_dir, out_dir=out_dir)
    assert rows(imported_df, "id", "area_id", "employer_id") == [(1, "a", "e")]

    warehouse = Warehouse(spark, out_dir)
    assert rows(warehouse.vacancies.read(), "id", "seq") == [(1, None)]
    assert rows(warehouse.rejected_lines.read()) == [
        (2, "corrupt", '{"_id":2'),
        (3, "no_id", "{}"),
    ]


def test_dump_line_numbers_continue_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        json.dumps({"_id": line_no}) if line_no % 7 else "" for line_no in range(1, 201)
    ]
    (tmp_path / "dump").mkdir()
    for name, file_lines in {
        "a": lines[:3],
        "b": lines[3:150],
        "c": lines[150:],
    }.items():
        (tmp_path / "dump" / f"{name}.json").write_text("\n".join(file_lines) + "\n")
    imported_df = maintenance.import_vacancy_export(spark, str(tmp_path), dump="dump")
    assert rows(imported_df, "id", "line_no") == [
        (n, n) for n in range(1, 201) if n % 7
    ]


def test_exported_documents_match_storage_format(spark, tables):
    record = make_vacancy(7, name="", area="1", schedule={}) | {
        "key_skills": [None, {"name": None}]
    }
    [(_, field_count, doc)] = rows(
        maintenance.export_vacancy_documents(spark, tables(vacancies=[record]))
    )
    assert field_count == 6
    assert json.loads(doc) == {
        "_id": 7,
        "name": "",
        "area": {"_id": "1"},
        "schedule": {},
        "key_skills": [None, {}],
        "_class": "example.board.Vacancy",
    }


def test_vacancies_round_trip_through_export_and_import(spark, any_dir):
    exported_df = maintenance.export_vacancy_documents(spark, any_dir)
    for vacancy_id, field_count, doc in rows(exported_df):
        assert (vacancy_id, field_count) == (
            json.loads(doc)["_id"],
            len(json.loads(doc)),
        )
    decoded_df = decode_vacancy_documents(exported_df.select("doc"))
    assert rows(decoded_df, *VACANCY.names) == rows(
        read_input(spark, any_dir, "vacancies")
    )


def test_dump_is_readable_as_vacancy_table_unless_malformed(spark, odd_dir, tmp_path):
    exported_df = maintenance.export_vacancy_documents(spark, odd_dir)
    exported_df.select("doc").write.text(str(tmp_path / "vacancies.json"))
    for read in (
        statistics.calculate_named_stats,
        partial(read_input, table="vacancies"),
    ):
        assert rows(read(spark, str(tmp_path))) == rows(read(spark, odd_dir))

    # The truncated line is synthetic test data.
    (tmp_path / "vacancies.json" / "broken.txt").write_text('{"_id":1,"na')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        statistics.calculate_named_stats(spark, str(tmp_path))


def test_statistics_round_trip_with_counts_stored_as_strings(spark, any_dir):
    documents = rows(statistics.stat_documents_roundtrip(spark, any_dir))
    assert [row[:3] for row in documents] == rows(
        statistics.calculate_named_stats(spark, any_dir)
    )
    for stat, keyword, count, doc in documents:
        count_str = json.loads(doc)["count"]
        assert json.loads(doc) == {"keyword": keyword, "count": count_str}
        assert float(count_str) == count and (stat == SKILL.name or count_str.isdigit())
