from datetime import date

import pytest

from jobtide import cli
from tests.support import rows, make_vacancy


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_passes_typed_options_to_job(spark, tables, out_dir):
    vacancies = [
        make_vacancy(1, ["Knife", "Pan"], name="Head cook", created_at="2025-06-30"),
        make_vacancy(2, ["Go"], name="Developer", created_at="2025-06-30"),
    ]
    options = [
        "--keyword",
        "COOK",
        "--as-of",
        "2025-07-01",
        "--top",
        "1",
        "--save",
        out_dir,
    ]
    cli.main(["keyword_month_reports", tables(vacancies=vacancies), *options])
    assert rows(spark.read.parquet(out_dir)) == [("skillWordCount", 1, "Knife", 100.0)]


def test_prints_result_without_save_option(tables, capsys):
    data_dir = tables(vacancies=[make_vacancy(1, name="Head cook")])
    cli.main(["search_vacancies", data_dir, "--keywords", "baker", "cook"])
    assert "Head cook" in capsys.readouterr().out


def test_parses_today_as_current_date():
    args = cli.build_parser().parse_args(["load_vacancies", "data", "--as-of", "today"])
    assert args.as_of == date.today()


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())
