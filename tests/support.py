"""Builders for small input rows, and helpers to inspect results. All data is synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobtide.schemas import INPUT_TABLES

START = datetime(2024, 2, 15, 12, tzinfo=UTC)
DAY = date(2024, 2, 1)


def make_vacancy(id, skills=None, **fields):
    """Build a vacancy, wrapping strings in structs as a label name or an area or employer id."""
    struct_keys = {
        "schedule": "name",
        "experience": "name",
        "area": "id",
        "employer": "id",
    }
    nested = {
        name: (
            {struct_keys[name]: value}
            if name in struct_keys and isinstance(value, str)
            else value
        )
        for name, value in fields.items()
    }
    key_skills = None if skills is None else [{"name": name} for name in skills]
    return {"id": id, "key_skills": key_skills} | nested


def make_arrival(seq, after=0):
    return {"seq": seq, "fetched_at": START + timedelta(seconds=after)}


def update(seq, id, skills=None, after=0, **fields):
    return make_arrival(seq, after) | make_vacancy(id, skills, **fields)


def make_detail_response(seq, body, after=0):
    """Build a detail response, serializing a dict body as JSON."""
    return make_arrival(seq, after) | {
        "body": json.dumps(body) if isinstance(body, dict) else body
    }


def make_page_response(seq, page_number, content, pages=None, after=0, **fields):
    """Build a search response. ``content`` is either a list of vacancy ids or the raw body."""
    if isinstance(content, list):
        content = json.dumps(
            {
                "items": [{"id": str(vacancy_id)} for vacancy_id in content],
                "pages": pages,
            }
        )
    request_fields = {
        "search_id": 1,
        "keyword": "developer",
        "date_from": DAY,
        "page": page_number,
    }
    return make_arrival(seq, after) | request_fields | {"body": content} | fields


def make_arrow_table(table, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_TABLES[table]))


def make_df(spark, records, table="vacancies"):
    return spark.createDataFrame(make_arrow_table(table, records))


def write_tables(directory, **records):
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, records.get(table, [])),
            f"{directory}/{table}.parquet",
        )
    return str(directory)


def _to_tuples(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        tuple(map(strip_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _sort_records(records):
    def sort_key(row):
        return [
            (value is not None, value)
            for value in row
            if not isinstance(value, list | dict)
        ]

    return sorted(records, key=sort_key)


def rows(result, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples. Timestamps are in UTC."""
    return _sort_records(
        _to_tuples((result.select(*columns) if columns else result).toArrow())
    )


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement).to_arrow_table()


def assert_same_table(result, expected):
    """Assert equal columns and rows, ignoring row order and rounding error in float sums."""
    assert result.columns == expected.column_names
    actual_rows = rows(result)
    expected_rows = _sort_records(_to_tuples(expected))
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row):
            is_close = isinstance(left, float) and math.isclose(
                left, right, rel_tol=1e-12
            )
            matches = type(left) is type(right) and (is_close or left == right)
            assert matches, (actual_row, expected_row)


def read_json_lines(directory):
    """Read the records from a directory of JSON Lines part files, in file order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def get_final_plan(result):
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def rows_scanned(result):
    """Count the rows output by the Parquet scans of ``result``. AQE must be disabled."""
    result = result.select("*")
    result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_shuffled_rows(result):
    """Count the shuffle records written while executing ``result``. AQE must be disabled."""

    def count_records_written(node):
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        metric = node.metrics().get("shuffleRecordsWritten")
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    result.collect()
    return count_records_written(result._jdf.queryExecution().executedPlan())


def load_reference_vacancies(data_dir):
    """Load the vacancies as dicts, deriving day, pay and skills in plain Python."""
    records = pq.read_table(f"{data_dir}/vacancies.parquet").to_pylist()
    for record in records:
        skill_names = [entry["name"] for entry in record["key_skills"] or [] if entry]
        salary = record["salary"] or {}
        bounds = [
            bound
            for bound in (salary.get("from"), salary.get("to"))
            if (bound or 0) > 0
        ]
        record["mentions"] = [name for name in skill_names if name is not None]
        record["skills"] = frozenset(record["mentions"])
        record["pay"] = sum(bounds) / len(bounds) if bounds else None
        record["currency"] = salary.get("currency")
        record["level"] = (record["experience"] or {}).get("name")
        record["employer_id"] = (record["employer"] or {}).get("id")
        record["day"] = _parse_day(record["created_at"])
    return records


def _parse_day(created_at):
    date_match = re.match(r"\d{4}-\d{2}-\d{2}", created_at or "", re.ASCII)
    try:
        return date.fromisoformat(date_match[0]) if date_match else None
    except ValueError:
        return None
