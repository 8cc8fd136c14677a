import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from jobtide.operators.statistics import SKILL, tally_change
from jobtide.plans import sql, statistics, streams
from jobtide.schemas import LONG, build_struct
from jobtide.sources.inputs import stream_input
from jobtide.sources.tables import Table
from jobtide.streaming.batch_table import BatchTable, make_upsert_merge
from jobtide.streaming.crawl import CrawlSessions, FetchHealth
from jobtide.streaming.job import StreamJob
from jobtide.streaming.replay import replay
from jobtide.streaming.state import track_row_changes
from jobtide.streaming.statistics import LabelCounts, SkillReport
from jobtide.streaming.vacancies import DetailLoad, KeywordAlerts
from jobtide.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_detail_response,
    read_json_lines,
    make_page_response,
    rows,
    rows_scanned,
    run_sql,
    update,
    make_vacancy,
)

STREAM_JOBS = [
    name
    for name in sql.names()
    if hasattr(streams, name) and "landing_dir" in getattr(streams, name).__kwdefaults__
]


def write_landing_file(landing_dir, table, records):
    table_dir = Path(landing_dir) / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, records), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def delete_batch_commit(out_dir, batch_id):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    [commits_dir] = Path(out_dir).glob("streams/*/progress/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_despite_reordering_duplicates_snapshots_and_replay(
    spark, tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(StreamJob, "snapshot_every", 2)
    inputs = generate_edge_case_tables(seed=2)
    data_dir = tables(**inputs)
    rng = random.Random(name)
    dirs = {"out_dir": str(tmp_path / "out"), "landing_dir": str(tmp_path / "landing")}
    shuffled = {
        table: rng.sample(records, len(records)) for table, records in inputs.items()
    }

    for batch_id in range(3):
        for table, records in shuffled.items():
            write_landing_file(dirs["landing_dir"], table, records[batch_id::3])
        result = getattr(streams, name)(spark, data_dir, **dirs)
        if batch_id == 1:
            delete_batch_commit(dirs["out_dir"], batch_id)
    assert_same_table(result, run_sql(data_dir, sql.build_statement(name)))


def test_running_query_keeps_report_up_to_date(spark, tmp_path, out_dir):
    warehouse = Warehouse(spark, out_dir)
    write_landing_file(
        tmp_path,
        "raw_details",
        [
            make_detail_response(5, make_vacancy(1, ["Go"])),
            make_detail_response(6, make_vacancy(2, [])),
        ],
    )
    query = SkillReport(warehouse).start(str(tmp_path), every="100 milliseconds")

    def await_report():
        query.processAllAvailable()
        return read_json_lines(warehouse.report(SKILL).current_path())

    try:
        assert await_report() == [{"keyword": "Go", "count": 50.0}]
        write_landing_file(
            tmp_path,
            "raw_details",
            [
                make_detail_response(4, make_vacancy(1, ["Stale"])),
                make_detail_response(7, make_vacancy(2)),
            ],
        )
        assert await_report() == [{"keyword": "Go", "count": 100.0}]
        write_landing_file(
            tmp_path,
            "raw_details",
            [make_detail_response(8, make_vacancy(1, ["Rust"]))],
        )
        assert await_report() == [{"keyword": "Rust", "count": 100.0}]
    finally:
        query.stop()


def test_backlog_is_split_into_micro_batches_and_deduplicated(spark, tmp_path, out_dir):
    for seq in range(4):
        write_landing_file(
            tmp_path,
            "raw_details",
            [
                make_detail_response(0, make_vacancy(1)),
                make_detail_response(seq + 1, None),
            ],
        )
    job = FetchHealth(Warehouse(spark, out_dir))
    job.batch_bytes = 1
    query = job.start(str(tmp_path))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2, 2]
    assert rows(job.result(), "responses", "usable", "skipped") == [(5, 1, 4)]


@pytest.mark.parametrize("kind", [FetchHealth, CrawlSessions])
def test_responses_are_deduplicated_using_state_store(spark, tmp_path, out_dir, kind):
    [table] = kind.inputs
    for seqs in ([1] * 50 + [2], [1, 2, 3]):
        responses = [
            (
                make_detail_response(n, None)
                if kind is FetchHealth
                else make_page_response(n, 0, None)
            )
            for n in seqs
        ]
        for _ in range(2):
            write_landing_file(tmp_path, table, responses)
        job = kind(Warehouse(spark, out_dir))
        query = job.start(str(tmp_path))
        query.awaitTermination()
    state_row_counts = [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ]
    assert state_row_counts and min(state_row_counts) == 3
    assert rows(job.result(), "responses") == [(3,)]


@pytest.mark.parametrize("automaton_sizes", [(1000, 1000), (0, 0), (1000, 0)])
def test_alerts_are_deduplicated_using_state_store(
    spark, tmp_path, out_dir, monkeypatch, automaton_sizes
):
    searches = spark.createDataFrame(
        [("cook",), ("Cook",), ("cook book",)], "keyword string"
    )
    for size, ids in zip(automaton_sizes, ([1] * 50 + [2], [1, 2, 3])):
        monkeypatch.setattr("jobtide.core.terms.MAX_AUTOMATON_CHARACTERS", size)
        updates = [
            update(100 * len(ids) + n, key, name="Pastrycook")
            for n, key in enumerate(ids)
        ]
        write_landing_file(
            tmp_path,
            "vacancy_updates",
            [*updates, *updates, update(0, 9, name="Baker")],
        )
        job = KeywordAlerts(Warehouse(spark, out_dir), searches)
        query = job.start(str(tmp_path))
        query.awaitTermination()
    state_row_counts = [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ]
    assert state_row_counts and min(state_row_counts) == 6
    assert rows(job.result()) == [
        (keyword, key) for keyword in ("Cook", "cook") for key in (1, 2, 3)
    ]


def test_latest_versions_are_kept_in_state_store(spark, tmp_path, out_dir):
    large_int = 2**62 + 1
    special_label = ' "Смена"\\\n'
    hot_key_updates = [(seq, 1, f"Shift {seq}") for seq in range(10, 60)]
    batches = [
        [
            *hot_key_updates,
            (5, 2, special_label),
            (large_int, large_int, "Remote"),
            (6, -1, "Remote"),
        ],
        [
            (70, 1, "Remote"),
            (71, 1, ""),
            (4, 2, "Stale"),
            (large_int + 1, large_int, special_label),
            (7, -1, None),
        ],
    ]
    for batch in batches:
        for part in (batch[::2], batch[1::2], batch[:1]):
            updates = [update(seq, key, schedule=name) for seq, key, name in part]
            write_landing_file(tmp_path, "vacancy_updates", updates)
        job = LabelCounts(Warehouse(spark, out_dir))
        query = job.start(str(tmp_path))
        query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [3]
    assert rows(job.result(), "keyword", "count") == [("", 1), (special_label, 2)]
    assert {path.name for path in Path(job.folder).iterdir()} == {"progress", "tally"}


def test_stateful_udf_receives_only_block_key_and_one_string_column(spark, empty_dir):
    updates = stream_input(spark, empty_dir, "vacancy_updates").select(
        "id", "seq", "schedule"
    )
    node = track_row_changes(updates)._jdf.queryExecution().analyzed()
    while node.nodeName() != "FlatMapGroupsInPandasWithState":
        node = node.child()
    assert node.child().schema().simpleString() == "struct<block:bigint,version:string>"


def test_stateful_output_is_cached_before_old_and_new_rows_are_read(
    spark, tmp_path, out_dir, monkeypatch
):
    cache_loaded = []

    def spy_tally_change(previous_df, updates_df, stats):
        for df in (previous_df, updates_df):
            source = df._jdf.queryExecution().withCachedData().collectLeaves().head()
            cache_loaded.append(source.cacheBuilder().isCachedColumnBuffersLoaded())
        return tally_change(previous_df, updates_df, stats)

    monkeypatch.setattr("jobtide.streaming.statistics.tally_change", spy_tally_change)
    write_landing_file(tmp_path, "vacancy_updates", [update(1, 1, schedule="Shift")])
    job = LabelCounts(Warehouse(spark, out_dir))
    job.start(str(tmp_path)).awaitTermination()
    assert cache_loaded == [True, True]
    assert rows(job.result(), "keyword", "count") == [("Shift", 1)]


def test_label_counts_handle_nulls_duplicates_and_boundary_values(
    spark, tmp_path, out_dir
):
    min_long, max_long = -(2**63), 2**63 - 1
    batches = [
        [
            (9, 1, "Nine"),
            (None, 2, "No seq"),
            (-10, min_long, "Early"),
            (3, None, "No id"),
            (4, 3, ""),
        ],
        [],
        [
            (10, 1, " 1 2 "),
            (-5, 2, " 1 2 "),
            (-9, min_long, "Late"),
            (max_long, max_long, ""),
            (None, 3, "x"),
        ],
        [(9, 1, "Nine"), (11, min_long, None)],
    ]
    counts = []
    for batch in batches:
        updates = [update(seq, key, schedule=name) for seq, key, name in batch]
        for _ in range(2):
            write_landing_file(tmp_path, "vacancy_updates", updates * 2)
        job = LabelCounts(Warehouse(spark, out_dir))
        job.start(str(tmp_path)).awaitTermination()
        counts.append(dict(rows(job.result(), "keyword", "count")))
    assert counts[0] == counts[1] == {"Nine": 1, "No seq": 1, "Early": 1, "": 1}
    assert counts[2:] == [{" 1 2 ": 2, "Late": 1, "": 2}, {" 1 2 ": 2, "": 2}]


def test_interrupted_backfill_resumes(spark, tables, out_dir):
    class InterruptedDetailLoad(DetailLoad):
        def save(self, batch_df, batch_id):
            super().save(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

    # The truncated body is synthetic test data.
    responses = [
        make_detail_response(seq, make_vacancy(seq)) for seq in range(1, 9)
    ] + [make_detail_response(0, '{"id"')] * 2
    data_dir = tables(raw_details=responses)
    with pytest.raises(Exception, match="InterruptedError"):
        replay(InterruptedDetailLoad(Warehouse(spark, out_dir)), data_dir)

    job = DetailLoad(Warehouse(spark, out_dir))
    assert 0 < job.result().count() < 8
    for _ in range(2):
        assert rows(replay(job, data_dir), "id") == [
            (vacancy_id,) for vacancy_id in range(1, 9)
        ]
    assert rows(job.quarantine.read(), "seq", "reason") == [(0, "corrupt")]


def test_backfilled_job_continues_from_landing_dir(spark, tables, tmp_path, out_dir):
    data_dir = tables(
        raw_details=[make_detail_response(seq, make_vacancy(seq)) for seq in (1, 2)]
    )
    streams.load_incrementally(spark, data_dir, out_dir=out_dir)
    write_landing_file(
        tmp_path,
        "raw_details",
        [
            make_detail_response(3, make_vacancy(2)),
            make_detail_response(4, make_vacancy(4)),
        ],
    )
    loaded = streams.load_incrementally(
        spark, data_dir, out_dir=out_dir, landing_dir=str(tmp_path)
    )
    assert rows(loaded, "id", "seq") == [(1, 1), (2, 3), (4, 4)]


def test_parquet_directory_is_streamed_in_place(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    for seq in (1, 2):
        (Path(data_dir) / "raw_details.parquet").mkdir(parents=True, exist_ok=True)
        part = make_arrow_table(
            "raw_details",
            [
                make_detail_response(seq, make_vacancy(seq)),
                make_detail_response(9 - seq, make_vacancy(9)),
            ],
        )
        pq.write_table(part, f"{data_dir}/raw_details.parquet/{seq}.parquet")
        loaded = streams.load_incrementally(
            spark, data_dir, out_dir=out_dir, landing_dir=data_dir
        )
    assert rows(loaded, "id", "seq") == [(1, 1), (2, 2), (9, 8)]
    assert not list(Path(out_dir).glob("streams/*/replay"))


def test_job_streams_parquet_file_in_place_then_continues_from_landing_dir(
    spark, tables, tmp_path, out_dir
):
    data_dir = tables(
        raw_details=[make_detail_response(seq, make_vacancy(seq)) for seq in (1, 2)]
    )
    write_landing_file(
        tmp_path, "raw_details", [make_detail_response(3, make_vacancy(2))]
    )
    for landing_dir in (data_dir, str(tmp_path)):
        loaded = streams.load_incrementally(
            spark, data_dir, out_dir=out_dir, landing_dir=landing_dir
        )
    assert rows(loaded, "id", "seq") == [(1, 1), (2, 3)]


def test_missing_landing_dir_raises(spark, empty_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.load_incrementally(
            spark, empty_dir, landing_dir=str(tmp_path / "nowhere")
        )


@pytest.mark.parametrize(
    "job", [streams.load_incrementally, streams.stream_upsert_vacancies]
)
def test_reports_read_streaming_output_between_batches(spark, empty_dir, tmp_path, job):
    out_dir = str(tmp_path / "out")
    for seq in (1, 2):
        write_landing_file(
            tmp_path,
            "raw_details",
            [make_detail_response(seq, make_vacancy(seq, schedule="Remote"))],
        )
        write_landing_file(
            tmp_path, "vacancy_updates", [update(seq, seq, schedule="Remote")]
        )
        job(spark, empty_dir, out_dir=out_dir, landing_dir=str(tmp_path))
        assert rows(statistics.generate_schedule_report(spark, out_dir)) == [
            (1, "Remote", seq)
        ]
    assert [path.name for path in Path(out_dir).iterdir()] == ["streams"]


@pytest.mark.parametrize("name", ["load_incrementally", "stream_weekly_skill_demand"])
def test_second_backfill_ingests_new_records_without_duplicates(
    spark, tables, out_dir, name
):
    for count in (3, 6):
        vacancies = [
            make_vacancy(n, ["Go"], created_at="2024-02-01") for n in range(count)
        ]
        responses = [make_detail_response(*args) for args in enumerate(vacancies)]
        data_dir = tables(vacancies=vacancies, raw_details=responses)
        result = getattr(streams, name)(spark, data_dir, out_dir=out_dir)
        assert_same_table(result, run_sql(data_dir, sql.build_statement(name)))


def test_reports_are_saved_for_every_batch_including_empty_batches(
    spark, tables, out_dir
):
    seconds_to_march = timedelta(days=14, hours=12).total_seconds()
    january_response = make_detail_response(
        1, make_vacancy(1, schedule="Shift"), after=-seconds_to_march - 1
    )
    data_dir = tables(
        raw_details=[
            january_response,
            make_detail_response(
                2, make_vacancy(1, schedule="Remote"), seconds_to_march
            ),
        ]
    )
    for _ in range(2):
        reports = streams.reports_during_load(spark, data_dir, out_dir=out_dir)
        assert rows(reports, "delivery", "keyword") == [
            (1, "Shift"),
            (2, "Shift"),
            (3, "Remote"),
        ]


def test_saving_batch_reports_reads_only_report_files(
    spark, tables, out_dir, monkeypatch
):
    sources, original_replace = [], Table.replace

    def spy_replace(table, df):
        if "/reports/delivery_" in table.path:
            sources.append({Path(file).parents[2].name for file in df.inputFiles()})
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", spy_replace)
    data_dir = tables(
        raw_details=[make_detail_response(1, make_vacancy(1, ["Go", "Rust", "Rust"]))]
    )
    reports = streams.reports_during_load(spark, data_dir, out_dir=out_dir, top=1)
    assert rows(reports, "delivery", "keyword") == [(2, "Rust"), (3, "Rust")]
    assert sources == [{"reports"}] * 3


@pytest.mark.parametrize(
    "job, tally_rows",
    [(streams.stream_label_counts, 2), (streams.stream_keyword_alerts, 0)],
)
@pytest.mark.parametrize("in_snapshot", [True, False])
def test_small_batch_does_not_scan_large_history(
    spark, tables, tmp_path, monkeypatch, configure, job, tally_rows, in_snapshot
):
    monkeypatch.setattr("jobtide.streaming.batch_table.PAGE_ROWS", 100)
    data_dir = tables(searches=[{"search_id": 1, "keyword": "cook"}])
    dirs = {"out_dir": str(tmp_path / "out"), "landing_dir": str(tmp_path)}
    history = [
        update(n, n * 7919 % 50_000, name="Cook", schedule="Shift")
        for n in range(50_000)
    ]
    write_landing_file(tmp_path, "vacancy_updates", history)
    with monkeypatch.context() as first_run_patch:
        first_run_patch.setattr(StreamJob, "snapshot_every", 1 if in_snapshot else 2)
        job(spark, data_dir, **dirs)

    lookups, original_read = [], BatchTable.read

    def spy_read(table, **options):
        lookups.append(original_read(table, **options))
        return lookups[-1]

    monkeypatch.setattr(BatchTable, "read", spy_read)
    write_landing_file(
        tmp_path,
        "vacancy_updates",
        [update(10**6 + n, n, name="Cook") for n in (3, 49_000)],
    )
    job(spark, data_dir, **dirs)
    configure({"spark.sql.adaptive.enabled": "false"})
    *batch_rows_scanned, result_rows_scanned = map(rows_scanned, lookups)
    assert sum(batch_rows_scanned) == tally_rows and result_rows_scanned >= 2


def test_snapshots_preserve_batch_table_contents(spark, out_dir):
    schema = build_struct(id=LONG, seq=LONG)
    table = BatchTable(
        spark, out_dir, schema, make_upsert_merge(["id"], "seq"), snapshot_every=2
    )
    table.seed(spark.createDataFrame([(1, None), (9, None)], schema))
    batches = [[(1, 5)], [(1, 4), (2, 1)], [(1, 3), (2, 2)], [], [(3, 9), (2, 2)]]
    for batch_id, records in enumerate(batches):
        for _ in range(2):
            table.add(spark.createDataFrame(records, schema), batch_id)
    table.seed(spark.createDataFrame([], schema))

    assert rows(table.read(before=0)) == [(1, None), (9, None)]
    assert rows(table.read(before=1)) == [(1, 5), (9, None)]
    assert rows(table.read(before=2)) == [(1, 5), (2, 1), (9, None)]
    assert rows(table.read(before=3)) == [(1, 5), (2, 2), (9, None)]
    assert rows(table.read()) == [(1, 5), (2, 2), (3, 9), (9, None)]
    assert rows(table.read(among=spark.range(2, 4))) == [(2, 2), (3, 9)]

    required_files = table.read().inputFiles() + table.read(before=3).inputFiles()
    obsolete = table.obsolete_paths()
    assert len(obsolete) == 5 and not any(
        path in file for path in obsolete for file in required_files
    )


def test_gap_of_exactly_five_minutes_does_not_split_session(spark, tables):
    offsets = [0, 0, 300, 600, 900.000001, 1199]
    data_dir = tables(
        raw_pages=[
            make_page_response(seq, 0, None, after=offset)
            for seq, offset in enumerate(offsets)
        ]
    )
    sessions = rows(streams.stream_crawl_sessions(spark, data_dir))
    assert [(end - start, count) for _, start, end, count, *_ in sessions] == [
        (timedelta(seconds=600), 4),
        (timedelta(seconds=298.999999), 2),
    ]


def test_hits_join_details_from_zero_to_ten_minutes_later_inclusive(spark, tables):
    delays = {1: -0.000001, 2: 0, 3: 599, 4: 600, 5: 600.000001}
    data_dir = tables(
        raw_pages=[make_page_response(1, 0, list(delays), after=7)],
        raw_details=[
            make_detail_response(key, make_vacancy(key), after=7 + delay)
            for key, delay in delays.items()
        ],
    )
    joined = streams.stream_hits_with_details(spark, data_dir)
    assert rows(joined, "id", "detail_seq") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, None),
    ]
