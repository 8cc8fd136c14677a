import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from jobtide.llm import queries, sql
from jobtide.llm.line_dedup import RUN_SCHEMA, LineIndex, remove_repeated_lines
from tests.llm.support import (
    assert_equals_sql,
    assert_no_python_nodes,
    collect_by_doc_id,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    resolve_texts_by_id,
)

FOOTER = "A footer of twenty 1"


def brute_force_line_dedup(texts):
    def dedup_key(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_key[dedup_key(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_key[dedup_key(line)]
        return len(dedup_key(line)) < 20 or len(doc_ids) < 3 or max(doc_ids) == doc_id

    return {
        doc_id: [line for line in text.split("\n") if should_keep(doc_id, line)]
        for doc_id, text in texts.items()
    }


def test_applies_min_length_min_document_count_and_ascii_case_folding(frame):
    short = FOOTER[:19]
    infrequent = "Only two documents have this"
    accented = "Éclair in two spellings"
    rows = [
        (1, f"{FOOTER}\n{short}\n{infrequent}\n{infrequent}\n{FOOTER}\n{accented}"),
        (2, f" \t{FOOTER.upper()}\r\n{short}\n{infrequent}\n{accented}\n"),
        (3, FOOTER),
        (4, f"{FOOTER}\n{short}\n{FOOTER}\n{accented.lower()}"),
    ]
    result = remove_repeated_lines(frame(rows), batches=1)
    assert_no_python_nodes(result)
    assert sorted(map(tuple, result.collect())) == [
        (1, 6, 2, f"{short}\n{infrequent}\n{infrequent}\n{accented}"),
        (2, 5, 1, f"{short}\n{infrequent}\n{accented}\n"),
        (3, 1, 1, ""),
        (4, 4, 0, rows[3][1]),
    ]


def test_edge_case_rows_match_brute_force(spark, corpus):
    rng = random.Random(4)
    line_pool = [generate_text(seed, rng.randint(1, 6)) for seed in range(150)]
    line_pool += [FOOTER] * 80 + ["", "😀" * 20]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=5))) for n in range(120)
    ] + make_edge_case_rows()
    actual = collect_by_doc_id(queries.deduplicated_lines(spark, corpus(rows)))
    expected = brute_force_line_dedup(resolve_texts_by_id(rows))
    assert actual.keys() == expected.keys()
    for doc_id, lines in expected.items():
        assert actual[doc_id].n_lines - actual[doc_id].n_dropped == len(lines)
        assert (
            actual[doc_id].kept_sha256
            == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        )


def test_deduplicated_lines_match_sql_on_sample_data(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_equals_sql(result, sql.DEDUPLICATED_LINES, sample_dir)


@pytest.fixture
def index(spark, out_dir):
    return LineIndex(spark, out_dir, fanout=2)


def test_deduplicates_across_batches_and_compacts_runs(index, frame):
    deduplicated_texts = []
    for batch_id, doc_id in enumerate([9, 8, 7, 6, 5]):
        deduplicated_texts.append(
            index.deduplicate(frame([(doc_id, FOOTER)]), batch_id).first().text
        )
    assert deduplicated_texts == [FOOTER, FOOTER, "", "", ""]
    assert [(run.first, run.last, run.level) for run in index.runs()] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert len(index.obsolete_paths()) == 6
    assert index.spark.read.schema(RUN_SCHEMA).parquet(index.runs()[-1].path).isEmpty()


def test_batch_replay_is_idempotent(index, frame):
    docs = frame([(1, FOOTER), (2, FOOTER)])
    for _ in range(2):
        assert [row.n_dropped for row in index.deduplicate(docs, 0).collect()] == [0, 0]


def test_run_is_sorted_and_not_shuffled_in_join(index, frame):
    lines = index.hashed_lines(frame([(n, generate_text(n, 10)) for n in range(200)]))
    index.add(lines, 0)
    (run,) = index.runs()
    hashes_by_file = defaultdict(list)
    for row in (
        index.spark.read.parquet(run.path)
        .select("hash", "_metadata.file_name")
        .collect()
    ):
        hashes_by_file[row.file_name].append(row.hash)
    assert all(hashes == sorted(hashes) for hashes in hashes_by_file.values())

    plan = get_executed_plan(
        index.unsettled(lines.withColumn("keeper", col("doc_id")), run)
    )
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
