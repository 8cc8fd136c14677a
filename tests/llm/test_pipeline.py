from corpus_pipeline import STAGES, run
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import read_table
from jobtide.llm.queries import PACKING_VOCABULARY
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    resolve_texts_by_id,
)

FOOTER = "Subscribe to our made-up newsletter."


def generate_sentences(seed, count=20):
    return " ".join(f"{generate_text(f'{seed} {n}', 8)}." for n in range(count))


def test_each_stage_removes_expected_content(spark, corpus):
    benchmark_text = generate_text("item", 20)
    texts = {n: generate_sentences(n) for n in range(30)}
    texts |= {n: generate_sentences(n).replace(" ", " ### ") for n in range(30, 40)}
    texts |= {n: f"{generate_sentences(n)}\n{FOOTER}" for n in range(40, 43)}
    texts |= {
        50: generate_sentences(1),
        51: f"{generate_sentences(2)} extra",
        52: f"{generate_sentences(52)} {benchmark_text}",
    }
    texts |= dict.fromkeys((60, 61, 62), generate_sentences(60))
    labels = [(n, int(n < 30), 0) for n in range(10, 36)]
    data_dir = corpus(texts.items(), labels=labels, benchmark=[(0, benchmark_text)])

    docs = read_table(spark, data_dir, "documents")
    input_dtypes, removed_ids, remaining = docs.dtypes, [], texts
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        removed_ids.append(
            sorted(remaining.keys() - (remaining := collect_by_doc_id(docs)).keys())
        )
    assert removed_ids == [list(range(30, 40)), [60, 61], [50, 51], [52]]
    assert [FOOTER in remaining[n].text for n in (40, 41, 42)] == [False, False, True]
    assert all(
        row.n_chars == len(row.text) and row["count"] == "clash"
        for row in remaining.values()
    )

    token_ids = reference_token_ids(
        {n: row.text for n, row in remaining.items()}, PACKING_VOCABULARY, 2
    )
    pieces = collect_by_doc_id(STAGES[-1][1](spark, docs, data_dir))
    assert {n: piece.length for n, piece in pieces.items()} == {
        n: len(token_ids[n]) for n in token_ids
    }


def test_every_stage_handles_edge_case_rows(spark, corpus):
    data_dir = corpus(make_edge_case_rows())
    docs = read_table(spark, data_dir, "documents")
    expected = resolve_texts_by_id(make_edge_case_rows())
    for _, stage in STAGES[:-1]:
        actual = collect_by_doc_id(stage(spark, docs, data_dir))
        assert {doc_id: row.text or "" for doc_id, row in actual.items()} == expected
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs, data_dir).collect()
    } == expected.keys()


def test_empty_corpus_returns_no_pieces(spark, corpus):
    assert run(spark, corpus()).collect() == []
