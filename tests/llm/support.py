"""Helpers for small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from jobtide.llm.tokens import get_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    a b base component count end first group hash id ids item keep kind leader length level_0 line
    lines offset position rank row score shard signals size slot start vector votes words _range
""".split()


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a deterministic pseudorandom word sequence specific to ``seed``."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id):
    return "".join(
        "bcdfghklmn"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank and long texts, a null ID, and duplicate rows and IDs."""
    texts = [None, "", " \t\r\n\x0b\x0c ", "one", "ÄÖ 中文 😀\x00 a b", "x" * 70_000]
    texts.append("\n".join(generate_text(f"long {line}", 30) for line in range(1000)))
    rows = list(enumerate(texts, first_id))
    rows += [
        (None, generate_text("no id", 30)),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]
    return (
        rows
        + [(-7, "twice the same")] * 2
        + [(-8, "aaa loses"), (-8, "zzz wins"), (-8, None)]
    )


def resolve_texts_by_id(rows):
    """Map each non-null ID to its lexicographically greatest text, as the operators specify."""
    sorted_rows = sorted(
        (text or "", doc_id) for doc_id, text, *_ in rows if doc_id is not None
    )
    return {doc_id: text for text, doc_id in sorted_rows}


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table


def documents(rows):
    """Build an Arrow documents table from ``(doc_id, text[, source[, lang]])`` rows."""
    rows = [(*row, None, None)[:4] for row in rows]
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    return with_conflicting_columns(
        table.append_column("n_chars", pa.array(lengths, pa.int64()))
    )


def write_corpus(data_dir, docs=(), benchmark=(), labels=(), embeddings=()):
    def build_table(rows, **fields):
        records = [dict(zip(fields, row)) for row in rows]
        return with_conflicting_columns(
            pa.Table.from_pylist(records, pa.schema(fields))
        )

    tables = {
        "documents": documents(docs),
        "benchmark": build_table(benchmark, item_id=pa.int64(), text=pa.string()),
        "labels": build_table(
            labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "embeddings": build_table(
            embeddings, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_input_rows(data_dir, table, *columns):
    """Read the given columns of an input table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assert_equals_sql(df, query, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert sorted(map(tuple, df.collect())) == sorted(expected.fetchall())


def reference_token_ids(texts, vocabulary, eos_token_id):
    """Return the expected token IDs per document, encoding each text without chunking."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [eos_token_id]
        for doc_id, text in texts.items()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_nodes(df):
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
