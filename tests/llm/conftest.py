import pytest

from jobtide.llm.corpus import read_table
from tests.llm.support import write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes rows as corpus tables in a new directory."""
    return lambda docs=(), **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, **rows_by_table
    )


@pytest.fixture
def frame(spark, corpus):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows."""
    return lambda docs: read_table(spark, corpus(docs), "documents")
