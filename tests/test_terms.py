import random

import pytest

from jobtide.cli import jobs
from jobtide.core.terms import AutomatonSearch, JoinSearch, TermFinder
from jobtide.plans import sql
from tests.support import assert_same_table, rows, run_sql

# Letters, decimal and non-decimal digits, and characters that are special in patterns or in UTF-16.
ALPHABET = [
    "a",
    "a",
    "b",
    "я",
    "7",
    "²",
    " ",
    "\n",
    ".",
    "+",
    "_",
    "%",
    "\\",
    "E",
    "\U0001f680",
]
ALPHABET += ["\N{MATHEMATICAL BOLD SMALL A}", "\x02", "\x03"]


@pytest.fixture
def no_automaton(monkeypatch):
    monkeypatch.setattr("jobtide.core.terms.MAX_AUTOMATON_CHARACTERS", 0)


def _contains_term(text, term, whole_words):
    def is_word_boundary(position):
        return not 0 <= position < len(text) or not (
            text[position].isalpha() or text[position].isdecimal()
        )

    return any(
        text.startswith(term, start)
        and (
            not whole_words
            or not term
            or is_word_boundary(start - 1)
            and is_word_boundary(start + len(term))
        )
        for start in range(len(text) + 1)
    )


@pytest.mark.parametrize("method", [AutomatonSearch, JoinSearch])
@pytest.mark.parametrize("whole_words", [False, True])
def test_search_methods_match_brute_force(spark, request, whole_words, method):
    if method is JoinSearch:
        request.getfixturevalue("no_automaton")
    rng = random.Random(3)

    def random_text():
        return rng.choice(
            [None, "", *["".join(rng.choices(ALPHABET, k=rng.randrange(30)))] * 6]
        )

    records = [(key, random_text(), random_text()) for key in range(150)]
    records.append((150, None, "b" * 60_000 + " at the very end"))
    substrings = [
        record[1][3 : 3 + rng.randrange(9)] for record in records if record[1]
    ]
    terms = {*substrings, "", "\\E", "very end", "absent"}

    terms_df = spark.createDataFrame([(term,) for term in terms], "term string")
    finder = TermFinder(terms_df, whole_words)
    assert isinstance(finder.search, method)
    texts_df = spark.createDataFrame(
        records + records[:1], "key long, title string, body string"
    )
    matches = rows(finder.find(texts_df, "key", ["title", "body"]))

    def expected_terms(*fields):
        texts = [field for field in fields if field is not None]
        return sorted(
            t
            for t in terms
            if any(_contains_term(text, t, whole_words) for text in texts)
        )

    assert [(key, sorted(matched_terms)) for key, matched_terms in matches] == [
        (key, expected_terms(title, body)) for key, title, body in records[:1] + records
    ]


@pytest.mark.parametrize(
    "name", ["match_saved_searches", "skills_in_descriptions", "stream_keyword_alerts"]
)
def test_jobs_match_sql_when_dictionary_exceeds_automaton_limit(
    spark, odd_dir, no_automaton, name
):
    assert_same_table(
        jobs()[name](spark, odd_dir), run_sql(odd_dir, sql.build_statement(name))
    )


def test_search_methods_agree_on_unicode_word_boundaries(spark, request):
    suffixes = [
        "\ua7c1",
        "\U00031350",
        "\N{SUPERSCRIPT TWO}",
        "\N{THAI DIGIT ONE}",
        "я",
    ]
    texts_df = spark.createDataFrame(
        enumerate(f"go{char}" for char in suffixes), ["key", "text"]
    )

    def find_matches():
        finder = TermFinder(
            spark.createDataFrame([("go",)], "term string"), whole_words=True
        )
        return rows(finder.find(texts_df, "key", ["text"]))

    automaton_rows = find_matches()
    request.getfixturevalue("no_automaton")
    assert find_matches() == automaton_rows and automaton_rows[2:] == [
        (2, ["go"]),
        (3, []),
        (4, []),
    ]


def test_very_long_term_requires_full_match(spark):
    term = "ab" * 300_000
    finder = TermFinder(spark.createDataFrame([(term,)], "term string"))
    assert isinstance(finder.search, AutomatonSearch)
    texts_df = spark.createDataFrame(
        [(1, f"x{term}x"), (2, term[:-1])], "key long, text string"
    )
    assert rows(finder.find(texts_df, "key", ["text"])) == [(1, [term]), (2, [])]


@pytest.mark.parametrize(("terms", "found"), [([], []), ([("",)], [""])])
def test_handles_empty_dictionary_and_empty_term(spark, terms, found):
    finder = TermFinder(spark.createDataFrame(terms, "term string"))
    texts_df = spark.createDataFrame([(1, "x"), (2, None)], "key long, text string")
    assert rows(finder.find(texts_df, "key", ["text"])) == [(1, found), (2, [])]
