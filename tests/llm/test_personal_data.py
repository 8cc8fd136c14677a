"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np

from jobtide.llm import queries
from jobtide.llm.personal_data import estimate_accuracies, find_personal_data
from tests.llm.support import (
    assert_no_python_nodes,
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
    resolve_texts_by_id,
    read_input_rows,
)


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_spans(actual, texts):
    for doc_id, text in texts.items():
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in BASE_RULES.items()
            if kind != "email" or "@" in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        row = actual[doc_id]
        assert row.spans.split(",")[: len(expected_spans)] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        for kind in BASE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(f"{kind}:") for span in expected_spans
            )


def test_base_spans_match_reference_regexes(spark, corpus):
    fragments = [
        *"..@@+-  ()\n_1😀é",
        "a@b.c",
        "x.y",
        "255",
        "256",
        "007",
        "1.2.3",
        "10.0.0.1",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "+49",
        "AB12",
    ]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(1500)
    ] + make_edge_case_rows()
    actual = collect_by_doc_id(queries.personal_data_spans(spark, corpus(rows)))
    assert actual.keys() == resolve_texts_by_id(rows).keys()
    assert_base_spans(actual, resolve_texts_by_id(rows))
    assert all(
        sum(row[f"n_{kind}"] for row in actual.values()) > 100 for kind in BASE_RULES
    )


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark, corpus):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "a@b.c " * 20_000,
    ]
    texts += ["+1" + "(" * 200_000, "a." * 100_000, "Ab " * 50_000, "f:" * 100_000]
    actual = collect_by_doc_id(
        queries.personal_data_spans(spark, corpus(list(enumerate(texts))))
    )
    assert [actual[n].spans.count(":") // 2 for n in range(8)] == [
        0,
        0,
        1,
        20_000,
        0,
        0,
        0,
        0,
    ]


def test_labeler_votes_add_spans_without_false_positives(frame):
    positives = {
        "spelled_email": ("write to {} soon", "jo.doe [at] example [dot] org"),
        "ipv6": ("seen from {} today", "2001:db8::8a2e:370:7334"),
        "short_card": ("paid by amex {} then", "3782 822463 10005"),
        "local_phone": ("please call {} now", "030 555 0199"),
        "social_security": ("with ssn {} on file", "078-05-1120"),
        "iban": ("pay into {} please", "DE89 3704 0044 0532 0130 00"),
        "secret": ("the password={} works", "k3j9x7q2m8z4w6p1r5"),
        "name": ("as Dr {} said", "Quilla Vantongeren"),
        "phone": ("call {} now", "+1 (202) 555-0142"),
    }
    negatives = [
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "in New Jersey",
        "at 10:30:15",
    ]
    negatives += [
        "order 030 555 0199",
        "the Great Plains",
        "version 1.2.3.400",
        generate_text(1, 300),
    ]
    texts = [
        template.format(value) for template, value in positives.values()
    ] + negatives
    spans = find_personal_data(frame(list(enumerate(texts))))
    assert_no_python_nodes(spans)
    actual = [
        (row.kind, texts[row.doc_id][row.start : row.end])
        for row in sorted(spans.collect())
    ]
    assert actual == [(kind, value) for kind, (_, value) in positives.items()]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert np.allclose(
        estimate_accuracies(vote_patterns, counts), accuracies, atol=0.02
    )


def test_preserves_base_spans_and_ignores_plain_prose_in_sample_data(spark, sample_dir):
    texts = dict(read_input_rows(sample_dir, "documents", "doc_id", "text"))
    actual = collect_by_doc_id(queries.personal_data_spans(spark, sample_dir))
    assert_base_spans(actual, texts)
    assert not any(
        actual[n].spans for n, text in texts.items() if not re.search("[0-9]", text)
    )
