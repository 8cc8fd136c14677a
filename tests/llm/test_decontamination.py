import itertools
import random

import pytest

from jobtide.llm import queries
from jobtide.llm.corpus import read_table
from jobtide.llm.decontamination import SeedScheme, drop_contaminated, find_overlaps
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
    resolve_texts_by_id,
    read_input_rows,
    word,
)


def collect_overlaps(spark, data_dir):
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    return sorted(map(tuple, find_overlaps(*tables).collect()))


def brute_force_overlaps(docs, items):
    """Find overlaps by checking every 13-word window at every item-document alignment."""
    overlaps = []
    for (doc_id, doc), (item_id, item) in itertools.product(docs, items):
        doc, item = dict(enumerate(doc.split())), item.split()
        for offset in range(-len(item), len(doc)):
            match_positions = [
                pos for pos, token in enumerate(item) if doc.get(pos + offset) == token
            ]
            windows = (
                [pos for pos in match_positions if 0 <= pos - start < 13]
                for start in match_positions
            )
            overlap_positions = [
                pos for window in windows if len(window) >= 11 for pos in window
            ]
            if overlap_positions:
                length = max(overlap_positions) - min(overlap_positions) + 1
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        min(overlap_positions) + offset,
                        min(overlap_positions),
                        length,
                    )
                )
    return sorted(overlaps)


def test_overlaps_match_brute_force(spark, corpus):
    rng = random.Random(2)
    items = [
        (n, generate_text(f"item {n}", rng.randint(11, 30), vocabulary=6))
        for n in range(12)
    ]
    docs = []
    for n in range(150):
        passage = rng.choice(items)[1].split()[rng.randrange(4) :]
        mutated = [
            word(rng.randrange(6)) if rng.random() < 0.2 else token for token in passage
        ]
        padding = [
            generate_text(f"{n} {side}", rng.randrange(15), 6) for side in range(2)
        ]
        docs.append((n, " ".join([padding[0], *mutated, padding[1]])))
    expected = brute_force_overlaps(docs, items)
    assert 50 < len(expected) < 150
    assert collect_overlaps(spark, corpus(docs, benchmark=items)) == expected


def test_overlap_allows_at_most_two_substitutions(spark, corpus):
    item = generate_text("item", 13).split()
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    docs = [
        (
            n,
            " ".join(
                "other" if pos in positions else token for pos, token in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    overlaps = collect_overlaps(spark, corpus(docs, benchmark=[(1, " ".join(item))]))
    assert [row[0] for row in overlaps] == list(range(78))


def test_finds_all_exact_matches_of_short_items(spark, corpus):
    items = [(n, generate_text(f"item {n}", n)) for n in range(1, 12)]
    texts = []
    for _, item in items:
        *prefix, last_word = item.split()
        texts += [
            item,
            f"before {item} between {item}",
            " ".join(["before", *prefix]),
            last_word,
        ]
    docs = list(enumerate(texts))
    expected = sorted(
        (doc_id, length, start, 0, length)
        for (doc_id, doc), (length, item) in itertools.product(docs, items)
        for start in range(len(doc.split()))
        if doc.split()[start : start + length] == item.split()
    )
    data_dir = corpus(docs, benchmark=items)
    assert collect_overlaps(spark, data_dir) == expected

    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    clean_ids = dict(docs).keys() - {row[0] for row in expected}
    assert (
        clean_ids and collect_by_doc_id(drop_contaminated(*tables)).keys() == clean_ids
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, corpus):
    long_text = generate_text("long", 20)
    short_text = generate_text("short", 9)
    tiny_text = generate_text("tiny", 5)
    items = [
        (None, long_text),
        (1, short_text),
        (1, short_text),
        (2, tiny_text),
        (3, None),
        (4, ""),
    ]
    halves = long_text.split()[:10], long_text.split()[10:]
    rows = make_edge_case_rows() + [
        (1, f"{generate_text(1, 50_000)}\n" + long_text.upper().replace(" ", ", - ")),
        (2, f"before {short_text} after"),
        (3, f"before {tiny_text} after"),
        (4, " ".join(halves[0])),
        (5, " ".join(halves[1])),
    ]
    results_by_id = collect_by_doc_id(
        queries.contaminated_documents(spark, corpus(rows, benchmark=items))
    )
    assert results_by_id.keys() == resolve_texts_by_id(rows).keys()
    flagged = sorted(tuple(row) for row in results_by_id.values() if row.contaminated)
    assert flagged == [(1, True, 1, 20), (2, True, 1, 9), (3, True, 1, 5)]


def test_empty_benchmark_flags_no_documents(spark, corpus):
    result_df = queries.contaminated_documents(
        spark, corpus([(1, generate_text(1, 40))])
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, False, 0, 0)]


def test_seed_scheme_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("1111111",))


def test_flags_all_verbatim_matches_in_sample_data(spark, sample_dir):
    items = [text for (text,) in read_input_rows(sample_dir, "benchmark", "text")]
    docs = read_input_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    result_df = queries.contaminated_documents(spark, sample_dir).filter("contaminated")
    assert (
        verbatim_ids
        and verbatim_ids <= collect_by_doc_id(result_df).keys()
        and result_df.count() < 1.5 * len(verbatim_ids)
    )
