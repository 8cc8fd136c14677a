import itertools
import random
import re

import pytest

from jobtide.llm import jaccard_join, queries, sql
from jobtide.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    assert_equals_sql,
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
    resolve_texts_by_id,
    word,
)


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_edges(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = set()
    for a, b in itertools.combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            edges.add((a, b))
    return edges


def brute_force_components(texts, width, percent):
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_edges(texts, width, percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles(text, width)), min(components[n])) for n, text in texts.items()
    )


def generate_near_duplicates(seed, count):
    """Generate texts of varying length from a small vocabulary, mostly by editing earlier ones."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        new_text = generate_text(i, rng.choice([1, 3, 6, 12, 40, 150]), vocabulary=40)
        words = (
            rng.choice(texts) if texts and rng.random() < 0.85 else new_text
        ).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            inserted = [word(rng.randrange(40))] * rng.randrange(2)
            words[position : position + rng.randrange(2)] = inserted
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    ids = rng.sample(range(1000), count)
    return [(n, text.upper() if n % 5 == 0 else text) for n, text in zip(ids, texts)]


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 50), (5, 100)])
def test_link_counts_and_components_match_brute_force(
    frame, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_TILE", 8)
    rows = generate_near_duplicates(width, 350) + make_edge_case_rows()
    texts = resolve_texts_by_id(rows)
    join = JaccardJoin(frame(rows), width, percent)
    assert sorted(join.components().collect()) == brute_force_components(
        texts, width, percent
    )
    endpoints = list(itertools.chain(*brute_force_edges(texts, width, percent)))
    assert dict(join.link_counts().collect()) == {
        doc_id: endpoints.count(doc_id) for doc_id in texts
    }


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(frame):
    words = [word(i) for i in range(23)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    rows += [(4, "Éa B"), (5, "ÉA b"), (6, "éa b")]
    pairs = JaccardJoin(frame(rows), 4, 85).pairs()
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 17, 20), (4, 5, 1, 1)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    base = generate_text("base", 200).split()
    rows = [
        (n, " ".join(base[: n % 200] + [f"own{n}"] + base[n % 200 :]))
        for n in range(1500)
    ]
    pair_counts = []
    original_compare = jaccard_join.compare_texts

    def compare_spy(pairs, width):
        pair_counts.append(pairs.count())
        return original_compare(pairs, width)

    monkeypatch.setattr(jaccard_join, "compare_texts", compare_spy)
    join = JaccardJoin(frame(rows), 4, 85)
    assert {row.component_id for row in join.components().collect()} == {0}
    assert sum(pair_counts) < 3 * len(rows)


def test_prefix_extends_only_while_next_posting_list_is_cheap(frame):
    rows = [
        (1, "a b c d e common"),
        (2, "a b c d f common"),
        (3, "g h common"),
        (4, "h g common"),
    ]
    rows += [(n, f"own{n} common") for n in range(10, 200)]
    matches = {
        n: row.matches
        for n, row in collect_by_doc_id(JaccardJoin(frame(rows), 1, 70).index).items()
    }
    assert matches[3] < 3 and matches[1] < jaccard_join.MAX_MATCHES

    texts = [(1, generate_text(1, 400)), (2, generate_text(1, 401))]
    assert (
        collect_by_doc_id(JaccardJoin(frame(texts)).index)[1].matches
        == jaccard_join.MAX_MATCHES
    )


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir)
    assert_equals_sql(result, sql.NEAR_DUPLICATE_GROUPS, sample_dir)
