import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from jobtide.core import minhash
from jobtide.core.graph import LINKS_PER_LIST, RANK_TOLERANCE, with_connected_components
from jobtide.core.minhash import find_similar_pairs
from jobtide.core.pairs import count_pairs_in_groups, count_pairs_in_sets
from jobtide.operators.rivals import HASHES_PER_BAND, find_similar_vacancies
from jobtide.plans.market import similar_vacancies
from jobtide.plans.skills import skill_centrality
from jobtide.sources.inputs import read_input
from tests.support import (
    load_reference_vacancies,
    rows,
    count_shuffled_rows,
    make_vacancy,
)


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_pair_counts_are_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    sets = [
        sorted(rng.sample("abcdefghijklmnop", rng.randrange(14))) for _ in range(30)
    ] * 2
    counts = Counter(pair for members in sets for pair in combinations(members, 2))
    expected = sorted((*pair, count) for pair, count in counts.items())

    baskets = spark.createDataFrame(
        list(enumerate(sets)), "basket long, members array<string>"
    )
    memberships = baskets.select("basket", explode("members").alias("member"))
    assert rows(count_pairs_in_sets(baskets, col("members"), block_size)) == expected
    assert (
        rows(count_pairs_in_groups(memberships, "basket", "member", block_size))
        == expected
    )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(399)]
    star = [(400, node) for node in range(400, 600)]
    edges = spark.createDataFrame(chain + star + [(600, 600)], "a long, b long")
    components = with_connected_components(spark.range(602).toDF("node"), edges)
    summary = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert rows(summary.drop("component")) == [
        (0, 399, 400),
        (400, 599, 200),
        (600, 600, 1),
        (601, 601, 1),
    ]


def _assert_page_rank(spark, data_dir):
    result = rows(skill_centrality(spark, data_dir))
    skill_sets = [
        vacancy["skills"]
        for vacancy in load_reference_vacancies(data_dir)
        if len(vacancy["skills"]) > 1
    ]
    index = {
        skill: position
        for position, skill in enumerate(sorted(set().union(*skill_sets)))
    }
    assert [row[0] for row in result] == list(index)
    if not index:
        return

    weights = np.zeros((len(index), len(index)))
    for skills in skill_sets:
        positions = [index[skill] for skill in skills]
        weights[np.ix_(positions, positions)] += 1
    np.fill_diagonal(weights, 0)
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))

    scores = np.array([row[2] for row in result])
    assert [row[1] for row in result] == list((weights > 0).sum(axis=0))
    assert np.abs(scores - expected).sum() <= RANK_TOLERANCE
    assert scores.sum() == pytest.approx(1, abs=1e-12)


def test_centrality_matches_exact_page_rank(spark, any_dir):
    _assert_page_rank(spark, any_dir)


@pytest.mark.parametrize("spokes", [1, LINKS_PER_LIST + 50])
def test_centrality_on_star_graph(spark, tables, spokes):
    star = [make_vacancy(i, ["hub", f"spoke {i}"]) for i in range(spokes)]
    _assert_page_rank(spark, tables(vacancies=star))


def _assert_similar_vacancies(spark, data_dir):
    vacancies = {
        vacancy["id"]: vacancy
        for vacancy in load_reference_vacancies(data_dir)
        if len(vacancy["skills"]) >= 3 and vacancy["employer_id"] is not None
    }

    def similarity(left, right):
        if left["employer_id"] == right["employer_id"]:
            return 0
        return len(left["skills"] & right["skills"]) / len(
            left["skills"] | right["skills"]
        )

    best_scores = {
        key: max(similarity(vacancy, other) for other in vacancies.values())
        for key, vacancy in vacancies.items()
    }
    matches = rows(similar_vacancies(spark, data_dir))
    assert len({row[0] for row in matches}) == len(matches)
    assert all(
        similarity(vacancies[a], vacancies[b]) == score >= 0.6
        for a, b, score in matches
    )
    assert len(matches) >= 0.97 * sum(score >= 0.6 for score in best_scores.values())
    assert sum(
        score >= best_scores[key] - 0.1 for key, _, score in matches
    ) >= 0.97 * len(matches)


def test_similar_vacancies_approximate_brute_force_results(spark, any_dir):
    _assert_similar_vacancies(spark, any_dir)


def test_similar_vacancies_with_few_distinct_skills_and_large_buckets(spark, tables):
    rng = random.Random(1)
    skill_lists = [
        rng.sample("abcdefghijklmnopqrst", rng.randint(3, 14)) for _ in range(1500)
    ]
    vacancies = [
        make_vacancy(key, skills, employer=str(key % 50))
        for key, skills in enumerate(skill_lists)
    ]
    _assert_similar_vacancies(spark, tables(vacancies=vacancies))


def test_large_dissimilar_sets_produce_few_candidate_pairs(spark):
    rng = random.Random(2)
    records = [(key, rng.sample(range(200), 15), key) for key in range(2000)]
    sets = spark.createDataFrame(records, "key long, members array<long>, owner long")
    assert find_similar_pairs(sets, bands=22, hashes=HASHES_PER_BAND).count() < 20_000


def _make_overlapping_sets(spark):
    rng = random.Random(4)
    records = [
        (key, rng.sample(range(10), rng.randint(6, 10)), key % 7) for key in range(400)
    ]
    return spark.createDataFrame(records, "key long, members array<long>, owner long")


def test_overlapping_sets_are_shuffled_once_per_band_without_shuffling_pairs(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sets, bands = _make_overlapping_sets(spark), 5
    assert (
        0
        < count_shuffled_rows(find_similar_pairs(sets, bands, HASHES_PER_BAND))
        <= (bands + 1) * sets.count()
    )


@pytest.mark.parametrize("stride", [1, 3])
def test_similar_pairs_are_independent_of_hot_bucket_detection(
    spark, monkeypatch, stride
):
    sets = _make_overlapping_sets(spark)
    without_hot_buckets = rows(find_similar_pairs(sets, 5, HASHES_PER_BAND, 0.6))
    monkeypatch.setattr(minhash, "SAMPLE_STRIDE", stride)
    assert (
        rows(find_similar_pairs(sets, 5, HASHES_PER_BAND, 0.6))
        == without_hot_buckets
        != []
    )


def test_similar_vacancies_with_short_and_long_skill_lists(spark, tables):
    rng = random.Random(12)
    skill_sets = [rng.sample(range(120), size) for size in [*range(3, 22), 40, 90] * 2]

    def perturb_skills(skill_ids):
        sampled_ids = rng.sample(
            skill_ids, len(skill_ids) - rng.randrange(len(skill_ids) // 3 + 1)
        )
        return [
            f"skill {skill_id}"
            for skill_id in sampled_ids + rng.sample(range(400), rng.randrange(3))
        ]

    vacancies = [
        make_vacancy(
            i, perturb_skills(rng.choice(skill_sets)), employer=rng.choice("aaaaabc")
        )
        for i in range(400)
    ]
    _assert_similar_vacancies(spark, tables(vacancies=vacancies))


@pytest.mark.parametrize("length", [5, 20])
def test_many_near_duplicates_are_matched_without_all_pairs_comparison(
    spark, tables, length
):
    shared_skills = [f"core {i}" for i in range(length)]
    vacancies = [
        make_vacancy(key, [*shared_skills, f"own {key}"], employer=str(key))
        for key in range(40_000)
    ]
    matches = find_similar_vacancies(
        read_input(spark, tables(vacancies=vacancies), "vacancies")
    )
    assert rows(matches.groupBy("similarity").count()) == [
        (length / (length + 2), len(vacancies))
    ]
