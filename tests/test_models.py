"""Model tests. Predictions are evaluated on vacancies held out from training."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, permutations, product
from statistics import median

import numpy as np
import pytest

from jobtide.core import solver
from jobtide.core.gram import gram_product
from jobtide.core.prefix_join import find_candidate_pairs
from jobtide.core.scratch import materialize
from jobtide.models.suggestions import EVIDENCE_UNIT, SMOOTHING_ROWS
from jobtide.plans import learning
from jobtide.plans.learning import CUTOFF
from tests.support import get_final_plan, load_reference_vacancies, rows, make_vacancy

pytestmark = pytest.mark.filterwarnings("error:.*has not converged")


def _split_at_cutoff(data_dir):
    dated_records = [
        record for record in load_reference_vacancies(data_dir) if record["day"]
    ]
    holdout = {
        record["id"]: record for record in dated_records if record["day"] >= CUTOFF
    }
    return [record for record in dated_records if record["day"] < CUTOFF], dict(
        sorted(holdout.items())
    )


def _most_common(names, limit):
    counts = Counter(names)
    return sorted(counts, key=lambda name: (-counts[name], name))[:limit]


def _mask_target_field(tables, data_dir, field):
    train, holdout = _split_at_cutoff(data_dir)
    return tables(
        vacancies=train + [record | {field: None} for record in holdout.values()]
    )


def test_salary_prediction_beats_median_baseline_without_target_leakage(
    spark, tables, sample_dir
):
    train, holdout = _split_at_cutoff(sample_dir)
    baseline = median(
        record["pay"]
        for record in train
        if record["pay"] and record["currency"] == "RUR"
    )
    result = rows(learning.predict_salary(spark, sample_dir))
    assert [row[0] for row in result] == list(holdout)

    error = median(
        abs(math.log(predicted / pay)) for _, pay, predicted in result if pay
    )
    assert error <= 0.6 * median(
        abs(math.log(baseline / pay)) for _, pay, _ in result if pay
    )

    masked_result = rows(
        learning.predict_salary(spark, _mask_target_field(tables, sample_dir, "salary"))
    )
    assert [row[2] for row in masked_result] == pytest.approx(
        [row[2] for row in result]
    )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_premiums_match_closed_form_ridge_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records_with_pay = [
        record
        for record in load_reference_vacancies(data_dir)
        if record["pay"] and record["currency"] is not None
    ]
    salaries_by_currency = defaultdict(list)
    for record in records_with_pay:
        salaries_by_currency[record["currency"]].append(record["pay"])
    medians = {
        currency: median(salaries)
        for currency, salaries in salaries_by_currency.items()
    }
    inliers = [
        record
        for record in records_with_pay
        if 0.1 <= record["pay"] / medians[record["currency"]] <= 10
    ]

    def extract_features(record):
        fields = {"currency": record["currency"], "level": record["level"]}
        fields["area"] = (record["area"] or {}).get("id")
        return {*fields.items(), *(("skill", name) for name in record["skills"])}

    counts = Counter(
        feature for record in inliers for feature in extract_features(record)
    )
    design = np.array(
        [
            [feature in features for feature in counts]
            for features in map(extract_features, inliers)
        ],
        float,
    )
    design = design.reshape(len(inliers), len(counts))
    penalty = np.diag([10.0 * (field != "currency") for field, _ in counts])
    log_pay = np.log([record["pay"] for record in inliers])
    coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ log_pay)
    assert rows(learning.skill_pay_premiums(spark, data_dir)) == sorted(
        (name, counts[field, name], pytest.approx(math.exp(coefficient), rel=1e-3))
        for (field, name), coefficient in zip(counts, coefficients)
        if field == "skill"
    )


def test_premium_solver_iterations_do_not_broadcast(spark, tables, monkeypatch):
    plans = []

    def record_plan_and_materialize(state_df):
        plans.append(get_final_plan(state_df))
        return materialize(state_df)

    monkeypatch.setattr(solver, "materialize", record_plan_and_materialize)
    vacancies = [
        make_vacancy(vacancy_id, [skill])
        | {"salary": {"from": amount, "currency": "RUR"}}
        for vacancy_id, (skill, amount) in enumerate([("Go", 1600), ("SQL", 100)] * 10)
    ]
    result = rows(learning.skill_pay_premiums(spark, tables(vacancies=vacancies)))
    assert result == [("Go", 10, pytest.approx(2)), ("SQL", 10, pytest.approx(0.5))]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize("entries_per_block", [20, 10_000])
def test_gram_product_is_independent_of_block_size(spark, entries_per_block):
    rng = random.Random(3)
    keys = range(-15, 15)
    key_lists = [rng.sample(keys, rng.randrange(9)) for _ in range(100)] + [list(keys)]
    values = [rng.uniform(-1, 1) for _ in keys]
    design = np.array(
        [[key in row_keys for key in keys] for row_keys in key_lists], float
    )

    design_df = spark.createDataFrame(
        list(enumerate(key_lists)), "id long, keys array<long>"
    )
    vector_df = spark.createDataFrame(list(zip(keys, values)), "key long, value double")
    with gram_product(design_df, entries_per_block) as multiply:
        result = dict(rows(multiply(vector_df)))
    assert result == pytest.approx(dict(zip(keys, design.T @ design @ values)))


def test_experience_prediction_beats_majority_baseline_without_target_leakage(
    spark, tables, sample_dir
):
    train, holdout = _split_at_cutoff(sample_dir)
    classes = _most_common(
        (record["level"] for record in train if record["level"] is not None), 4
    )
    result = rows(learning.predict_experience(spark, sample_dir))
    assert [row[:2] for row in result] == [
        (vacancy_id, record["level"]) for vacancy_id, record in holdout.items()
    ]
    assert {row[2] for row in result} <= set(classes)

    eval_rows = [row for row in result if row[1] in classes]
    gain = sum(
        (level == predicted) - (level == classes[0])
        for _, level, predicted in eval_rows
    )
    assert gain / len(eval_rows) >= 0.3

    masked_result_df = learning.predict_experience(
        spark, _mask_target_field(tables, sample_dir, "experience")
    )
    assert rows(masked_result_df, "id", "predicted") == [
        (row[0], row[2]) for row in result
    ]


def test_suggestions_beat_popularity_baseline_without_target_leakage(
    spark, tables, sample_dir
):
    train, holdout = _split_at_cutoff(sample_dir)
    top_skills = set(
        _most_common((name for record in train for name in record["skills"]), 5)
    )
    result = rows(learning.suggest_skills(spark, sample_dir))

    correct_count = sum(
        skill in holdout[vacancy_id]["skills"] for vacancy_id, _, skill in result
    )
    assert correct_count >= 4 * sum(
        len(top_skills & record["skills"]) for record in holdout.values()
    )
    masked_result_df = learning.suggest_skills(
        spark, _mask_target_field(tables, sample_dir, "key_skills")
    )
    assert rows(masked_result_df) == result


def test_models_recover_ground_truth_from_synthetic_data(spark, tables):
    rng = random.Random(7)
    level_multipliers = {"Junior": 1, "Middle": 1.5, "Senior": 2.5, "Ведущий": 4}

    def generate_vacancy(vacancy_id, role, level):
        amount = round(20_000 * (role + 1) * level_multipliers[level])
        in_thousands = vacancy_id < 10
        return make_vacancy(
            vacancy_id,
            rng.sample([f"Tool {role}.{i}" for i in range(5)], 4) + [None],
            name=f"{level} trade{role}",
            description=rng.choice([None, "", "<p>Apply now</p>"]),
            experience=level,
            salary={
                "from": amount // 1000 if in_thousands else amount,
                "to": 0,
                "currency": "RUR",
            },
            created_at=(
                "2024-02-29T23:59:59-1100" if vacancy_id < 1200 else "2024-03-01"
            ),
        )

    ground_truth = [
        (rng.randrange(12), rng.choice(list(level_multipliers))) for _ in range(1400)
    ]
    data_dir = tables(
        vacancies=[
            generate_vacancy(vacancy_id, *labels)
            for vacancy_id, labels in enumerate(ground_truth)
        ]
    )

    salaries = rows(learning.predict_salary(spark, data_dir))
    assert [row[2] for row in salaries] == pytest.approx(
        [row[1] for row in salaries], rel=0.1
    )
    levels = rows(learning.predict_experience(spark, data_dir), "id", "predicted")
    assert levels == [
        (vacancy_id, ground_truth[vacancy_id][1]) for vacancy_id in range(1200, 1400)
    ]
    suggestions = rows(learning.suggest_skills(spark, data_dir))
    assert all(
        skill.startswith(f"Tool {ground_truth[vacancy_id][0]}.")
        for vacancy_id, _, skill in suggestions
    )

    segments = rows(learning.segment_vacancies(spark, data_dir))
    contingency = Counter(
        (segment, ground_truth[vacancy_id][0]) for vacancy_id, _, segment in segments
    )
    majority_counts = [
        max(contingency[segment, role] for role in range(12)) for segment in range(12)
    ]
    assert sum(majority_counts) >= 0.7 * len(ground_truth)


@pytest.fixture(params=["odd", "empty", "nothing to learn", "one example"])
def thin_dir(request, tables, odd_dir):
    holdout = [
        make_vacancy(1, created_at="2024-03-01"),
        make_vacancy(2, name="Cook", created_at="2024-03-02"),
    ]
    salary = {"from": 900, "currency": "RUR"}
    train_record = make_vacancy(
        3, ["Knife", ""], experience="Any", salary=salary, created_at="2024-02-29"
    )
    datasets = {
        "empty": [],
        "nothing to learn": holdout,
        "one example": [*holdout, train_record],
    }
    return (
        tables(vacancies=datasets[request.param])
        if request.param in datasets
        else odd_dir
    )


def test_models_return_valid_output_for_sparse_or_edge_case_data(spark, thin_dir):
    train, holdout = _split_at_cutoff(thin_dir)

    salaries = rows(learning.predict_salary(spark, thin_dir), "id", "predicted_pay")
    assert [vacancy_id for vacancy_id, pay in salaries if 0 < pay < math.inf] == list(
        holdout
    )

    classes = _most_common(
        (record["level"] for record in train if record["level"] is not None), 4
    )
    levels = rows(learning.predict_experience(spark, thin_dir), "id", "predicted")
    assert [
        vacancy_id for vacancy_id, level in levels if level in (classes or [None])
    ] == list(holdout)

    train_skills = {name for record in train for name in record["skills"]}
    suggestions = rows(learning.suggest_skills(spark, thin_dir))
    ranks = range(1, min(5, len(train_skills)) + 1)
    assert [row[:2] for row in suggestions] == [
        (vacancy_id, rank) for vacancy_id in holdout for rank in ranks
    ]
    assert len(
        {
            (vacancy_id, skill)
            for vacancy_id, _, skill in suggestions
            if skill in train_skills
        }
    ) == len(suggestions)

    forecasts = rows(learning.forecast_skill_demand(spark, thin_dir), "forecast")
    assert all(0 <= value < math.inf for (value,) in forecasts)
    assert all(
        row[0] != row[2] for row in rows(learning.substitute_skills(spark, thin_dir))
    )
    _check_and_collect_segments(spark, thin_dir)


def _check_and_collect_segments(spark, data_dir):
    """Validate segment assignments and return each segment's normalized skill vectors."""
    records = load_reference_vacancies(data_dir)
    counts = Counter(name for record in records for name in record["skills"])
    vocabulary = {name for name, count in counts.items() if 200 * count >= len(records)}
    profiles = {
        record["id"]: record["skills"] & vocabulary
        for record in records
        if record["skills"] & vocabulary
    }

    result = rows(learning.segment_vacancies(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (vacancy_id, len(profile)) for vacancy_id, profile in profiles.items()
    )
    assignments = {(profiles[vacancy_id], segment) for vacancy_id, _, segment in result}
    assert len(assignments) == len(set(profiles.values()))
    vectors_by_segment = defaultdict(list)
    for vacancy_id, skill_count, segment in result:
        vectors_by_segment[segment].append(
            [
                (name in profiles[vacancy_id]) / math.sqrt(skill_count)
                for name in vocabulary
            ]
        )
    assert vectors_by_segment.keys() <= set(range(12))
    return [np.array(vectors) for vectors in vectors_by_segment.values()]


def test_segments_explain_part_of_the_variance(spark, sample_dir):
    def sum_squared_deviations(vectors):
        return ((vectors - vectors.mean(axis=0)) ** 2).sum()

    segments = _check_and_collect_segments(spark, sample_dir)
    assert len(segments) >= 10
    assert sum(map(sum_squared_deviations, segments)) <= 0.92 * sum_squared_deviations(
        np.concatenate(segments)
    )


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    records = load_reference_vacancies(large_dir)
    daily_counts = Counter(
        (name, record["day"]) for record in records for name in record["mentions"]
    )
    history_totals = Counter()
    for (name, day), count in daily_counts.items():
        if day and date(2023, 12, 1) <= day <= date(2024, 3, 17):
            history_totals[name] += count

    result = rows(learning.forecast_skill_demand(spark, large_dir))
    assert [row[:3] for row in result] == [
        (name, date(2024, 3, day), history_totals[name] / 108)
        for name in sorted(_most_common(history_totals, 50))
        for day in range(18, 32)
    ]
    error = sum(
        abs(forecast - daily_counts[name, day]) for name, day, _, forecast in result
    )
    assert error <= 0.6 * sum(
        abs(mean - daily_counts[name, day]) for name, day, mean, _ in result
    )


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tables
):
    def get_seasonal_volume(day):
        return 2 if day.weekday() >= 5 else 10

    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(122)]
    outliers = {date(2024, 3, 8): 1, date(2024, 3, 14): 900, date(2024, 3, 20): 14}
    volumes = {day: get_seasonal_volume(day) for day in days} | outliers
    vacancies = [
        make_vacancy(day.toordinal(), ["Go"] * count, created_at=str(day))
        for day, count in volumes.items()
    ]
    result = rows(learning.forecast_skill_demand(spark, tables(vacancies=vacancies)))
    assert [row[3] for row in result] == pytest.approx(
        [get_seasonal_volume(day) for day in days[-14:]]
    )


@pytest.mark.parametrize("unrelated", [0, 400_000])
def test_substitutes_share_context_but_do_not_cooccur(spark, tables, unrelated):
    rng = random.Random(5)
    vacancies = [make_vacancy(-1 - i, []) for i in range(unrelated)]
    for i in range(1200):
        role = rng.randrange(6)
        alternative = rng.choice(
            [f"Red {role}", f"Red {role}", f"red  {role}", f"Blue {role}"]
        )
        text_fields = {
            "name": f"trade{role}",
            "description": f"<p>We need task{role} done</p>",
        }
        vacancies.append(
            make_vacancy(i, [f"Core {role}", alternative, "Teamwork"], **text_fields)
        )

    result_df = learning.substitute_skills(spark, tables(vacancies=vacancies))
    assert rows(result_df, "skill", "substitute") == sorted(
        (f"{skill} {role}", f"{substitute} {role}")
        for role in range(6)
        for skill, substitute in [("Red", "Blue"), ("Blue", "Red")]
    )


def test_substitutes_exclude_pairs_with_low_expected_cooccurrence(spark, tables):
    skill_lists = (
        [["Core", "Red"]] * 12
        + [["Core", "Blue"]] * 12
        + [["Core"]] * 200
        + [["Other"]] * 900
    )
    data_dir = tables(
        vacancies=[make_vacancy(*args) for args in enumerate(skill_lists)]
    )
    assert rows(learning.substitute_skills(spark, data_dir)) == []


def test_finds_all_substitutes_when_many_skills_share_context(spark, tables):
    rng = random.Random(7)
    tasks = [f"task{i}" for i in range(8)]
    mentions = {f"Skill {i}": 1500 if i < 3 else 30 for i in range(200)}
    contexts = {
        skill: {"trade", *rng.sample(tasks, rng.randrange(6))} for skill in mentions
    }
    vacancy_skills = [skill for skill, count in mentions.items() for _ in range(count)]
    vacancies = [
        make_vacancy(i, [skill], name=" ".join(contexts[skill]))
        for i, skill in enumerate(vacancy_skills)
    ]
    vacancies += [
        make_vacancy(-1 - i, ["Other"]) for i in range(2 * len(vacancy_skills))
    ]

    doc_freq = Counter(word for skill in vacancy_skills for word in contexts[skill])
    expected_pairs = {}
    for left, right in permutations(sorted(mentions), 2):
        shared_words = contexts[left] & contexts[right]
        # Add 1 because each skill also appears in its own context set.
        similarity = len(shared_words) / math.sqrt(
            (len(contexts[left]) + 1) * (len(contexts[right]) + 1)
        )
        expected_cooccurrences = (
            mentions[left]
            * mentions[right]
            / min(doc_freq[word] for word in shared_words)
        )
        if similarity >= 0.3 and math.exp(-expected_cooccurrences) <= 0.01:
            expected_pairs[left, right] = similarity, expected_cooccurrences

    result_df = learning.substitute_skills(
        spark, tables(vacancies=vacancies), top=len(mentions)
    )
    actual_rows = rows(result_df, "skill", "substitute", "similarity", "expected")
    assert len(expected_pairs) > 500 and [row[:2] for row in actual_rows] == list(
        expected_pairs
    )
    assert np.allclose([row[2:] for row in actual_rows], list(expected_pairs.values()))


def test_prefix_filter_returns_every_similar_pair_exactly_once(spark):
    rng = random.Random(11)
    sets = [{0, *rng.sample(range(150), rng.randrange(50))} for _ in range(200)]
    # Add more identical sets than fit in one tile, and a pair with a cosine similarity of
    # exactly 0.3 that overlaps only on its most frequent members.
    sets += [{0, 1, 2}] * 100 + [set(range(200, 300)), set(range(200, 209))]
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if len(left & right) / math.sqrt(len(left) * len(right)) >= 0.3
    }
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "key long, members array<long>"
    )
    candidates = rows(find_candidate_pairs(sets_df, 0.3))
    assert (300, 301) in similar_pairs and similar_pairs <= set(candidates)
    assert len(candidates) == len(set(candidates)) < math.comb(len(sets), 2) / 2


def test_suggestions_match_brute_force_ranking(spark, tables):
    rng = random.Random(3)
    titles = [rng.sample([f"word{i}" for i in range(12)], 4) for _ in range(700)]
    skill_lists = [rng.sample([f"Skill {i}" for i in range(80)], 3) for _ in titles]
    days = ["2024-02-01"] * 600 + ["2024-03-01"] * 100
    vacancies = [
        make_vacancy(vacancy_id, skills, name=" ".join(title), created_at=day)
        for vacancy_id, (title, skills, day) in enumerate(
            zip(titles, skill_lists, days)
        )
    ]
    word_counts = Counter(word for title in titles[:600] for word in title)
    cooccurrences = Counter(
        pair for example in zip(titles[:600], skill_lists) for pair in product(*example)
    )

    def get_top_skills(title):
        scores = Counter()
        for (word, skill), count in cooccurrences.items():
            evidence = -math.log1p(-count / (word_counts[word] + SMOOTHING_ROWS))
            scores[skill] += math.ceil(evidence * EVIDENCE_UNIT) * (word in title)
        return _most_common(scores, 5)

    suggestions = rows(learning.suggest_skills(spark, tables(vacancies=vacancies)))
    assert [row[2] for row in suggestions] == [
        skill for title in titles[600:] for skill in get_top_skills(title)
    ]


def test_warns_when_fit_does_not_converge(spark, sample_dir, monkeypatch):
    for module in ("features", "segments"):
        monkeypatch.setattr(f"jobtide.models.{module}.ITERATION_LIMIT", 2)
    with pytest.warns(UserWarning, match="segment model has not converged"):
        learning.segment_vacancies(spark, sample_dir)
