"""Property-based tests for invariants that must hold for any input."""

from collections import Counter
from statistics import mean, median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.operators.merging import with_null_seq, upsert
from jobtide.operators.paging import accepted_pages
from jobtide.operators.salaries import summarize_pay
from jobtide.operators.statistics import (
    SKILL,
    add_tallies,
    compute_statistic,
    tally,
    tally_change,
)
from jobtide.sources.responses import decode_pages
from tests.support import make_df, make_page_response, rows, update, make_vacancy

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)

NAMES = st.none() | st.sampled_from(["Go", "go", ""]) | st.text(max_size=3)
SKILL_LISTS = st.none() | st.lists(NAMES, max_size=4)
CONTENTS = st.tuples(SKILL_LISTS, NAMES)


@few_examples
@given(lists=st.lists(SKILL_LISTS, max_size=12), partitions=st.integers(1, 5))
def test_skill_shares_match_reference_for_any_partition_count(spark, lists, partitions):
    vacancies = make_df(
        spark, [make_vacancy(*args) for args in enumerate(lists)]
    ).repartition(partitions)
    non_null_lists = [skills for skills in lists if skills is not None]
    mentions = Counter(
        name for skills in non_null_lists for name in skills if name is not None
    )
    assert dict(rows(compute_statistic(vacancies, SKILL))) == {
        name: count / len(non_null_lists) * 100 for name, count in mentions.items()
    }


@few_examples
@given(
    old=st.lists(CONTENTS, max_size=4),
    new=st.lists(st.tuples(st.integers(0, 5), CONTENTS), max_size=8),
)
def test_upsert_is_idempotent_and_incremental_tally_matches_full_recompute(
    spark, old, new
):
    existing = [
        make_vacancy(key, skills, schedule=label)
        for key, (skills, label) in enumerate(old)
    ]
    incoming = [
        update(seq, key, fields[0], schedule=fields[1])
        for seq, (key, fields) in enumerate(new)
    ]
    target = with_null_seq(make_df(spark, existing))
    updates = make_df(spark, incoming * 2, "vacancy_updates")

    merged = upsert(target, updates).drop("action")
    assert rows(upsert(merged, updates), "id", "seq") == rows(merged, "id", "seq")
    assert rows(add_tallies(tally(target), tally_change(target, updates))) == rows(
        tally(merged)
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4), st.integers(-1, 4), st.integers(0, 6), st.integers(-1, 4)
        ),
        min_size=20,
        max_size=60,
    )
)
def test_accepted_pages_match_sequential_pagination(spark, fetches):
    responses = [
        make_page_response(
            seq, page, list(range(item_count)), page_count, search_id=search_id
        )
        for seq, (search_id, page, item_count, page_count) in enumerate(fetches)
    ]
    latest = {fetch[:2]: fetch[2:] for fetch in fetches}
    expected = [
        (search_id, page)
        for search_id, page in sorted(latest)
        if page >= 0
        and all(latest.get((search_id, i), (0, 0))[0] for i in range(page + 1))
        and page <= max(latest[search_id, 0][1], 0)
    ]
    accepted = accepted_pages(decode_pages(make_df(spark, responses, "raw_pages")))
    assert rows(accepted, "search_id", "page") == expected


@few_examples
@given(
    st.lists(
        st.lists(st.integers(995, 1030) | st.integers(1, 10**12), min_size=1),
        min_size=4,
    )
)
def test_pay_summary_is_exact(spark, groups):
    records = [
        (group_id, float(pay))
        for group_id, salaries in enumerate(groups)
        for pay in salaries
    ]
    summary = summarize_pay(
        spark.createDataFrame(records, "number int, pay double"), ["number"]
    )
    assert rows(summary) == [
        (
            group_id,
            len(salaries),
            min(salaries),
            median(salaries),
            pytest.approx(mean(salaries)),
            max(salaries),
        )
        for group_id, salaries in enumerate(groups)
    ]
