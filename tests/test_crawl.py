from datetime import date

from jobtide.operators.crawl import PAGES_PER_BLOCK
from jobtide.plans import crawl
from tests.support import DAY, make_page_response, rows

# Synthetic page contents. A list holds vacancy ids; an omitted page was never saved.
FULL = [1]
EMPTY = []
NO_ITEMS = "{}"
CORRUPT = '{"items":[{"id":1}],"pages":"x"}'

# Each case: (page count reported by page 0, saved pages, accepted pages, resume page and reason).
PAGINATION_CASES = [
    (2, {0: FULL, 1: FULL, 2: EMPTY}, [0, 1], None),
    (2, {0: FULL, 1: FULL, 2: FULL, 3: FULL}, [0, 1, 2], None),
    (2, {0: FULL, 1: FULL}, [0, 1], (2, "missing")),
    (3, {0: FULL, 1: EMPTY, 2: FULL}, [0], None),
    (3, {0: FULL, 2: FULL}, [0], (1, "missing")),
    (3, {0: FULL, 1: NO_ITEMS, 2: FULL}, [0], (1, "failed")),
    (3, {0: FULL, 1: CORRUPT, 2: FULL}, [0], (1, "failed")),
    (3, {0: EMPTY, 1: FULL}, [], None),
    (3, {0: None, 1: FULL}, [], (0, "failed")),
    (3, {-1: FULL, 1: FULL}, [], (0, "missing")),
    (None, {0: FULL, 1: FULL}, [0], None),
    (-1, {0: FULL, 1: CORRUPT}, [0], None),
    (2**31 - 1, {0: FULL, 1: FULL}, [0, 1], (2, "missing")),
]


def test_pagination_accepts_and_resumes_expected_pages(spark, tables):
    data_dir = tables(
        raw_pages=[
            make_page_response(
                10 * case_id + page, page, content, page_count, search_id=case_id
            )
            for case_id, (page_count, saved_pages, _, _) in enumerate(PAGINATION_CASES)
            for page, content in saved_pages.items()
        ],
        searches=[
            {"search_id": case_id, "keyword": "developer", "as_of": date(2024, 2, 15)}
            for case_id in range(len(PAGINATION_CASES))
        ],
    )
    assert rows(crawl.accepted_pages(spark, data_dir), "search_id", "page") == [
        (case_id, page)
        for case_id, case in enumerate(PAGINATION_CASES)
        for page in case[2]
    ]
    resume_df = crawl.resume_page_requests(spark, data_dir)
    assert rows(
        resume_df.filter(resume_df["date_from"] == DAY), "search_id", "page", "reason"
    ) == [
        (case_id, *case[3]) for case_id, case in enumerate(PAGINATION_CASES) if case[3]
    ]


def test_uses_latest_page_fetch_even_if_it_failed(spark, tables):
    responses = [
        make_page_response(1, 0, None),
        make_page_response(2, 0, FULL, 2),
        make_page_response(3, 1, FULL),
        make_page_response(4, 1, None),
    ]
    assert rows(
        crawl.accepted_pages(spark, tables(raw_pages=responses)), "page", "seq"
    ) == [(0, 2)]


def test_trailing_month_is_a_calendar_month(spark, tables):
    expected = {
        date(2023, 3, 1): (date(2023, 2, 1), 28),
        date(2024, 3, 1): (date(2024, 2, 1), 29),
        date(2024, 5, 15): (date(2024, 4, 15), 30),
        date(2024, 3, 31): (date(2024, 2, 29), 31),
        date(2024, 2, 29): (date(2024, 1, 29), 31),
    }
    searches = [
        {"search_id": day.toordinal(), "keyword": "", "as_of": day} for day in expected
    ]
    windows = rows(crawl.day_windows(spark, tables(searches=searches)))
    for as_of, (first_day, count) in expected.items():
        search_windows = [row for row in windows if row[0] == as_of.toordinal()]
        assert (search_windows[0][1], len(search_windows), search_windows[-1][2]) == (
            first_day,
            count,
            as_of,
        )


def test_keyword_is_url_encoded(spark, tables):
    data_dir = tables(raw_pages=[make_page_response(1, 0, EMPTY, keyword="C# & C++")])
    assert rows(
        crawl.page_requests(spark, data_dir, base_url="http://board.test/%s"), "url"
    ) == [
        (
            "http://board.test/%s?text=C%23+%26+C%2B%2B"
            "&date_from=2024-02-01&date_to=2024-02-02&page=0&per_page=100",
        )
    ]


def test_requests_every_page_when_count_spans_multiple_blocks(spark, tables):
    page_count = 2 * PAGES_PER_BLOCK
    requests_df = crawl.page_requests(
        spark, tables(raw_pages=[make_page_response(1, 0, FULL, page_count)])
    )
    assert rows(requests_df, "page") == [(page,) for page in range(page_count + 1)]
