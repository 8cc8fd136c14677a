"""Small input tables in which nearly every row is an edge case.

All data, including the deliberately malformed responses, is synthetic.
"""

import json
import random
from datetime import date, timedelta

from tests.support import make_arrival

SKILLS = [
    *[
        "Java",
        "java",
        " Java",
        "JAVA ",
        "Java  EE",
        "Java\xa0EE",
        "SQL",
        "SQL Server",
        "Go",
    ],
    *["C", "C++", "C#", ".NET", "++", "R&D", "100%", "a_b", "a|b", "\\E", 'say "hi"\\'],
    *[
        "Разработка",
        "РАЗРАБОТКА",
        "Caf\xe9",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "\N{ROCKET}",
    ],
    *[
        "\N{FULLWIDTH LATIN CAPITAL LETTER W}ide",
        "",
        " ",
        "\t",
        "two\nlines",
        "null",
        None,
    ],
]
LABELS = ["Full day", "full day", "Full day ", "Удалённо", "\U0001f680", "Ｗ", "", None]
KEYWORDS = ["developer", "Developer", "developer ", "analyst"]
KEYWORDS += ["", "C# & C++", "100%", "a/b=~*", "Ё"]
TITLES = [
    "Developer",
    "DEVELOPERS",
    "Разработчик C++",
    "R&D analyst",
    "devel",
    "100% ёж",
    "",
    None,
]
EMPLOYERS = [
    "Acme",
    " ACME ",
    "Bolt",
    "bolt",
    "Cog",
    "Дом",
    "ДОМ",
    "\tAcme",
    "",
    " ",
    None,
]
SALARY_BOUNDS = [
    None,
    None,
    0,
    -5,
    1,
    999,
    1000,
    1001,
    50_000,
    50_001,
    2**52,
    2**63 - 1,
]
DAYS = [date(2024, 1, 14), date(2024, 1, 15), date(2024, 1, 29), date(2024, 2, 14)]
DAYS += [date(2024, 2, 15), date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 14)]
DAYS += [date(2024, 3, 15), date(2024, 3, 30), date(2024, 3, 31), date(2023, 11, 30)]
INVALID_DATES = [
    None,
    "",
    "yesterday",
    "2024-02-30",
    "2024-2-1 10:00",
    " 2024-02-01",
    "2024-03",
]
INVALID_BODIES = [
    None,
    "",
    " \n",
    "null",
    " null ",
    "<html>",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "{",
    "{'id':1}",
]
INVALID_BODIES += [
    '{"id":1} tail',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    "{}",
    '{"errors":["busy"]}',
]
BAD_DETAILS = [
    {"key_skills": "Java"},
    {"key_skills": ["Java"]},
    {"schedule": "x"},
    {"area": []},
]
BAD_DETAILS += [{"salary": {"from": "much"}}, {"salary": {"to": 1.5}}]
BAD_IDS = [None, "x", "", "7 ", 1.5, True, str(2**63), {"n": 1}]
BAD_PAGES = [
    {"items": None},
    {"items": "none"},
    {"items": [1]},
    {"pages": "x"},
    {"found": 1.5},
]


def generate_edge_case_tables(seed):
    """Generate rows for each of the six input tables."""
    rng = random.Random(seed)
    searches = [
        {"search_id": search_id, "keyword": keyword, "as_of": rng.choice(DAYS[3:7])}
        for search_id, keyword in enumerate(
            KEYWORDS + ["developer", "developer", "analyst"]
        )
    ]
    return {
        "vacancies": [
            _generate_vacancy(rng, vacancy_id) for vacancy_id in range(-2, 400, 2)
        ],
        "vacancy_updates": _simulate_arrivals(
            rng, _generate_updates(rng), step=timedelta(hours=9)
        ),
        "searches": searches,
        "raw_pages": _simulate_arrivals(
            rng, _generate_pages(rng, searches), step=timedelta(seconds=30)
        ),
        "raw_details": _simulate_arrivals(
            rng,
            [{"body": _generate_detail_body(rng)} for _ in range(160)],
            step=timedelta(seconds=30),
        ),
        "vacancy_export": [
            {"line_no": line_no, "doc": _generate_dump_line(rng)}
            for line_no in range(160)
        ],
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.15 else value


def _generate_vacancy(rng, vacancy_id):
    def generate_label():
        return _maybe_null(
            rng, {"id": rng.choice(["a", "b", None]), "name": rng.choice(LABELS)}
        )

    skills = rng.choices(
        rng.choice([SKILLS, SKILLS[6:11]]), k=rng.choice([0, 1, 2, 4, 6, 9])
    )
    if rng.random() < 0.02:
        skills += [f"rare {n}" for n in rng.sample(range(90), 80)]
    description = "".join(
        rng.choice(SKILLS[:-1]) + rng.choice(" ,<_я7") for _ in range(5)
    )
    created_at = (
        f"{rng.choice(DAYS)}{rng.choice(['', 'T00:30:00+0300', 'T23:59:59-1100', 'x'])}"
    )
    employer_id = rng.choice([None, "", *map(str, range(5, 60))])
    currency = rng.choice(["RUR", "RUR", "rur", "", None])
    return {
        "id": vacancy_id,
        "name": rng.choice(TITLES),
        "salary": _maybe_null(
            rng,
            {
                "from": rng.choice(SALARY_BOUNDS),
                "to": rng.choice(SALARY_BOUNDS),
                "currency": currency,
            },
        ),
        "area": _maybe_null(
            rng, {"id": rng.choice(["1", "1", "", None]), "name": None, "url": None}
        ),
        "experience": generate_label(),
        "schedule": generate_label(),
        "employment": generate_label(),
        "description": rng.choice(
            [description, description, f"oper <b>{rng.choice(TITLES)}</b>", "", None]
        ),
        "key_skills": _maybe_null(
            rng, [_maybe_null(rng, {"name": name}) for name in skills]
        ),
        "employer": _maybe_null(
            rng,
            {
                "id": rng.choice(["5", employer_id]),
                "name": rng.choice(
                    [rng.choice(EMPLOYERS), f"Firm {rng.randrange(150)}"]
                ),
                "url": None,
            },
        ),
        "created_at": rng.choice(
            [created_at, created_at, created_at, rng.choice(INVALID_DATES)]
        ),
    }


def _generate_updates(rng):
    latest_by_id = {}
    for _ in range(300):
        vacancy_id = rng.choice([None, 4, 4, 4, rng.randrange(40), rng.randrange(40)])
        vacancy = _generate_vacancy(rng, vacancy_id)
        updated_fields = rng.sample(list(vacancy), rng.choice([0, 0, 1, 3]))
        latest_by_id[vacancy_id] = latest_by_id.get(vacancy_id, vacancy) | {
            name: vacancy[name] for name in updated_fields
        }
        yield latest_by_id[vacancy_id]


def _generate_detail_body(rng):
    vacancy_id = rng.randrange(-2, 60)
    record = _generate_vacancy(rng, rng.choice([vacancy_id, str(vacancy_id)])) | {
        "values": [1],
        "closed": None,
    }
    corruption_draw = rng.random()
    if corruption_draw < 0.15:
        return rng.choice(INVALID_BODIES)
    if corruption_draw < 0.35:
        record |= rng.choice([rng.choice(BAD_DETAILS), {"id": rng.choice(BAD_IDS)}])
    payload = {
        key: value
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    }
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_dump_line(rng):
    body = _generate_detail_body(rng)
    return body and body.replace('"id":', '"_id":', rng.choice([-1, -1, 2, 0]))


def _generate_pages(rng, searches):
    for search in searches + [{"search_id": 0, "keyword": "analyst"}]:
        for day in DAYS[:7]:
            for page_number in [-1, 0, 0, 1, 1, 2, 3, 4, 2**31 - 1]:
                if rng.random() < (0.8 if 0 <= page_number < 4 else 0.1):
                    request = {
                        "search_id": search["search_id"],
                        "keyword": search["keyword"],
                    }
                    yield request | {
                        "date_from": day,
                        "page": page_number,
                        "body": _generate_page_body(rng),
                    }


def _generate_page_body(rng):
    def generate_item():
        vacancy_id = rng.randrange(-2, 80)
        return _maybe_null(
            rng,
            {
                "id": rng.choice(
                    [vacancy_id, str(vacancy_id), vacancy_id, rng.choice(BAD_IDS)]
                )
            },
        )

    body = {
        "items": [generate_item() for _ in range(rng.choice([0, 1, 1, 2, 3, 3, 4, 6]))],
        "page": _maybe_null(rng, rng.randrange(3)),
        "pages": rng.choice([None, -1, 0, 1, 2, 2, 3, 9]),
        "found": _maybe_null(rng, rng.randrange(9)),
    }
    corruption_draw = rng.random()
    if corruption_draw < 0.08:
        return rng.choice(INVALID_BODIES)
    return json.dumps(body | rng.choice(BAD_PAGES) if corruption_draw < 0.15 else body)


def _simulate_arrivals(rng, records, step):
    """Add sequence numbers and tied or out-of-order fetch times, then inject duplicates."""

    def sample_offset_seconds():
        extra_delay = timedelta(9 if rng.random() < 0.05 else 0)
        return (step * rng.randrange(-220, 140) + extra_delay).total_seconds()

    arrivals = [
        record | make_arrival(3 * i, sample_offset_seconds())
        for i, record in enumerate(records)
    ]
    arrivals += rng.choices(arrivals, k=len(arrivals) // 8)
    rng.shuffle(arrivals)
    return arrivals
