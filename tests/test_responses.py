"""Tests for response decoding. The malformed bodies below are synthetic."""

from jobtide.sources.documents import decode_vacancy_documents
from jobtide.sources.responses import decode_details, decode_pages, select_rejected
from tests.support import make_detail_response, make_df, make_page_response, rows

DETAIL_OUTCOMES = {
    "usable": [
        '{"id":"7"}',
        '{"id":7}',
        ' {"unknown":[1], "id":7}\n',
        '{"id":7,"salary":null}',
    ],
    "no_body": [None, "", " \r\n", "null", " null\t"],
    "corrupt": [
        '{"id":"7"',
        '[{"id":"7"}]',
        "<html>busy</html>",
        '{"id":7} trailing',
        '{"id":7}]',
        '{"id":7}]}',
        '{"id":7},{"id":8}',
        "{'id':7}",
        '{"id":7,"other":NaN}',
        '{"id":7,"key_skills":"Java"}',
        '{"id":7,"key_skills":{"name":"Java"}}',
        '{"id":7,"key_skills":[{"name":"Go"},"Java"]}',
        '{"id":7,"schedule":""}',
        '{"id":7,"salary":{"from":1.5}}',
        '{"id":7,"salary":{"to":9223372036854775808}}',
        '{"salary":{"from":"by talks"}}',
    ],
    "no_id": [
        "{}",
        '{"id":null}',
        '{"id":"x"}',
        '{"id":7.5}',
        '{"id":"9223372036854775808"}',
    ],
}
PAGE_OUTCOMES = {
    "full": [
        '{"items":[{"id":1}]}',
        '{"items":[null]}',
        '{"items":[{"name":[]}],"pages":-1}',
    ],
    "empty": ['{"items":[],"pages":3}'],
    "no_items": ["{}", '{"items":null,"found":2}', '{"errors":["busy"]}'],
    "no_body": [None, "", "null"],
    "corrupt": [
        '{"items":[{"id":1}',
        '{"items":[1]}',
        '{"items":{"id":1}}',
        '{"items":[{"id":1}],"pages":"x"}',
        '{"items":[{"id":1}],"found":2147483648}',
    ],
}


def _flatten_cases(outcomes):
    return [(body, status) for status, bodies in outcomes.items() for body in bodies]


def test_detail_bodies_are_classified_as_usable_skipped_or_rejected(spark):
    cases = _flatten_cases(DETAIL_OUTCOMES)
    raw = make_df(
        spark,
        [make_detail_response(seq, body) for seq, (body, _) in enumerate(cases)],
        "raw_details",
    )
    decoded = decode_details(raw)

    assert [
        (cases[seq][0], status) for seq, status in rows(decoded, "seq", "status")
    ] == cases
    assert [row[1:] for row in rows(select_rejected(decoded.union(decoded)))] == [
        (status, body) for body, status in cases if status in ("corrupt", "no_id")
    ]


def test_page_bodies_have_expected_status(spark):
    cases = _flatten_cases(PAGE_OUTCOMES)
    raw = make_df(
        spark,
        [make_page_response(seq, 0, body) for seq, (body, _) in enumerate(cases)],
        "raw_pages",
    )
    statuses = rows(decode_pages(raw), "seq", "status")
    assert [(cases[seq][0], status) for seq, status in statuses] == cases


def test_items_without_valid_id_keep_their_position(spark):
    body = '{"items":[{"id":"3"},null,{},{"id":"x"},{"id":-4}]}'
    decoded = decode_pages(
        make_df(spark, [make_page_response(1, 0, body)], "raw_pages")
    )
    assert rows(decoded, "item_count", "ids") == [(5, [3, None, None, None, -4])]


def test_unknown_fields_of_any_shape_are_ignored(spark):
    body = '{"deep":' + "[" * 5000 + "]" * 5000 + ',"huge":' + "9" * 5000 + ',"id":1}'
    raw = make_df(spark, [make_detail_response(1, body)], "raw_details")
    assert rows(decode_details(raw), "status") == [("usable",)]


def test_long_text_is_decoded_without_truncation(spark):
    description = '<p>Ёж "\\ \U0001f680</p>\n' * 20_000
    raw = make_df(
        spark,
        [make_detail_response(1, {"id": 1, "description": description})],
        "raw_details",
    )
    assert rows(decode_details(raw), "description") == [(description,)]


def test_json_envelope_injection_is_marked_corrupt(spark):
    bodies = [
        '{"id":1}],"x":[',
        '{"id":1}],"closed":true} <html>',
        '],"x":[',
        "]}",
        "null,null",
    ]
    bodies += [
        '{"id":1}],"values":[{"id":2}',
        '{"id":1}],"x":[0',
        '{"id":1}],"unreadable":null}',
    ]
    indexed_bodies = list(enumerate(bodies))
    details = make_df(
        spark,
        [make_detail_response(n, body) for n, body in indexed_bodies],
        "raw_details",
    )
    pages = make_df(
        spark,
        [make_page_response(n, 0, body) for n, body in indexed_bodies],
        "raw_pages",
    )
    lines = make_df(
        spark,
        [{"line_no": n, "doc": body} for n, body in indexed_bodies],
        "vacancy_export",
    )
    for decoded in (
        decode_details(details),
        decode_pages(pages),
        decode_vacancy_documents(lines),
    ):
        assert rows(decoded, "status") == [("corrupt",)] * len(bodies)
