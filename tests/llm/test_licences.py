from jobtide.llm import queries
from jobtide.llm.licences import LicenceClassifier
from tests.llm.support import (
    assert_no_python_nodes,
    collect_by_doc_id,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    resolve_texts_by_id,
    read_input_rows,
)

# Synthetic notices, worded differently from the classifier's training examples.
HELD_OUT = {
    "You may use this library under the MIT licence.": "MIT",
    "Our code is made available under the Apache License (v2).": "Apache",
    "Covered by the GNU General\nPublic License, v2 or later.": "GPL",
    "The runtime uses the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "Photo by a reader, CC BY-NC 2.0.": "CC-BY-NC",
    "Figures may be reused (CC BY 4.0).": "CC-BY",
    "Use is governed by a BSD 3-Clause style license.": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He lost his fishing license under the old bridge.": "unknown",
    "Released under the Imaginary Widget License.": "unknown",
    "The general told the public that all the rights of way were open.": "unknown",
}


def test_classifies_reworded_notices_and_ignores_unrelated_text(frame):
    docs = frame(list(enumerate(HELD_OUT)))
    result = LicenceClassifier.fit(docs).classify(docs)
    assert_no_python_nodes(result)
    assert "Exchange" not in get_executed_plan(result)
    actual = [
        row.family if row.confirmed else "unknown" for row in sorted(result.collect())
    ]
    assert actual == list(HELD_OUT.values())


def test_prediction_without_matching_template_is_not_confirmed(frame):
    docs = frame([(1, "Under the Affero General Public License.")])
    row = LicenceClassifier.fit(docs).classify(docs).first()
    assert (row.family, row.confirmed) == ("AGPL", False)


def test_handles_edge_case_rows_and_multiple_notices_in_long_document(spark, corpus):
    text = f"Released under the MIT License.\n{generate_text(1, 30_000)}\n\nAll rights reserved."
    rows = [(1, text), *make_edge_case_rows()]
    actual = collect_by_doc_id(queries.document_licences(spark, corpus(rows)))
    assert actual.keys() == resolve_texts_by_id(rows).keys()
    assert actual.pop(1)[3:] == ("MIT,proprietary", 2, 0)
    assert {row[1:] for row in actual.values()} == {("unknown", None, "", 0, 0)}


def test_detects_notices_in_sample_data_without_false_positives(spark, sample_dir):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    actual = collect_by_doc_id(queries.document_licences(spark, sample_dir))
    for doc_id, text in read_input_rows(sample_dir, "documents", "doc_id", "text"):
        expected = [
            family for family, phrase in phrases.items() if phrase in text.lower()
        ]
        assert actual[doc_id].all_licences == ",".join(expected)
