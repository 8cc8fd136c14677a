import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from jobtide.llm import logistic, queries
from jobtide.llm.corpus import read_table
from jobtide.llm.quality import TextClassifier, assess_quality, url_levels
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
    resolve_texts_by_id,
)

# Scores digit-free text as good, digit-heavy text as bad, and DOUBTFUL as borderline.
DIGIT_CLASSIFIER = TextClassifier(0.5, 5.0, {"numbers": -25.0}, -5.0, {})
GOOD = "only words"
BAD = "1 2 3 4 5 6 7 8"
DOUBTFUL = "a b c d 1"


def make_site_pages(site, n_good, n_bad, section="en"):
    return [
        (text, site, section) for text in [DOUBTFUL] + [GOOD] * n_good + [BAD] * n_bad
    ]


def classify_borderline_documents(frame, pages):
    rows = [(n, *page) for n, page in enumerate(pages)]
    actual = collect_by_doc_id(
        assess_quality(frame(rows), DIGIT_CLASSIFIER, [col("source"), col("lang")])
    )
    assert all(
        actual[n].keep == (text == GOOD) for n, text, *_ in rows if text != DOUBTFUL
    )
    return {
        tuple(site_key): actual[n] for n, text, *site_key in rows if text == DOUBTFUL
    }


def test_site_prior_resolves_borderline_documents_with_shrinkage_for_sparse_sites(
    frame,
):
    pages = (
        make_site_pages("fine", 57, 3)
        + make_site_pages("spam", 3, 57)
        + make_site_pages("sparse", 0, 1)
        + make_site_pages("new", 0, 0)
    )
    pages += (
        make_site_pages("mixed", 38, 2, "docs")
        + make_site_pages("mixed", 2, 38, "ads")
        + make_site_pages(None, 0, 0, None)
    )
    actual = classify_borderline_documents(frame, pages)
    assert actual["fine", "en"].keep and actual["mixed", "docs"].keep
    assert not actual["spam", "en"].keep and not actual["mixed", "ads"].keep
    assert actual["spam", "en"].site_prior < actual["sparse", "en"].site_prior < 0.45
    assert actual["new", "en"].site_prior == pytest.approx(
        actual[None, None].site_prior
    )


def test_sites_differing_only_by_sampling_noise_share_global_prior(frame):
    pages = [
        page
        for n in range(10)
        for page in make_site_pages(f"site{n}", 19 + n % 3, 21 - n % 3)
    ]
    priors = [
        row.site_prior for row in classify_borderline_documents(frame, pages).values()
    ]
    assert max(priors) - min(priors) < 0.001


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    classifier = TextClassifier.fit(docs, labels.filter(~is_held_out))
    predictions = assess_quality(docs, classifier, [col("source"), col("lang")])
    held_out_labels = labels.filter(is_held_out).withColumnRenamed("quality", "good")
    rows = predictions.join(held_out_labels, "doc_id").collect()
    assert np.mean([(row.quality > 0.5) == row.good for row in rows]) > 0.98
    assert np.mean([row.toxicity > 0.5 for row in rows if row.toxic]) > 0.9
    assert np.mean([row.keep for row in rows if row.good and not row.toxic]) > 0.99


def test_handles_edge_case_documents_and_labels(spark, corpus):
    rows = [
        (n, generate_text(n, 60).replace(" ", " ### " if n % 2 else ". "), "a")
        for n in range(40)
    ]
    labels = [(n, 1 - n % 2, None) for n in range(20)] * 2
    labels += [(None, 1, 1), (77, 0, 1), (20, None, 0)]
    actual = collect_by_doc_id(
        queries.document_quality(
            spark, corpus(rows + make_edge_case_rows(), labels=labels)
        )
    )
    assert actual.keys() == resolve_texts_by_id(rows + make_edge_case_rows()).keys()
    assert [actual[n].keep for n in range(40)] == [True, False] * 20
    assert all(0 <= value <= 1 for row in actual.values() for value in row[1:])
    assert actual[9000][1:] == actual[9001][1:]


def test_keeps_all_documents_when_no_labels_exist(spark, corpus):
    assert all(
        row.keep
        for row in queries.document_quality(
            spark, corpus(make_edge_case_rows())
        ).collect()
    )


def test_url_levels_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://Example.org/blog/2024/a?x=1",
        "https://example.org/top",
        "not a url",
        None,
    ]
    urls_df = spark.range(1).select(explode(lit(urls)).alias("url"))
    levels = [tuple(row) for row in urls_df.select(*url_levels(col("url"))).collect()]
    assert levels == [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_logistic_regression_recovers_coefficients_and_warns_on_non_convergence(
    monkeypatch,
):
    examples = [{"x": x, "y": y} for x in range(-3, 4) for y in range(3)]
    probabilities = [
        1 / (1 + np.exp(1 - 2 * example["x"] + example["y"])) for example in examples
    ]
    bias, weights = logistic.fit_binary(examples, probabilities, penalty=1e-6)
    assert (bias, weights["x"], weights["y"]) == pytest.approx((-1, 2, -1), abs=0.01)
    monkeypatch.setattr(logistic, "MAX_STEPS", 2)
    with pytest.warns(UserWarning, match="not converged"):
        logistic.fit_binary(examples, probabilities, penalty=1e-6)
