"""Detect personal data (PII) by weak supervision (Ratner et al., 2016), without labelled examples.

Patterns extract candidate spans. Regex, gazetteer and context labelers each vote on a span or
abstain. Expectation-maximisation estimates each labeler's accuracy from their agreement, turning
the votes into soft labels. A span classifier trained on those labels makes the final prediction.
"""

import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jobtide.core.keyed import get_top_n_per_group
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import (
    with_non_inlined_columns,
    build_map_lookup,
    select_document_texts,
    total,
)
from jobtide.llm.logistic import fit_binary, sigmoid
from jobtide.llm.span_kinds import NEGATIVE_CUES, KINDS, SpanKind

CONTEXT_LENGTH = 32
SAMPLE_SIZE, SAMPLE_PER_BALLOT = 20_000, 200
L2_PENALTY = 0.1
# The prior on labeler accuracy is a pseudo-count of 8 correct votes out of 10.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
ACCURACY_RANGE = (0.55, 0.99)
EM_TOLERANCE, MAX_EM_STEPS = 1e-8, 100_000
# Probability that a span is personal data when every labeler abstains.
ABSTAIN_PROBABILITY = 0.1

KIND_NAMES = [kind.name for kind in KINDS]
BASE_KINDS = [kind.name for kind in KINDS if kind.base]
LABELERS = ("form", "filler", "known", "ordinary", "cue", "counter_cue", "embedded")


def find_personal_data(docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and ``probability`` per PII span.

    Offsets are 0-based code points, and ``end`` is exclusive. Valid matches of the base kinds are
    always kept, even if they overlap. Other spans are kept if their predicted probability exceeds
    0.5 and they overlap neither a base span nor an accepted span that starts earlier.

    Labeler accuracies are estimated from all spans, and the classifier is fitted on at most
    ``sample_size``. Null or empty text has no spans. Rows with a null id are dropped, and ids are
    deduplicated.
    """
    spans = _extract_candidate_spans(select_document_texts(docs))
    spans = with_non_inlined_columns(spans, votes=_labeler_votes())
    spans = materialize(
        spans.select("doc_id", "kind", "start", "end", "votes", _span_features())
    )

    # Safe to collect: there are at most 3 ** len(LABELERS) distinct vote patterns.
    vote_counts = spans.groupBy("votes").count().orderBy("votes").collect()
    accuracies = estimate_accuracies(
        _build_vote_matrix(vote_counts), np.array([row[1] for row in vote_counts])
    )
    bias, weights = _fit_classifier(spans, accuracies, sample_size)

    log_odds = bias + total(
        transform(_classifier_features(), build_map_lookup(weights, "double"))
    )
    is_base = col("kind").isin(BASE_KINDS)
    is_valid = col("votes")[LABELERS.index("form")] == 1
    scored = with_non_inlined_columns(
        spans, base=is_base, probability=sigmoid(log_odds)
    )
    accepted = scored.filter(
        when(is_base, is_valid).otherwise(col("probability") > 0.5)
    )
    return _drop_overlapping_spans(accepted.drop("votes", "traits"))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, from rows of -1, 0 and 1 and their counts.

    Labeler errors are assumed independent, so a row with a single vote is uninformative.
    """
    informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[informative]
    counts = counts[informative]
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_EM_STEPS):
        soft_labels = compute_soft_labels(votes, accuracies)[:, None]
        correct = counts @ (
            (votes == 1) * soft_labels + (votes == -1) * (1 - soft_labels)
        )
        updated = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = updated.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < EM_TOLERANCE:
            return accuracies
    warnings.warn(
        f"labeler accuracies have not settled in {MAX_EM_STEPS} steps", stacklevel=2
    )
    return accuracies


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return, for each row of votes, the probability that its span is personal data."""
    log_odds = votes @ np.log(accuracies / (1 - accuracies))
    return np.where(votes.any(axis=1), 1 / (1 + np.exp(-log_odds)), ABSTAIN_PROBABILITY)


def _extract_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return every match of every kind, with its ``value``, offsets and surrounding context.

    Spark does not return match offsets, so they are computed by also splitting the text on the
    pattern and taking a running sum of the gap and match lengths.
    """

    def extract_matches(kind: SpanKind) -> Column:
        match_struct = struct(
            lit(kind.name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("values"),
            split("text", kind.pattern).alias("gaps"),
        )
        return when(col("text").rlike(kind.pattern), match_struct)

    def add_context(value: Column, index: Column) -> Column:
        gap = get("gaps", index)
        return struct(
            index.alias("nth"),
            value.alias("value"),
            length(gap).alias("gap"),
            right(gap, lit(CONTEXT_LENGTH)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_LENGTH)).alias("after"),
        )

    by_kind = texts.select(
        "doc_id", inline(array(*map(extract_matches, KINDS)))
    ).dropna(subset=["kind"])
    matches = by_kind.select("doc_id", "kind", inline(transform("values", add_context)))
    window = Window.partitionBy("doc_id", "kind").orderBy("nth")
    spans = matches.withColumn("end", F.sum(col("gap") + length("value")).over(window))
    return spans.withColumn("start", col("end") - length("value"))


def _labeler_votes() -> Column:
    """Build the vote array in ``LABELERS`` order: 1 for personal data, -1 against, 0 to abstain."""
    value = col("value")
    before = col("before")
    after = col("after")

    def check_by_kind(predicate: Callable[[SpanKind], Column]) -> Column:
        return coalesce(
            *[when(col("kind") == kind.name, predicate(kind)) for kind in KINDS]
        )

    votes = {
        "form": check_by_kind(lambda kind: kind.is_valid(value)).cast("int") * 2 - 1,
        "filler": when(value.rlike(r"(\w)(\W?\1){7}|1\W?23\W?45\W?6\W?78"), -1),
        "known": when(check_by_kind(lambda kind: value.rlike(kind.known)), 1),
        "ordinary": when(check_by_kind(lambda kind: value.rlike(kind.ordinary)), -1),
        "cue": when(
            check_by_kind(lambda kind: before.rlike(rf"(?iU)\b({kind.cues})\b")), 1
        ),
        "counter_cue": when(
            before.rlike(rf"(?i)\b({'|'.join(NEGATIVE_CUES)})\W*$"), -1
        ),
        "embedded": when(before.rlike(r"\w\z") | after.rlike(r"^\w"), -1),
    }
    return array(*[coalesce(votes[name], lit(0)) for name in LABELERS])


def _span_features() -> Column:
    """Build shape and context features, which let the classifier score spans that have no votes."""
    shape = col("value")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    features = {
        "shape": left(shape, lit(12)),
        "length": F.round(2 * log2(length("value"))),
        "before": lower(regexp_extract("before", r"(\S*)\s*\z", 1)),
        "after": lower(regexp_extract("after", r"^\s*(\S*)", 1)),
    }
    feature_cols = [
        concat_ws(" ", "kind", lit(name), expr) for name, expr in features.items()
    ]
    return array("kind", *feature_cols).alias("traits")


def _classifier_features() -> Column:
    def encode_vote(vote: Column, labeler_idx: Column) -> Column:
        return when(vote != 0, format_string("vote %d %d", labeler_idx, vote))

    return concat("traits", array_compact(transform("votes", encode_vote)))


def _fit_classifier(
    spans: DataFrame, accuracies: np.ndarray, sample_size: int
) -> tuple[float, dict]:
    """Fit on a sample stratified by kind and vote pattern, so that rare strata are represented."""
    span_hash = xxhash64("doc_id", "kind", "start")
    stratified = get_top_n_per_group(
        spans, ["kind", "votes"], [span_hash], SAMPLE_PER_BALLOT
    )
    sample = (
        stratified.orderBy("rank", span_hash)
        .limit(sample_size)
        .select("votes", _classifier_features())
        .collect()
    )
    examples = [dict.fromkeys(features, 1.0) for _, features in sample]
    return fit_binary(
        examples,
        compute_soft_labels(_build_vote_matrix(sample), accuracies),
        L2_PENALTY,
    )


def _build_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    asc_window = doc_window.orderBy("start", desc("base"), "kind")
    desc_window = doc_window.orderBy(desc("start"), desc("base"))
    overlaps_earlier = F.max("end").over(asc_window) > col("start")
    overlaps_base = F.min(when(col("base"), col("start"))).over(desc_window) < col(
        "end"
    )
    flagged = spans.withColumn(
        "overlaps", coalesce(overlaps_earlier | overlaps_base, lit(False))
    )
    return flagged.filter(col("base") | ~col("overlaps")).drop("overlaps")
