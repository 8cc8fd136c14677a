"""Score document quality from text features and a site-level prior.

A logistic classifier scores the text. That score is combined with a prior from other documents
with the same host and path, using hierarchical empirical Bayes: each level's rate of good
documents is shrunk towards its parent level. Shrinkage is stronger for smaller groups and for
levels with less between-group variance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_count,
    regexp_extract,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_parse_url,
    when,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.parallel import ensure_min_partitions
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import (
    with_non_inlined_columns,
    filter_by_ids,
    build_map_lookup,
    deduplicate_by_key,
    sample_by_id,
    select_document_texts,
    total,
)
from jobtide.llm.logistic import fit_binary, sigmoid

SAMPLE_SIZE = 20_000
L2_PENALTY = 0.05
# A word is a candidate toxicity cue if it occurs in enough toxic examples and in few others.
MIN_CUE_EXAMPLES = 3
MIN_CUE_PRECISION = 0.8
MAX_CUES = 2048
# Additional toxicity features, prefixed so that their names cannot collide with a word.
CUE_COUNT, WORD_COUNT = "#cues", "#words"
# Bounds on the estimated within-group correlation.
MIN_CORRELATION, MAX_CORRELATION = 1e-6, 0.5


@dataclass(frozen=True)
class TextClassifier:
    """Logistic models that predict quality from text statistics and toxicity from cue words."""

    good_share: float
    quality_bias: float
    signal_weights: dict[str, float]
    toxic_bias: float
    cue_weights: dict[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> "TextClassifier":
        """Fit on at most ``sample_size`` rows of ``doc_id``, ``quality`` and ``toxic``.

        Null labels are ignored, and multiple labels for one document are averaged. With no labels,
        all log-odds are zero and no document is rejected.
        """
        texts = select_document_texts(docs)
        averages = [avg(label).alias(label) for label in ("quality", "toxic")]
        doc_labels = labels.groupBy("doc_id").agg(*averages)
        doc_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "semi")
        sampled = sample_by_id(doc_labels, sample_size)
        examples = materialize(
            _extract_text_features(texts.join(broadcast(sampled), "doc_id"))
        )

        is_cue = build_map_lookup(
            dict.fromkeys(_select_cue_words(examples), True), "boolean"
        )
        cues = F.filter("words", is_cue).alias("cues")
        projected = examples.select("*", cues, F.size("words").alias("n_words")).drop(
            "words"
        )
        rows = sorted(projected.collect())
        toxicity_rows = [row for row in rows if row.toxic is not None]
        features = [
            dict.fromkeys(row.cues, 1.0)
            | {
                CUE_COUNT: math.log1p(len(row.cues)),
                WORD_COUNT: math.log1p(row.n_words),
            }
            for row in toxicity_rows
        ]
        toxicity_model = fit_binary(
            features, [row.toxic for row in toxicity_rows], L2_PENALTY
        )
        return cls(
            *_fit_quality([row for row in rows if row.quality is not None]),
            *toxicity_model,
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with the log-odds columns ``good_odds`` and ``toxic_odds``."""
        terms = [
            weight * col("signals")[name]
            for name, weight in self.signal_weights.items()
        ]
        cues = array_compact(
            transform("words", build_map_lookup(self.cue_weights, "double"))
        )
        count_terms = [
            self.cue_weights.get(feature, 0.0) * log1p(F.size(array_col))
            for feature, array_col in ((CUE_COUNT, "cues"), (WORD_COUNT, "words"))
        ]
        log_odds = {
            "good_odds": sum(terms, lit(self.quality_bias)),
            "toxic_odds": sum(count_terms, self.toxic_bias + total(col("cues"))),
        }
        features = with_non_inlined_columns(_extract_text_features(texts), cues=cues)
        return features.withColumns(log_odds).drop("signals", "words", "cues")


def url_levels(url: Column) -> list[Column]:
    """Return a URL's host and top-level directory, as levels for ``assess_quality``."""
    path = try_parse_url(url, lit("PATH"))
    return [
        lower(try_parse_url(url, lit("HOST"))),
        regexp_extract(path, "^/([^/]*)/", 1),
    ]


def assess_quality(
    docs: DataFrame, classifier: TextClassifier, levels: Sequence[Column]
) -> DataFrame:
    """Return a ``keep`` flag and the underlying probabilities for each ``doc_id``.

    ``levels`` are grouping keys from coarsest to finest, such as host and directory.
    ``text_quality`` is the classifier's score, ``site_prior`` comes from the other documents in the
    same groups, and ``quality`` combines both. A document is kept unless ``quality`` is below 0.5
    or ``toxicity`` is above 0.5. A null level inherits its parent's prior. Null text is treated as
    empty. Rows with a null id are dropped, and ids are deduplicated.
    """
    keys = [f"level_{depth}" for depth in range(len(levels))]
    texts = select_document_texts(
        docs, *[level.alias(key) for level, key in zip(levels, keys)]
    )
    scored = classifier.score(ensure_min_partitions(texts))
    scored = materialize(scored.withColumn("text_quality", sigmoid(col("good_odds"))))

    prior = col("site_prior")
    base_rate = classifier.good_share
    log_likelihood_ratio = col("good_odds") - math.log(base_rate / (1 - base_rate))
    log_odds = log_likelihood_ratio + log(prior / (1 - prior))
    return _with_site_prior(scored, keys).select(
        "doc_id",
        ((F.round(log_odds, 9) >= 0) & (col("toxic_odds") <= 0)).alias("keep"),
        sigmoid(log_odds).alias("quality"),
        "text_quality",
        "site_prior",
        sigmoid(col("toxic_odds")).alias("toxicity"),
    )


def drop_rejected(
    docs: DataFrame, classifier: TextClassifier, levels: Sequence[Column]
) -> DataFrame:
    """Return the documents that ``assess_quality`` keeps, with all their columns."""
    rejected = (
        assess_quality(docs, classifier, levels).filter(~col("keep")).select("doc_id")
    )
    return filter_by_ids(deduplicate_by_key(docs), materialize(rejected), "anti")


def _with_site_prior(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Add each document's leave-one-out ``site_prior``."""
    count, total_good = scored.agg(F.count("*"), F.sum("text_quality")).first()
    prior = global_rate = lit(((total_good or 0) + 1) / (count + 2))
    parent_groups = None
    for depth, key in enumerate(keys):
        size = col(f"size_{depth}")
        n_good = col(f"good_{depth}")
        groups = scored.groupBy(*keys[: depth + 1]).agg(
            F.count("*").alias(f"size_{depth}"),
            F.sum("text_quality").alias(f"good_{depth}"),
        )
        groups = materialize(
            join_lookup(groups, parent_groups, keys[:depth])
            if depth
            else groups.withColumn("rate", global_rate)
        )
        strength = _estimate_prior_strength(groups.dropna(subset=[key]), size, n_good)
        is_null_key = col(key).isNull()
        rate = (n_good + strength * col("rate")) / (size + strength)
        parent_groups = groups.withColumn(
            "rate", when(is_null_key, col("rate")).otherwise(rate)
        )
        leave_one_out = (n_good - col("text_quality") + strength * prior) / (
            size - 1 + strength
        )
        prior = when(is_null_key, prior).otherwise(leave_one_out)
    joined = join_lookup(scored, parent_groups, keys) if keys else scored
    return joined.withColumn(
        "site_prior", least(greatest(prior, lit(1e-9)), lit(1 - 1e-9))
    )


def _estimate_prior_strength(groups: DataFrame, size: Column, n_good: Column) -> float:
    """Estimate the pseudo-count given to the parent level's ``rate``, by the method of moments.

    In a beta-binomial model, the variance of a group's count is ``1 + (size - 1) * correlation``
    times the binomial variance.
    """
    variance = col("rate") * (1 - col("rate"))
    excess = (n_good - size * col("rate")) ** 2 / size - variance
    correlation = groups.agg(
        try_divide(F.sum(excess), F.sum((size - 1) * variance))
    ).first()[0]
    return 1 / min(max(correlation or 0, MIN_CORRELATION), MAX_CORRELATION) - 1


def _extract_text_features(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its distinct ``words`` and a ``signals`` struct of text statistics."""
    tokens = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    df = with_non_inlined_columns(
        with_non_inlined_columns(texts, all_words=tokens),
        words=array_distinct("all_words"),
    )
    n_words = F.size("all_words")

    def rate_per_word(count: Column) -> Column:
        # Smooth the rate so that a few occurrences in a short text do not inflate it.
        return sqrt(least(count / (n_words + 20), lit(4.0)))

    def match_rate(pattern: str) -> Column:
        return rate_per_word(regexp_count("text", lit(pattern)))

    adjacent_repeats = F.filter(
        "all_words", lambda word, i: word == get("all_words", i - 1)
    )
    signals = {
        "length": log1p(n_words),
        "word_length": log1p(length("text") / (n_words + 1)),
        "variety": rate_per_word(F.size("words")),
        "echoes": rate_per_word(F.size(adjacent_repeats)),
        "short_words": rate_per_word(
            F.size(F.filter("all_words", lambda word: length(word) <= 3))
        ),
        "capitals": match_rate(r"\p{Lu}\p{Lu}+"),
        "numbers": match_rate("[0-9]+"),
        "symbols": match_rate(r"[!#$%&*/<=>@\\^_|~]+"),
        "stops": match_rate(r"[.?]\s"),
    }
    signals_struct = struct(*[signal.alias(name) for name, signal in signals.items()])
    return df.withColumn("signals", signals_struct).drop("text", "all_words")


def _select_cue_words(examples: DataFrame) -> list[str]:
    n_toxic = F.sum("toxic")
    cues = (
        examples.select(explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(n_toxic.alias("toxic"), avg("toxic").alias("precision"))
        .filter(
            (col("toxic") >= MIN_CUE_EXAMPLES) & (col("precision") >= MIN_CUE_PRECISION)
        )
    )
    return [
        row.word
        for row in cues.orderBy(desc("toxic"), "word").limit(MAX_CUES).collect()
    ]


def _fit_quality(rows: list) -> tuple[float, float, dict[str, float]]:
    """Return the base rate of good examples, and the bias and weights for unscaled signals."""
    if not rows:
        return 0.5, 0.0, {}
    names = list(rows[0].signals.asDict())
    labels = [row.quality for row in rows]
    values = np.array([row.signals for row in rows])
    means = values.mean(axis=0)
    scales = np.maximum(values.std(axis=0), 1e-3)
    examples = [
        dict(zip(names, z_scores)) for z_scores in ((values - means) / scales).tolist()
    ]
    bias, scaled_weights = fit_binary(examples, labels, L2_PENALTY)
    weights = np.array([scaled_weights[name] for name in names]) / scales
    base_rate = (sum(labels) + 1) / (len(labels) + 2)
    return base_rate, bias - float(weights @ means), dict(zip(names, weights.tolist()))
