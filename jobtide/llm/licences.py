"""Paragraph-level licence detection using a classifier and template matching.

A multinomial logistic regression over unigrams and bigrams predicts the licence family, or labels
the paragraph unknown. A prediction is confirmed if the paragraph also contains most of the bigrams
of one of that family's templates. The model is embedded in the query plan as a literal, so texts
are never shuffled.
"""

import itertools
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    exp,
    get,
    lit,
    lower,
    posexplode,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobtide.llm.corpus import (
    with_non_inlined_columns,
    nested_literal,
    build_map_lookup,
    sample_by_id,
    select_document_texts,
    total,
)
from jobtide.llm.licence_texts import DISTRACTORS, NOTICE_FORMATS, TEMPLATES
from jobtide.llm.logistic import fit_logistic, log_softmax

UNKNOWN = "unknown"
CLASSES = [UNKNOWN, *TEMPLATES]
MIN_PROBABILITY, MIN_SIMILARITY = 0.5, 0.8
BACKGROUND_SIZE = 400
VARIANTS = 32
WORD_LOSS = 0.03
HELD_OUT_EVERY = 4
PENALTY = 0.1

# A newline ends a paragraph after a complete sentence or before a blank line. Others are line wraps.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*|\s*\n)"


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _extract_bigrams(words: list[str]) -> list[str]:
    return [" ".join(pair) for pair in itertools.pairwise(words)]


def _extract_ngrams(words: list[str]) -> list[str]:
    return words + _extract_bigrams(words)


def _build_vocabulary() -> dict[str, int]:
    """Assign an id to each unigram and bigram in the reference texts. Only these are features."""
    texts = itertools.chain(*TEMPLATES.values(), NOTICE_FORMATS, DISTRACTORS)
    ngrams = sorted(
        {ngram for text in texts for ngram in _extract_ngrams(_tokenize(text))}
    )
    return {ngram: ngram_id for ngram_id, ngram in enumerate(ngrams)}


def _get_bigram_ids(template: str) -> list[int]:
    return sorted(
        {VOCABULARY[bigram] for bigram in _extract_bigrams(_tokenize(template))}
    )


VOCABULARY = _build_vocabulary()
TEMPLATE_BIGRAMS = [
    [_get_bigram_ids(text) for text in TEMPLATES.get(name, ())] for name in CLASSES
]


@dataclass(frozen=True)
class LicenceClassifier:
    """Calibrated model over ``CLASSES``, with a ``bias`` and per-``VOCABULARY``-entry ``weights``."""

    bias: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, docs: DataFrame, background_size: int = BACKGROUND_SIZE
    ) -> "LicenceClassifier":
        """Train on augmented templates and at most ``background_size`` paragraphs of ``docs``.

        Sampled paragraphs that resemble no template serve as negative examples. A quarter of the
        examples is held out to calibrate the temperature and the bias of the unknown class.
        """
        sampled_docs = sample_by_id(select_document_texts(docs), background_size)
        paragraphs = _extract_paragraphs(sampled_docs).orderBy(
            xxhash64("doc_id", "paragraph")
        )
        sample = [set(row.grams) for row in paragraphs.limit(background_size).collect()]
        examples = _generate_examples(
            [ngram_ids for ngram_ids in sample if not _resembles_template(ngram_ids)]
        )

        held_out = examples[::HELD_OUT_EVERY]
        del examples[::HELD_OUT_EVERY]
        model = fit_logistic(*_build_training_set(examples), PENALTY)
        features, targets = _build_training_set(held_out)
        inverse_temperature, bias_shift = _calibrate(model.scores(features), targets)
        weights = np.zeros((len(VOCABULARY), len(CLASSES)))
        weights[model.features] = model.weights * inverse_temperature
        return cls(
            (model.bias * inverse_temperature + bias_shift).tolist(),
            weights.round(3).tolist(),
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Predict a ``family`` and its ``probability`` per ``doc_id`` and zero-based ``paragraph``.

        The family is ``unknown`` unless one exceeds ``MIN_PROBABILITY``. ``similarity`` is the
        fraction of bigrams from the family's closest template found in the paragraph, and determines
        whether the prediction is ``confirmed``. A null or empty text yields one unknown paragraph.
        Rows with a null id are dropped, and duplicate ids count once.
        """
        weights = nested_literal(self.weights, "array<array<double>>")
        scores = aggregate(
            "grams",
            nested_literal(self.bias, "array<double>"),
            lambda acc, ngram_id: zip_with(
                acc, get(weights, ngram_id), lambda a, b: a + b
            ),
        )
        scored = with_non_inlined_columns(
            _extract_paragraphs(select_document_texts(docs)), scores=scores
        )
        scored = with_non_inlined_columns(scored, top=array_max("scores"))
        softmax_denominator = total(
            transform("scores", lambda score: exp(score - col("top")))
        )
        scored = with_non_inlined_columns(scored, mass=softmax_denominator)
        top_class = array_position("scores", col("top")).cast("int") - 1
        predicted_class = when(1 / col("mass") > MIN_PROBABILITY, top_class).otherwise(
            0
        )

        def compute_containment(bigram_ids: Column) -> Column:
            return size(array_intersect(bigram_ids, "grams")) / size(bigram_ids)

        templates = get(
            nested_literal(TEMPLATE_BIGRAMS, "array<array<array<int>>>"),
            predicted_class,
        )
        similarity = coalesce(
            array_max(transform(templates, compute_containment)), lit(0.0)
        )
        return scored.select(
            "doc_id",
            "paragraph",
            get(nested_literal(CLASSES, "array<string>"), predicted_class).alias(
                "family"
            ),
            (exp(get("scores", predicted_class) - col("top")) / col("mass")).alias(
                "probability"
            ),
            similarity.alias("similarity"),
        ).withColumn("confirmed", col("similarity") >= MIN_SIMILARITY)


def _extract_paragraphs(texts: DataFrame) -> DataFrame:
    """Return one row per ``paragraph``, with its distinct ``VOCABULARY`` ids in ``grams``."""
    normalised_text = replace(lower("text"), lit("licence"), lit("license"))
    exploded = posexplode(split(normalised_text, PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    paragraphs = with_non_inlined_columns(
        texts.select("doc_id", exploded), words=split("text", r"[^\p{L}\p{N}]+")
    )
    lookup_id = build_map_lookup(VOCABULARY, "int")
    paragraphs = with_non_inlined_columns(
        paragraphs, singles=transform("words", lookup_id)
    )

    def lookup_bigram_id(unigram_id: Column, position: Column) -> Column:
        bigram = concat_ws(" ", get("words", position), get("words", position + 1))
        both_in_vocabulary = (
            unigram_id.isNotNull() & get("singles", position + 1).isNotNull()
        )
        return when(both_in_vocabulary, lookup_id(bigram))

    ngram_ids = array_compact(
        array_union("singles", transform("singles", lookup_bigram_id))
    )
    return with_non_inlined_columns(paragraphs, grams=ngram_ids).select(
        "doc_id", "paragraph", "grams"
    )


def _resembles_template(ngram_ids: set[int]) -> bool:
    templates = itertools.chain(*TEMPLATE_BIGRAMS)
    return any(
        len(ngram_ids.intersection(template)) >= len(template) / 2
        for template in templates
    )


def _generate_examples(background: Sequence[set[int]]) -> list[tuple[set[int], int]]:
    """Generate labelled n-gram sets, augmented by notice formats, word dropout and background text."""
    rng = random.Random(0)
    unigram_ids = [
        ngram_id for ngram, ngram_id in VOCABULARY.items() if " " not in ngram
    ]
    random_negatives = [
        set(rng.sample(unigram_ids, rng.randrange(40))) for _ in range(BACKGROUND_SIZE)
    ]
    negatives = [*background, *random_negatives]
    examples = [(ngram_ids, 0) for ngram_ids in negatives]
    for label, templates in enumerate([DISTRACTORS, *TEMPLATES.values()]):
        for template, variant in itertools.product(templates, range(VARIANTS)):
            words = _tokenize(
                NOTICE_FORMATS[variant % len(NOTICE_FORMATS)].format(template)
            )
            ngrams = _extract_ngrams(
                [word for word in words if rng.random() > WORD_LOSS]
            )
            ngram_ids = {VOCABULARY[ngram] for ngram in ngrams if ngram in VOCABULARY}
            examples.append(
                (ngram_ids | rng.choice([set(), rng.choice(negatives)]), label)
            )
    rng.shuffle(examples)
    return examples


def _build_training_set(
    examples: Sequence[tuple[set[int], int]],
) -> tuple[list[dict], np.ndarray]:
    features = [dict.fromkeys(sorted(ngram_ids), 1.0) for ngram_ids, _ in examples]
    return features, np.eye(len(CLASSES))[[label for _, label in examples]]


def _calibrate(scores: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the inverse temperature and unknown-class bias shift that minimise log loss."""
    unknown_one_hot = np.eye(len(CLASSES))[0]
    bias_shifts = [unknown_one_hot * offset for offset in np.linspace(-3, 3, 13)]
    return max(
        itertools.product(np.geomspace(0.25, 4, 17), bias_shifts),
        key=lambda params: (
            targets * log_softmax(scores * params[0] + params[1])
        ).sum(),
    )
