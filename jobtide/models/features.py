"""Shared model utilities: time-based train/test split, feature hashing and convergence checks."""

import warnings
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from jobtide.functions.text import prefix_with_tag, extract_words
from jobtide.operators.search import with_posting_day

FEATURE_SLOTS = 1 << 16

# Training stops when the change per iteration falls below the tolerance. The iteration limit only
# guards against fits that never converge.
TOLERANCE = 1e-4
ITERATION_LIMIT = 1000


def split_train_test(
    vacancies_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split vacancies into training (posted before ``cutoff``) and test (on or after) sets."""
    dated_df = with_posting_day(vacancies_df)
    return dated_df.filter(col("day") < cutoff), dated_df.filter(col("day") >= cutoff)


def title_words() -> Column:
    """Return the words of the title, each prefixed with the ``title`` tag."""
    return prefix_with_tag("title", extract_words(col("name")))


def with_features(
    df: DataFrame, tokens: Column, num_features: int = FEATURE_SLOTS
) -> DataFrame:
    """Add a sparse binary ``features`` vector indicating which tokens each row contains.

    Tokens are hashed into ``num_features`` buckets, which determines the model size. Colliding
    tokens share a weight, so there should be a few times more buckets than distinct tokens.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens)).drop("tokens")


def warn_unless_converged(model_name: str, iterations: int) -> None:
    """Warn if training reached ``ITERATION_LIMIT`` instead of converging within ``TOLERANCE``."""
    if iterations >= ITERATION_LIMIT:
        warnings.warn(
            f"the {model_name} model has not converged in {iterations} steps",
            stacklevel=3,
        )
