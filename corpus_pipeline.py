"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and processes text without truncation.
All stages but the last preserve the input columns, regardless of their names. Rows with a null
``doc_id`` are dropped, duplicate ids are resolved by keeping the maximum text value, null text is
treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from jobtide.core.scratch import materialize
from jobtide.llm.corpus import deduplicate_by_key, read_table
from jobtide.llm.decontamination import drop_contaminated
from jobtide.llm.jaccard_join import drop_near_duplicates
from jobtide.llm.line_dedup import remove_repeated_lines
from jobtide.llm.packing import tokenize_and_split, pack_pieces
from jobtide.llm.quality import TextClassifier, drop_rejected
from jobtide.llm.queries import PACKING_END_ID, PACKING_VOCABULARY, SITE_LEVELS
from jobtide.llm.tokens import get_vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop documents it flags as low quality or toxic."""
    classifier = TextClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, classifier, [col(level) for level in SITE_LEVELS])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, recompute ``n_chars`` and drop documents with no lines left."""
    deduped = remove_repeated_lines(docs).filter(col("n_dropped") < col("n_lines"))
    texts = deduped.select(
        "doc_id", "text", length("text").cast("long").alias("n_chars")
    )
    metadata = deduplicate_by_key(docs).drop("text", "n_chars")
    return metadata.join(texts, "doc_id").select(
        *[f"`{name}`" for name in docs.columns]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split the token ``ids`` into pieces and pack them into sequences."""
    pieces = tokenize_and_split(
        docs, get_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", deduplicate_lines),
    ("n-gram Jaccard join", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
