"""Jobs that run the corpus operators on a directory of tables and return compact audit results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from jobtide.core.scratch import new_scratch_path
from jobtide.llm.corpus import read_table, select_document_texts
from jobtide.llm.decontamination import find_overlaps
from jobtide.llm.jaccard_join import JaccardJoin
from jobtide.llm.licences import UNKNOWN, LicenceClassifier
from jobtide.llm.line_dedup import remove_repeated_lines
from jobtide.llm.neighbours import PolytopeIndex
from jobtide.llm.packing import tokenize_and_split, pack_pieces
from jobtide.llm.personal_data import BASE_KINDS, KIND_NAMES, find_personal_data
from jobtide.llm.quality import TextClassifier, assess_quality
from jobtide.llm.sharding import assign_shards
from jobtide.llm.token_store import write_token_store
from jobtide.llm.tokens import get_vocabulary_path

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 2
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 0
# The documents have no URL, so source and language are used in place of host and directory.
SITE_LEVELS = ("source", "lang")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PolytopeIndex(vectors, k=5).search(vectors.filter(col("vec_id") % 50 == 0))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the overlap count and longest overlap."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return _aggregate_per_document(
        docs,
        overlaps,
        contaminated=count("n_words") > 0,
        n_overlaps=count("n_words"),
        longest_overlap=coalesce(F.max("n_words"), lit(0)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's e-mail and IP addresses, cards and phones, and list all its spans."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(condition: Column) -> Column:
        kind_order = array_position(lit(KIND_NAMES), col("kind"))
        entry = struct(
            kind_order, "start", concat_ws(":", "kind", "start", "end").alias("span")
        )
        return array_join(sort_array(collect_list(when(condition, entry)))["span"], ",")

    return _aggregate_per_document(
        docs,
        find_personal_data(docs),
        **{f"n_{kind}": count_if(col("kind") == kind) for kind in BASE_KINDS},
        base_sha256=sha2(format_spans(col("base")), 256),
        spans=format_spans(col("kind").isNotNull()),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines removed from each document, and hash the remaining text."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    text_hash = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_hash)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences, and return each piece's sequence and offset."""
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), vocabulary_path, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as wavelet-matrix shards, and checksum the token ids read back."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary_path = get_vocabulary_path(STORE_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        docs, out_dir or new_scratch_path(spark), vocabulary_path, STORE_END_ID
    )
    checksums = store.documents().select("doc_id", crc32("ids").alias("ids_crc32"))
    return store.contents().join(checksums, "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    ).components()


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Partition documents into shards of similar byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    checksums = select_document_texts(docs).select(
        "doc_id", crc32(col("text").cast("binary")).alias("crc")
    )
    assignments = assign_shards(docs, shards).join(checksums, "doc_id")
    return assignments.select(
        "doc_id",
        "size",
        col("crc").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licence families whose notices appear in each document."""
    docs = read_table(spark, data_dir, "documents")
    paragraphs = LicenceClassifier.fit(docs).classify(docs)
    confirmed = col("confirmed")
    top_match = F.max(when(confirmed, struct("probability", "family")))
    families = sort_array(collect_set(when(confirmed, col("family"))))
    return _aggregate_per_document(
        docs,
        paragraphs.filter(col("family") != UNKNOWN),
        licence=coalesce(top_match["family"], lit(UNKNOWN)),
        probability=top_match["probability"],
        all_licences=array_join(families, ","),
        n_confirmed=count_if(confirmed),
        n_unconfirmed=count_if(~confirmed),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep, based on their text and a site-level prior."""
    docs = read_table(spark, data_dir, "documents")
    classifier = TextClassifier.fit(docs, read_table(spark, data_dir, "labels"))
    return assess_quality(docs, classifier, [col(level) for level in SITE_LEVELS])


def _aggregate_per_document(
    docs: DataFrame, findings: DataFrame, **aggregations: Column
) -> DataFrame:
    """Aggregate ``findings`` per document. Documents with none aggregate over one row of nulls."""
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    agg_cols = [expr.alias(name) for name, expr in aggregations.items()]
    return doc_ids.join(findings, "doc_id", "left").groupBy("doc_id").agg(*agg_cols)
