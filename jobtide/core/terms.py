"""Dictionary term matching over full texts, without a cross join of terms and texts.

A dictionary under the size threshold is compiled into an Aho-Corasick automaton and broadcast, so
the texts are scanned once with no shuffle. A larger dictionary stays a DataFrame: each term is
joined to candidate texts on one selective character n-gram, and the candidates are then verified.
Both strategies apply the same substring test to the same normalized texts, so their results match.
"""

import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    md5,
    pandas_udf,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize

# An automaton of this size is about 50 MB to broadcast. A very long term would overflow its stack,
# so it stores only term prefixes, and the suffix is checked at each prefix match.
MAX_AUTOMATON_CHARACTERS = 2_000_000
AUTOMATON_DEPTH = 256

WORD_CHARACTERS = r"\p{L}\p{Nd}"
MAY_START, MAY_END = "\x02", "\x03"
PIECE_LENGTH = 8
PIECES_PER_TERM = 32


class TermFinder:
    """Finds literal matches for the distinct values of the ``term`` column.

    With ``whole_words``, a match must have no letter or decimal digit directly before or after
    it. Matches may overlap. The empty term matches any non-null text.
    """

    def __init__(self, terms: DataFrame, whole_words: bool = False):
        terms = materialize(terms.select("term").distinct())
        length = F.length("term")
        normalized_length = F.length(_normalize_for_matching(col("term"), whole_words))
        min_length, total_chars = terms.agg(
            F.min(length), F.sum(when(length > 0, normalized_length))
        ).first()
        search_cls = (
            AutomatonSearch
            if total_chars and total_chars <= MAX_AUTOMATON_CHARACTERS
            else JoinSearch
        )
        self.search = search_cls(terms.where(length > 0), whole_words)
        self.has_empty_term = min_length == 0

    def find(self, df: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
        """Replace ``text_cols`` with ``found``, the distinct terms matched in any of them.

        Rows with the same ``key`` must have identical texts.
        """
        found = coalesce("found", array())
        if self.has_empty_term:
            has_text = coalesce(*text_cols).isNotNull()
            found = when(has_text, array_append(found, "")).otherwise(found)
        return (
            self.search.with_found(df, key, text_cols)
            .withColumn("found", found)
            .drop(*text_cols)
        )


class AutomatonSearch:
    """Broadcast Aho-Corasick search for a small dictionary of non-empty terms."""

    def __init__(self, terms: DataFrame, whole_words: bool):
        terms_by_prefix = defaultdict(list)
        for term, pattern in terms.select(
            "term", _normalize_for_matching(col("term"), whole_words)
        ).collect():
            terms_by_prefix[pattern[:AUTOMATON_DEPTH]].append(
                (term, pattern[AUTOMATON_DEPTH:])
            )
        automaton = ahocorasick.Automaton()
        for prefix, entries in terms_by_prefix.items():
            automaton.add_word(prefix, entries)
        automaton.make_automaton()
        self.automaton = terms.sparkSession.sparkContext.broadcast(automaton)
        self.whole_words = whole_words

    def with_found(
        self, df: DataFrame, key: str, text_cols: Sequence[str]
    ) -> DataFrame:
        """Add a ``found`` column with the terms matched in each row."""
        # The closures below don't reference this package, so executors don't need it installed.
        automaton = self.automaton

        def find_terms(row_texts: tuple) -> list[str]:
            return sorted(
                {
                    term
                    for text in filter(None, row_texts)
                    for end_index, entries in automaton.value.iter(text)
                    for term, suffix in entries
                    if text.startswith(suffix, end_index + 1)
                }
            )

        def scan(*columns: pd.Series) -> pd.Series:
            return pd.Series(
                [find_terms(row_texts) for row_texts in zip(*columns)], dtype=object
            )

        # Marked nondeterministic so the optimizer does not re-evaluate the UDF inside a filter.
        scan_udf = pandas_udf(scan, "array<string>").asNondeterministic()
        normalized_cols = [
            _normalize_for_matching(col(name), self.whole_words) for name in text_cols
        ]
        return df.withColumn("found", scan_udf(*normalized_cols))


class JoinSearch:
    """Join-based search for a dictionary of non-empty terms of any size.

    Terms and texts are tokenized. Each term uses a prefix of one of its tokens as its anchor, or
    join key (``piece``). Any text containing the term has that n-gram within one of its tokens.
    """

    def __init__(self, terms: DataFrame, whole_words: bool):
        self.whole_words = whole_words
        # Any one prefix finds all of a term's matches, so it is safe to cap the tokens per term.
        term_tokens = F.slice(_tokens(col("term")), 1, PIECES_PER_TERM)
        prefixes = terms.withColumn(
            "piece", explode(transform(term_tokens, _token_prefix))
        )
        # Prefer selective prefixes: at least three characters long and shared by few other terms.
        best_prefix = F.min(struct(F.length("piece") < 3, "count", "piece"))["piece"]
        prefix_counts = join_lookup(
            prefixes, prefixes.groupBy("piece").count(), ["piece"]
        )
        self.anchors = materialize(
            prefix_counts.groupBy("term").agg(best_prefix.alias("piece"))
        )

    def with_found(
        self, df: DataFrame, key: str, text_cols: Sequence[str]
    ) -> DataFrame:
        """Add a ``found`` column with each row's matched terms; null if it had no candidates."""
        if df.isStreaming:
            return self._verified(self._with_candidates(df, key, text_cols), text_cols)
        corpus = df.select(key, *text_cols).dropDuplicates([key])
        tokens = corpus.select(
            key, explode(_tokens(concat_ws(" ", *text_cols))).alias("token")
        )
        candidates = (
            self._with_pieces(tokens)
            .join(self.anchors, "piece")
            .groupBy(key)
            .agg(collect_set("term").alias("candidates"))
        )
        verified_df = self._verified(corpus.join(candidates, key), text_cols)
        return join_lookup(df, verified_df.select(key, "found"), [key], "left")

    def _with_candidates(
        self, stream: DataFrame, key: str, text_cols: Sequence[str]
    ) -> DataFrame:
        """Add a ``candidates`` column with the terms that may match each row.

        Like ``AutomatonSearch``, this is stateless and reads the stream once, so either strategy
        can resume from the other's checkpoint.
        """

        def collect_candidates(group: pa.Table) -> pa.Table:
            source_rows = group["row"].drop_null()
            terms = pa.scalar(
                group["term"].drop_null().unique().to_pylist(), pa.list_(pa.string())
            )
            return pa.table(
                {"row": source_rows, "candidates": pa.repeat(terms, len(source_rows))}
            )

        join_keys = flatten(
            transform(_tokens(concat_ws(" ", *text_cols)), self._pieces)
        )
        # Carry the full row through the join once, on a sentinel key too long to match any anchor.
        join_keys = array_prepend(
            array_distinct(join_keys), md5(col(key).cast("string"))
        )
        exploded_df = (
            stream.select(key, struct("*").alias("row"), join_keys.alias("pieces"))
            .select(key, "row", posexplode_outer("pieces").alias("place", "piece"))
            .select(key, "piece", when(col("place") == 0, col("row")).alias("row"))
        )
        joined_df = exploded_df.join(self.anchors, "piece", "left").drop("piece")
        filtered_df = joined_df.where(col("row").isNotNull() | col("term").isNotNull())
        schema = filtered_df.select("row", array("term").alias("candidates")).schema
        return (
            filtered_df.groupBy(key)
            .applyInArrow(collect_candidates, schema)
            .select("row.*", "candidates")
        )

    def _verified(self, df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
        """Replace ``candidates`` with ``found``, the candidates that occur in the row's texts."""

        def is_present(term: Column) -> Column:
            pattern = _normalize_for_matching(term, self.whole_words)
            return reduce(
                operator.or_, [col(name).contains(pattern) for name in text_cols]
            )

        normalized_df = df.withColumns(
            {
                name: _normalize_for_matching(col(name), self.whole_words)
                for name in text_cols
            }
        )
        found = sort_array(F.filter("candidates", is_present)).alias("found")
        return normalized_df.select("*", found).drop("candidates")

    def _pieces(self, token: Column) -> Column:
        """Return the token's distinct character n-grams that could match a term's anchor."""
        if self.whole_words:
            return array(_token_prefix(token))
        substrings = [
            regexp_extract_all(token, lit(f"(?s)(?=(.{{{length}}}))"))
            for length in range(1, PIECE_LENGTH + 1)
        ]
        return array_distinct(concat(*substrings))

    def _with_pieces(self, tokens: DataFrame) -> DataFrame:
        """Add the ``piece`` join key. N-grams within a token are computed once per distinct token."""
        if self.whole_words:
            return tokens.withColumn("piece", _token_prefix(col("token")))
        ngrams = explode(self._pieces(col("token"))).alias("piece")
        vocabulary = tokens.select("token").distinct()
        token_ngrams = vocabulary.select(xxhash64("token").alias("token"), ngrams)
        matched_ngrams = token_ngrams.join(self.anchors, "piece", "semi")
        return join_lookup(
            tokens.withColumn("token", xxhash64("token")), matched_ngrams, ["token"]
        )


def _normalize_for_matching(text: Column, whole_words: bool) -> Column:
    """Normalize a text or term so that matching reduces to a substring test.

    With ``whole_words``, insert boundary markers wherever a match may start or end.
    """
    if not whole_words:
        return text
    marked_text = regexp_replace(
        text, f"[^{WORD_CHARACTERS}]", f"{MAY_END}$0{MAY_START}"
    )
    return concat(lit(MAY_START), marked_text, lit(MAY_END))


def _tokens(text: Column) -> Column:
    """Split ``text`` into distinct tokens: alphanumeric runs and single other characters."""
    return array_distinct(
        regexp_extract_all(text, lit(f"(?s)([{WORD_CHARACTERS}]+|.)"))
    )


def _token_prefix(token: Column) -> Column:
    return substring(token, 1, PIECE_LENGTH)
