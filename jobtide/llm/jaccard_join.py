"""An exact Jaccard self-join on word shingles, with adaptive prefixes (Wang, Li and Feng, 2012).

All sets are sorted in one global order, rarest shingles first. Two sets that share ``o`` shingles
share at least ``k`` among the first ``size - o + k`` of each. Candidate pairs are generated from
the posting list of their first common shingle. A longer prefix costs more to compare but requires
more matches, which leaves fewer texts to verify. Each document chooses its own ``k`` based on the
lengths of its posting lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobtide.core.graph import symmetrize_edges, with_connected_components
from jobtide.core.keyed import join_lookup, most_frequent
from jobtide.core.parallel import ensure_min_partitions
from jobtide.core.scratch import materialize
from jobtide.llm.corpus import (
    with_non_inlined_columns,
    text_digest,
    filter_by_ids,
    deduplicate_by_key,
    select_document_texts,
    total,
)
from jobtide.llm.shingles import compare_texts, select_rarest_shingles

WIDTH, PERCENT = 5, 80
MAX_MATCHES = 4
ENTRIES_PER_TILE = 1024


class JaccardJoin:
    """Finds document pairs with Jaccard similarity >= ``percent`` on ``width``-word shingles.

    Exact duplicates are indexed once, under their smallest id, and ``members`` maps each ``doc_id``
    to that ``representative``. A null, empty or blank text has no shingles and matches nothing.
    Rows with a null id are dropped, and duplicate ids count once.
    """

    def __init__(self, docs: DataFrame, width: int = WIDTH, percent: int = PERCENT):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self.texts = select_document_texts(docs)
        self.width = width
        self.percent = percent
        self.members = _group_exact_duplicates(self.texts)
        duplicates = self.members.filter(col("doc_id") != col("representative"))
        distinct_texts = ensure_min_partitions(
            filter_by_ids(self.texts, duplicates, "anti")
        )

        def max_prefix_length(size: int) -> int:
            return size * (100 - percent) // 100 + MAX_MATCHES

        self.prefixes = materialize(
            select_rarest_shingles(distinct_texts, width, max_prefix_length)
        )
        self.index = materialize(self._adapt_prefixes())

    def pairs(self) -> DataFrame:
        """Return all similar representatives ``a`` < ``b``, with ``intersection`` and ``union``.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        return self._links_across(self.index.withColumn("component", col("doc_id")))

    def link_counts(self) -> DataFrame:
        """Count similar documents per ``doc_id`` as ``n_links``. As expensive as ``pairs``."""
        group_sizes = self.members.groupBy("representative").count()
        neighbour_sizes = group_sizes.withColumnRenamed("representative", "neighbour")
        linked_sizes = join_lookup(
            symmetrize_edges(self.pairs()), neighbour_sizes, ["neighbour"]
        ).select("node", "count")
        counts = group_sizes.union(linked_sizes).groupBy("representative")
        counts = counts.agg((F.sum("count") - 1).alias("n_links"))
        return join_lookup(self.members, counts, ["representative"]).select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` for each ``doc_id``.

        ``component_id`` is the smallest id in the document's connected component. Each document is
        first compared only with the hub (most central document) of each of its posting lists, which
        connects a near-duplicate cluster in linear work. The full join then runs only across the
        resulting components, so no edge that affects connectivity is missed.
        """
        nodes = self.index.select(col("doc_id").alias("node"))
        hub_components = with_connected_components(nodes, self._links_to_hubs()).toDF(
            "doc_id", "component"
        )
        cross_edges = self._links_across(
            self.index.join(hub_components, "doc_id")
        ).select("a", "b")
        for id_col in ("a", "b"):
            cross_edges = join_lookup(
                cross_edges, hub_components.toDF(id_col, "star"), [id_col]
            )
            cross_edges = cross_edges.drop(id_col).withColumnRenamed("star", id_col)
        merged = with_connected_components(
            hub_components.toDF("doc_id", "node"), cross_edges
        )
        component_ids = merged.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labels = join_lookup(merged, component_ids, ["component"]).select(
            "doc_id", "component_id"
        )
        representatives = self.prefixes.join(labels, "doc_id", "left").select(
            col("doc_id").alias("representative"),
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        return join_lookup(self.members, representatives, ["representative"]).drop(
            "representative"
        )

    def _adapt_prefixes(self) -> DataFrame:
        """Index the documents that may have a match, keeping the shared shingles of each ``prefix``.

        ``matches`` is the number of prefix shingles a candidate must share. ``openings`` holds the
        posting lists that may contain a first match, each with an upper bound on the resulting
        overlap (``reach``). Shingles that occur in exactly the same documents count as one list.
        """
        postings = self.prefixes.select(
            "doc_id", "size", posexplode("prefix").alias("position", "shingle")
        )
        list_stats = postings.groupBy("shingle").agg(
            (count("*") - 1).alias("others"), bit_xor(xxhash64("doc_id")).alias("list")
        )
        entries = sort_array(
            collect_list(struct("position", "shingle", "others", "list"))
        )
        shared_shingles = (
            join_lookup(
                postings,
                list_stats.filter(col("others") > 0).hint("shuffle_hash"),
                ["shingle"],
            )
            .groupBy("doc_id", "size")
            .agg(entries.alias("entries"))
        )
        size = col("size")
        min_overlap = _ceil_div(size * self.percent, 100)
        # Unshared shingles that precede the first few shared ones cannot contribute to any overlap.
        last_index = least(lit(MAX_MATCHES), min_overlap).cast("int") - 1
        max_overlap = size - get("entries", last_index)["position"] + last_index

        def get_prefix(matches: Column | int) -> Column:
            return F.filter(
                "entries", lambda entry: entry.position < size - min_overlap + matches
            )

        def build_plan(matches: int) -> Column:
            cost = _estimate_prefix_cost(
                col("first.others"), get_prefix(matches)["others"], matches, size
            )
            return struct(cost.alias("cost"), lit(matches).alias("matches"))

        def build_probe(list_id: Column) -> Column:
            entry = element_at("first", array_position("lists", list_id).cast("int"))
            overlap_bound = least(max_overlap, size - entry.position)
            return struct(list_id.alias("list"), overlap_bound.alias("reach"))

        candidate_docs = with_non_inlined_columns(
            shared_shingles.filter(max_overlap >= min_overlap), first=get_prefix(1)
        )
        best_match_count = least(*map(build_plan, range(1, MAX_MATCHES + 1)))["matches"]
        log_frequency_sum = total(
            transform("entries", lambda entry: log1p(entry.others))
        )
        return with_non_inlined_columns(
            candidate_docs, matches=best_match_count, lists=col("first.list")
        ).select(
            "doc_id",
            "size",
            "matches",
            get_prefix(col("matches"))["shingle"].alias("prefix"),
            get_prefix(col("matches"))["position"].alias("positions"),
            transform(array_distinct("lists"), build_probe).alias("openings"),
            (log_frequency_sum / (size - min_overlap + MAX_MATCHES)).alias(
                "centrality"
            ),
        )

    def _links_to_hubs(self) -> DataFrame:
        """Return similar pairs between each document and the hubs of its posting lists."""
        entries = _build_initial_probes(self.index, "centrality")
        hub = F.max(struct("centrality", "x"))["x"]
        hubs = entries.groupBy("list").agg(hub.alias("y"))
        return self._verify(join_lookup(entries.drop("centrality"), hubs, ["list"]))

    def _links_across(self, index: DataFrame) -> DataFrame:
        """Return all similar pairs in ``index`` whose documents differ in ``component``.

        Only entries outside a posting list's largest component probe that list. Long lists are
        salted into tiles to limit join skew.
        """
        entries = _build_initial_probes(index, "component")
        component_stats = entries.groupBy("list", "component").agg(
            count("*").alias("count"), F.min("x.size").alias("smallest")
        )
        list_stats = component_stats.groupBy("list").agg(
            most_frequent(col("component"), col("count")).alias("largest"),
            ceil(F.sum("count") / ENTRIES_PER_TILE).alias("tiles"),
            F.min("smallest").alias("smallest"),
            count("*").alias("components"),
        )
        eligible_entries = materialize(
            join_lookup(entries, list_stats.filter(col("components") > 1), ["list"])
            .filter(col("x.reach") >= self._needed(col("x.size"), col("smallest")))
            .withColumn("probes", col("component") != col("largest"))
            .select("list", "x", "component", "tiles", "probes")
        )
        all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
        probe_side = eligible_entries.filter("probes").select(
            "list", all_tiles, "x", "component"
        )
        index_side = eligible_entries.select(
            "list",
            pmod(xxhash64("x.doc_id"), "tiles").alias("tile"),
            col("x").alias("y"),
            col("component").alias("other"),
            "probes",
        )
        is_canonical_pair = ~col("probes") | (col("x.doc_id") < col("y.doc_id"))
        raw_pairs = probe_side.join(index_side, ["list", "tile"])
        return self._verify(
            raw_pairs.filter((col("component") != col("other")) & is_canonical_pair)
        )

    def _candidates(self, raw_pairs: DataFrame) -> DataFrame:
        """Filter ``x``, ``y`` pairs by prefix and position, returning distinct ids ``a`` < ``b``.

        The required prefix matches must occur early enough in both sets, and enough shingles must
        remain after the last match to reach the required overlap.
        """
        x, y = col("x"), col("y")
        min_overlap = self._needed(x["size"], y["size"])
        is_feasible = (x.doc_id != y.doc_id) & (min_overlap <= least(x.reach, y.reach))
        ordered_ids = least(x.doc_id, y.doc_id).alias("a"), greatest(
            x.doc_id, y.doc_id
        ).alias("b")
        pairs = raw_pairs.filter(is_feasible).select(*ordered_ids).distinct()
        prefixes = self.index.select(
            "doc_id", struct("size", "matches", "prefix", "positions")
        )
        for id_col, side in (("a", "x"), ("b", "y")):
            pairs = join_lookup(pairs, prefixes.toDF(id_col, side), [id_col])

        def can_reach_overlap(matches: Column) -> Column:
            shingle = get("common", matches.cast("int") - 1)
            indices = [
                array_position(side.prefix, shingle).cast("int") - 1 for side in (x, y)
            ]
            remaining = [
                side["size"] - get(side.positions, i)
                for side, i in zip((x, y), indices)
            ]
            return matches + least(*remaining) > min_overlap

        matched = with_non_inlined_columns(
            pairs, common=array_intersect(x.prefix, y.prefix)
        )
        min_matches = least(x.matches, y.matches, min_overlap)
        return matched.filter(
            can_reach_overlap(min_matches) & can_reach_overlap(F.size("common"))
        ).select("a", "b")

    def _verify(self, raw_pairs: DataFrame) -> DataFrame:
        """Return the candidates from ``raw_pairs`` whose full texts meet the Jaccard threshold."""
        candidates = materialize(self._candidates(raw_pairs))
        pairs = candidates
        for id_col in ("a", "b"):
            texts = filter_by_ids(
                self.texts, candidates.select(col(id_col).alias("doc_id")), "semi"
            )
            pairs = join_lookup(
                pairs, texts.toDF(id_col, f"text_{id_col}").hint("merge"), [id_col]
            )
        overlaps = compare_texts(pairs, self.width)
        return overlaps.filter(100 * col("intersection") >= self.percent * col("union"))

    def _needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
        return _ceil_div((size + other_size) * self.percent, 100 + self.percent)


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    components = JaccardJoin(docs, width, percent).components()
    duplicates = materialize(components.filter(col("doc_id") != col("component_id")))
    return filter_by_ids(deduplicate_by_key(docs), duplicates, "anti")


def _group_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``representative``. A blank text is its own representative."""
    fingerprint = when(col("text").rlike(r"[^\x20\x09-\x0D]"), text_digest(col("text")))
    fingerprints = materialize(texts.select("doc_id", fingerprint.alias("fingerprint")))
    min_ids = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    members = join_lookup(fingerprints, min_ids, ["fingerprint"], "left")
    representative = coalesce("first", "doc_id").alias("representative")
    return materialize(members.select("doc_id", representative))


def _estimate_prefix_cost(
    initial_lists: Column, lists: Column, matches: int, size: Column
) -> Column:
    """Estimate the shingle comparisons needed for prefix filtering plus full verification.

    Both terms are estimated from posting list lengths. A candidate that passes the filter appears
    in ``matches`` lists, only one of which can be the longest.
    """
    n_candidates = total(initial_lists)
    n_postings = total(lists)
    bound_without_longest = try_divide(n_postings - array_max(lists), lit(matches - 1))
    return (
        n_candidates * F.size(lists)
        + least(n_candidates, n_postings / matches, bound_without_longest) * size
    )


def _build_initial_probes(index: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per document ``x`` and posting ``list`` that may contain its first match."""
    doc_struct = struct("doc_id", "size", "reach").alias("x")
    return index.select("*", inline("openings")).select(
        "list", doc_struct, passthrough_col
    )


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return call_function("div", numerator + denominator - 1, lit(denominator))
