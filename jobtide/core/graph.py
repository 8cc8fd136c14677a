"""Algorithms on undirected graphs, represented as edge lists with endpoints ``a`` and ``b``.

Every step is a join and an aggregation. Neighbours are never collected into an unbounded list, so
high-degree nodes are safe. Each iteration is materialized in the shared checkpoint directory to
truncate lineage.
"""

import itertools
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from jobtide.core.keyed import join_lookup
from jobtide.core.scratch import materialize
from jobtide.core.solver import solve_conjugate_gradient

DAMPING = 0.85
RANK_TOLERANCE = 1e-7
LINKS_PER_LIST = 1024


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions as ``node``, ``neighbour`` and ``extra_cols``."""

    def make_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("node"), col(target).alias("neighbour"))

    return edges.select(
        inline(array(make_edge("a", "b"), make_edge("b", "a"))), *extra_cols
    )


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a connected ``component`` label to a DataFrame keyed by ``node``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours, and the resulting self-loops are dropped.
    The graph shrinks by a constant factor per iteration, so even long chains converge quickly. A
    much higher degree takes precedence over the hash, so a star contracts in one iteration.
    """
    merges = []
    for iteration in itertools.count():
        canonical = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break
        merges.append(materialize(_choose_leaders(edges, iteration)))
        for side in ("a", "b"):
            leaders = merges[-1].withColumnRenamed("node", side)
            edges = (
                join_lookup(edges, leaders, [side])
                .drop(side)
                .withColumnRenamed("leader", side)
            )

    singletons = nodes.withColumn("leader", col("node"))
    components = reduce(_propagate_leaders, [*reversed(merges), singletons])
    return materialize(components.withColumnRenamed("leader", "component"))


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each leader in ``earlier`` with its own leader in ``later``, if it has one."""
    next_leaders = later.select(
        col("node").alias("leader"), col("leader").alias("onward")
    )
    joined = join_lookup(earlier, next_leaders, ["leader"], "left")
    return joined.withColumn("leader", coalesce("onward", "leader")).drop("onward")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = symmetrize_edges(edges)
    degree_rank = -length(F.bin(count("*")))
    priority = struct(degree_rank, xxhash64(lit(seed), "node"), "node").alias("ticket")
    priorities = directed_edges.groupBy("node").agg(priority)
    candidates = join_lookup(directed_edges, priorities, ["node"]).select(
        explode(array("node", "neighbour")).alias("node"), "ticket"
    )
    return candidates.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute PageRank weighted by ``weight``, returning ``node``, ``neighbours`` and ``score``.

    Scores sum to 1, with an L1 error of at most ``tolerance``. For an undirected graph, the
    PageRank system is symmetric after scaling each node by the inverse of its weighted degree.
    It is therefore solved with the conjugate gradient method, which takes about 15 passes over the
    edges, compared with up to 100 for power iteration.
    """
    directed_edges = symmetrize_edges(materialize(edges), "weight")
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("total"))
        .withColumn("key", monotonically_increasing_id())
    )
    node_count, total_weight = nodes.agg(count("*"), F.sum("total")).first()
    if node_count == 0:
        return nodes.select("node", "neighbours", lit(0.0).alias("score"))

    # Scores proportional to weighted degree are stationary, so their residual needs no edge scan.
    initial_score = col("total") / total_weight
    residual = (1 - damping) * (1 / node_count - initial_score)
    state = nodes.select(
        "key", "total", initial_score.alias("score"), residual.alias("residual")
    )
    link_lists = materialize(_build_adjacency_lists(directed_edges, nodes))
    matvec = partial(_with_matvec_product, link_lists=link_lists, damping=damping)
    error = F.sum(F.abs("residual")) / (1 - damping)
    solution = solve_conjugate_gradient(state, matvec, error, tolerance)
    return nodes.join(solution, "key").select("node", "neighbours", "score")


def _with_matvec_product(
    state: DataFrame, link_lists: DataFrame, damping: float
) -> DataFrame:
    """Add the matrix-vector product ``image``: ``residual`` minus the damped incoming residual."""
    inflow = (
        join_lookup(link_lists, state.select("key", "residual"), ["key"], "left")
        .select(inline("links"), "residual")
        .groupBy(col("target").alias("key"))
        .agg(F.sum(col("fraction") * col("residual")).alias("inflow"))
    )
    product = col("residual") - damping * col("inflow")
    return state.join(inflow, "key").withColumn("image", product).drop("inflow")


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group directed edges by numeric node key into ``links`` chunks of about ``LINKS_PER_LIST``.

    Each link has a ``target`` key and a transition probability (``fraction``).
    """
    targets = nodes.select(col("node").alias("neighbour"), col("key").alias("target"))
    link = struct("target", (col("weight") / col("total")).alias("fraction"))
    salt = pmod(xxhash64("target"), ceil(col("neighbours") / LINKS_PER_LIST))
    return (
        join_lookup(
            join_lookup(edges, nodes, ["node"], "left"), targets, ["neighbour"], "left"
        )
        .groupBy("key", salt.alias("part"))
        .agg(collect_list(link).alias("links"))
    )
