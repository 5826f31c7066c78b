"""Graph algorithms implemented as iterative joins and aggregations.

No step collects a node's neighbours in a single task: they are reduced by partial aggregation and joined
with :func:`lookup_join`, so even a node with a third of all edges is distributed across many tasks.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_and_count,
)

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with a representative node id as ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. Each iteration shrinks the graph by a constant factor on average, so even a
    long chain converges in a logarithmic number of iterations. Fully contracted components drop out immediately.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while True:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        # Use each hash order twice: a hub first adopts its lowest neighbouring hash, then absorbs all its neighbours.
        hash_order = xxhash64("near", lit(len(mappings) // 2))
        mapping = neighbours.groupBy("node").agg(
            min_by("near", hash_order).alias("component")
        )
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                lookup_join(edges, mapping.toDF(side, "_merged"), side)
                .withColumn(side, col("_merged"))
                .drop("_merged")
            )
        edges, edge_count = materialize_and_count(edges.filter("a != b").distinct())
        log.info("contraction pass %d leaves %d edges", len(mappings), edge_count)
        if not edge_count:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "_final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def assign_group_ids(
    nodes: DataFrame, memberships: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Return each node's id with its ``group_id`` (the minimum id in its group) and ``group_size``.

    ``memberships`` maps nodes to groups through ``label_col``. Nodes missing from it form singleton groups.
    """
    memberships = materialize(memberships.select(node_col, label_col))
    group_stats = memberships.groupBy(label_col).agg(
        F.min(node_col).alias("_least"), count("*").alias("_size")
    )
    joined = nodes.select(node_col).join(
        lookup_join(memberships, group_stats, label_col), node_col, "left"
    )
    return joined.selectExpr(
        node_col,
        f"coalesce(_least, {node_col}) AS group_id",
        "coalesce(_size, 1) AS group_size",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` by following ``parent`` pointers. Roots have a null parent.

    The graph must be acyclic. Pointer jumping doubles the distance covered in each iteration, so a chain of n nodes
    takes about log2(n) iterations.
    """
    pointers = edges.select(
        "node", coalesce("parent", "node").alias("root"), isnull("parent").alias("done")
    )
    workspace = IterationWorkspace(edges.sparkSession)
    while True:
        next_hops = pointers.toDF("root", "_next", "_next_done")
        updated = lookup_join(
            pointers.filter("NOT done"), next_hops, "root"
        ).selectExpr("node", "_next", "_next_done")
        with workspace.next_pass():
            pointers, unresolved_count = materialize_and_count(
                pointers.filter("done").union(updated), "NOT done"
            )
        if not unresolved_count:
            return pointers.drop("done")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` with a fixed number of power iterations from 1/N.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Dangling nodes (those with no outgoing
    edges) distribute their score evenly across all nodes.

    Each score is a base shared by all nodes plus the contributions from incoming edges. The iteration state
    therefore holds only the nodes with incoming edges and one extra entry for the base. This makes each
    iteration a single join and aggregation, with no intermediate global sum.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    matrix = materialize(_build_transition_matrix(edges, node_count, damping))
    base_entry = matrix.filter("entry.node IS NULL AND next_entry.node IS NULL")
    state = base_entry.select("entry", lit(1 / node_count).alias("value"))
    workspace = IterationWorkspace(nodes.sparkSession)
    for step in range(1, iterations + 1):
        contributions = lookup_join(matrix, state, "entry")
        state = contributions.groupBy(col("next_entry").alias("entry")).agg(
            expr("sum(factor * value) AS value")
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == iterations:
            with workspace.next_pass():
                state = materialize(state)
    scores = state.select("entry.node", "value")
    base = scores.filter("node IS NULL").select("value").scalar()
    return nodes.join(scores, "node", "left").select(
        "node", (base + coalesce("value", lit(0.0))).alias("score")
    )


def _entry_key(node_col: str | None = None) -> Column:
    """Build the state key for a node, or for the shared base if omitted. The struct makes joins on it null-safe."""
    return struct(
        (col(node_col) if node_col else lit(None)).cast("bigint").alias("node")
    )


def _build_transition_matrix(
    edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the sparse PageRank transition matrix: each row adds ``factor`` times ``entry`` to ``next_entry``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    factor = (damping * col("weight") / col("sent")).alias("factor")
    transitions = materialize(
        lookup_join(edges, out_weights, "source").select("source", "target", factor)
    )
    in_factors = transitions.groupBy("target").agg(F.sum("factor").alias("factor"))
    state_nodes = in_factors.select(col("target").alias("source"))
    state_transitions = lookup_join(transitions, state_nodes, "source", "left_semi")
    out_factors = state_transitions.groupBy("source").agg(
        F.sum("factor").alias("factor")
    )
    state_out_factors = state_nodes.join(out_factors, "source", "left")
    out_factor = coalesce("factor", lit(0.0))
    blocks = (
        # Each target gets its share of its sources' edge contributions and of their base score.
        state_transitions.select(_entry_key("source"), _entry_key("target"), "factor"),
        in_factors.select(_entry_key(), _entry_key("target"), "factor"),
        # Any score not propagated along an edge (teleport and dangling mass) goes into the next base score.
        state_out_factors.select(
            _entry_key("source"), _entry_key(), (1 - out_factor) / node_count
        ),
        transitions.agg(F.sum("factor").alias("factor")).select(
            _entry_key(), _entry_key(), 1 - out_factor / node_count
        ),
    )
    return union_all(block.toDF("entry", "next_entry", "factor") for block in blocks)
