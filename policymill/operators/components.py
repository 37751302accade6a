"""Connected components by iterative graph contraction.

Each iteration maps every node to a representative: the node with the lowest random priority among itself and its
neighbours. The graph then contracts to the edges between representatives. A constant fraction of nodes is eliminated
per iteration, so even a long chain converges in a logarithmic number of iterations, each cheaper than the last.
See Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.

Priorities are reseeded every two iterations, which is enough to contract a star of any size. The initial priorities
are the node IDs, so a star centred on its smallest node contracts in one iteration.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.operators.joins import join_lookup
from policymill.sources.scratch import materialize

_EDGES_PER_TASK = 100_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return edges.select(endpoints)


def _remap_nodes(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in column `name` with its representative. Unmapped nodes are unchanged."""
    lookup_df = mapping.select(
        F.col("node").alias(name), F.col("component").alias("_target")
    )
    return (
        join_lookup(df, lookup_df, [name])
        .withColumn(name, F.coalesce("_target", name))
        .drop("_target")
    )


def _choose_moves(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node among itself and its neighbours."""

    def priority(name: str) -> Column:
        return F.xxhash64(F.lit(seed), name) if seed else F.col(name)

    candidate = F.when(
        priority("neighbour") < priority("node"), F.col("neighbour")
    ).otherwise(F.col("node"))
    candidates = _symmetrize_edges(edges).select("node", candidate.alias("option"))
    return candidates.groupBy("node").agg(
        F.min_by("option", priority("option")).alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops, and materialize the result."""
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return materialize(
        edges.where(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )


def connected_components(edges: DataFrame, broadcast_edges: int = 500_000) -> DataFrame:
    """Label each node of an undirected edge list (`node`, `neighbour`; both bigint) with its `component`.

    The label is one of the component's node IDs. Nodes that only have self-loops are excluded. Once at most
    `broadcast_edges` edges remain (so at most twice as many nodes), the node mapping is broadcast instead of shuffled.
    """
    edges = _deduplicate_edges(edges)
    iterations = []
    while remaining_edges := edges.count():
        edges = edges.coalesce(ceil(remaining_edges / _EDGES_PER_TASK))
        mapping = materialize(_choose_moves(edges, seed=len(iterations) // 2))
        lookup_df = (
            F.broadcast(mapping) if remaining_edges <= broadcast_edges else mapping
        )
        edges = _deduplicate_edges(
            _remap_nodes(_remap_nodes(edges, "node", lookup_df), "neighbour", lookup_df)
        )
        iterations.append((mapping, remaining_edges))

    # Compose the mappings in reverse order so that each join is bounded by the size of its own iteration.
    labels = edges.toDF("node", "component")
    labelled_edges = 0
    for mapping, edge_count in reversed(iterations):
        labels = _remap_nodes(
            mapping,
            "component",
            F.broadcast(labels) if labelled_edges <= broadcast_edges else labels,
        )
        labelled_edges = edge_count
    return materialize(labels)
