"""Connected components of a graph represented as an edge list.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edge count never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.operators.frames import aggregate
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import make_rolling_store


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's minimum neighbour (including itself) and its counts of smaller and larger neighbours."""
    adjacency_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return aggregate(
        adjacency_df,
        ["node"],
        least_near="min(least(node, neighbour))",
        below="count_if(neighbour < node)",
        above="count_if(neighbour > node)",
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    low_nodes_df = nodes.selectExpr("node AS low", "least_near", "above AS row_count")
    return skew_safe_join(
        edges, low_nodes_df.drop("row_count"), ["low"], "inner", low_nodes_df
    ).selectExpr("high", "least_near AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    high_nodes_df = aggregate(
        edges, ["high"], least_near="min(low)", row_count="count(1)"
    )
    joined_df = skew_safe_join(
        edges, high_nodes_df.drop("row_count"), ["high"], "inner", high_nodes_df
    )
    return joined_df.selectExpr(
        "IF(low = least_near, high, low) AS high", "least_near AS low"
    ).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each connected ``node`` and its ``component``, identified by its minimum node."""
    checkpoint_edges = make_rolling_store("edges")
    checkpoint_nodes = make_rolling_store("nodes")
    edges = checkpoint_edges(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        nodes = checkpoint_nodes(_summarize_neighbourhoods(edges))
        # Converged when every node is either a star centre or a leaf attached to exactly one centre.
        if nodes.filter("below > 1 OR (below = 1 AND above > 0)").isEmpty():
            return nodes.selectExpr("node", "least_near AS component")
        edges = checkpoint_edges(
            _small_star(checkpoint_edges(_large_star(edges, nodes)))
        )
