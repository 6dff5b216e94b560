"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Adjacency lists are never collected: each step needs only the minimum neighbour, which is aggregated on the map
side. The minima are materialized before they are joined back, so that Spark can split partitions skewed by hub nodes.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from aerostrata.frames import checkpoint
from aerostrata.llm.tables import materialize_with_metrics

# Convergence check: in a star forest, every node is either a centre or has its centre as its only neighbour.
_NON_STAR_COUNT_SQL = "count_if(least < node AND degree > 1)"


def _canonical_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    return checkpoint(ordered.filter("high > low").distinct())


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the minimum id among itself and its neighbours (``least``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    return edges.join(nodes, col("low") == col("node")).selectExpr(
        "high AS a", "least AS b"
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = edges.join(nodes, col("high") == col("node"))
    return joined.selectExpr("if(low = least, high, low) AS a", "least AS b")


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected graph of ``links`` between ids ``a`` and ``b``.

    A component is labelled by its minimum id. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = _canonical_edges(links)
    steps = cycle((_large_star, _small_star))
    while True:
        nodes, (non_star_count,) = materialize_with_metrics(
            _neighbourhood_stats(edges), "nodes", _NON_STAR_COUNT_SQL
        )
        if not non_star_count:
            return nodes.selectExpr("node", "least AS component")
        edges = _canonical_edges(next(steps)(edges, nodes))
