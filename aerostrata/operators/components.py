"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64

from aerostrata.frames import checkpoint


def _min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of nodes 0 to ``num_nodes - 1`` over edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _assign_representatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each batch of edges, set every node's ``leader`` to the connected node with the lowest hash (``lot``)."""
    for edges_pdf in batches:
        endpoints_pdf = pd.DataFrame(
            {
                "lot": pd.concat([edges_pdf.lot_a, edges_pdf.lot_b]),
                "node": pd.concat([edges_pdf.a, edges_pdf.b]),
            }
        )
        nodes_pdf = endpoints_pdf.drop_duplicates("node").sort_values(["lot", "node"])
        index = pd.Index(nodes_pdf.node)
        leaders_pdf = nodes_pdf.iloc[
            _min_reachable_nodes(
                len(nodes_pdf),
                index.get_indexer(edges_pdf.a),
                index.get_indexer(edges_pdf.b),
            )
        ]
        yield pd.DataFrame(
            {
                "node": index,
                "leader": leaders_pdf.node.to_numpy(),
                "lot": leaders_pdf.lot.to_numpy(),
            }
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges in the string columns ``a`` and ``b``.

    In each pass, tasks contract their edges one Arrow batch at a time, and a node assigned different
    leaders in different batches links those leaders for the next pass. Edges are sorted by node, so graphs
    whose node IDs reflect locality converge in a pass or two. Leaders are chosen by hash, so any other graph
    also shrinks by a constant fraction of its nodes per pass, and no task needs to hold a whole component.
    """
    contractions = []
    while True:
        symmetric_df = edges_df.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).orderBy("a")
        hashed_df = symmetric_df.withColumns(
            {"lot_a": xxhash64("a"), "lot_b": xxhash64("b")}
        )
        candidates_df = checkpoint(
            hashed_df.mapInPandas(
                _assign_representatives, "node string, leader string, lot bigint"
            )
        )
        assignments_df = candidates_df.groupBy("node").agg(
            F.min(struct("lot", "leader"))["leader"].alias("component")
        )
        contractions.append(assignments_df)
        leader_edges_df = (
            candidates_df.join(assignments_df, "node")
            .where("leader <> component")
            .selectExpr("leader AS a", "component AS b")
        )
        edges_df = checkpoint(leader_edges_df.distinct())
        if edges_df.isEmpty():
            break
    labels_df = contractions.pop()
    for contraction_df in reversed(contractions):
        label_mapping_df = labels_df.selectExpr(
            "node AS component", "component AS merged"
        )
        relabelled_df = contraction_df.join(label_mapping_df, "component", "left")
        labels_df = checkpoint(
            relabelled_df.select(
                "node", coalesce("merged", "component").alias("component")
            )
        )
    return labels_df
