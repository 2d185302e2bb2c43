"""Connected components for distributed edge lists and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, greatest, least, when

from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum id in its connected component.

    ``links`` is an edge list with two id columns. In each iteration, a node's edge to its minimum
    neighbour is redirected to that neighbour's minimum (pointer jumping), and its other edges are
    rewired to connect the minimum neighbours of their endpoints (Liu and Tarjan, 2019). The edge
    count never grows, and no task has to hold a whole component.
    """
    links = links.toDF("a", "b").filter("a != b")
    edges = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while not edges.isEmpty():
        parents = work.table(edges.groupBy("node").agg(F.min("root").alias("a")))
        with_parents = lookup(edges, parents, ["node"], spread_by="root")
        with_parents = lookup(
            with_parents,
            parents.toDF("root", "b"),
            ["root"],
            spread_by="node",
            like=edges,
        )
        src = when(col("a") == col("root"), col("node")).otherwise(col("a"))
        dst = coalesce("b", "root")
        next_edges = work.table(
            with_parents.filter(src != dst)
            .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
            .agg(bool_or(expr("a != root OR b IS NOT NULL")).alias("moved"))
        )
        edges = next_edges.selectExpr("high AS node", "low AS root")
        if next_edges.filter("moved").isEmpty():
            break
    return edges


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, left, right)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
