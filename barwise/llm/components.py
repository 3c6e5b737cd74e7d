"""Connected components, of a graph too large for one machine and of a small one."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node that links reach)
    for every node of ``edges`` (columns ``a`` and ``b``, long, in any order).

    Nodes are re-hung below ever smaller neighbours, first from above and then
    from below, until each points at its component's smallest node. Rounds grow
    with the logarithm of the longest path. Each is written to the shared
    folder. Edges of a node to itself give it a component of its own; edges with
    a null end are dropped. An empty table has no components.
    """
    # Edges may be costly to find, so they are found once.
    edges = materialize(edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = edges.where("a != b")
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.where("b > a").join(least, "a").select("b", "low").toDF("a", "b")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = materialize(_downward(
            hung.join(lowest, "a").select("b", "low").union(lowest)), "links")
        roots = links.select(F.col("b").alias("a")).distinct()
        parents = links.groupBy("a").agg(F.count("*").alias("n"))
        if parents.where("n > 1").union(parents.join(roots, "a", "left_semi")).isEmpty():
            break
    stars = links.toDF("node", "component")
    tops = links.select("b", "b").distinct()
    return stars.union(tops).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def joined(count: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest place that pairs connect each of ``count`` places with."""
    root = np.arange(count)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while len(a) and not np.array_equal(up := root[root], root):
                root = up
    return root
