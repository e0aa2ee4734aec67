"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from fundlens.session import reliable_checkpoint


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that join the same nodes: each node to its smallest one."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[:len(left)], index[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(before, root):
            break
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``root``
    and holds no node that is its own root.  Large-star and small-star steps
    alternate: each links the neighbours of a node to the smallest of them, so
    long chains halve at every step.  All minima are partial aggregates, and a
    node with very many neighbours is only ever the streamed side of a join.
    """
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    links = reliable_checkpoint(links)
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        star = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = star.groupBy("a").agg(F.min("b").alias("low"))
        rest = star.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = reliable_checkpoint(rest.union(least.select("a", F.col("low").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
