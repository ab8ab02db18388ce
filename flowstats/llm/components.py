"""Connected components of links between 64-bit node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import stored


def spanning_links(links: np.ndarray, n_nodes: int) -> np.ndarray:
    """Links between node numbers that connect what ``links`` connect, at most one for each node.

    The nodes of a component form a tree in which each has at most 17
    neighbours, so no node becomes a hub.
    """
    parent = np.arange(n_nodes)
    a, b = links[:, 0], links[:, 1]
    while True:
        low = np.minimum(parent[a], parent[b])
        before = parent.copy()
        np.minimum.at(parent, parent[a], low)
        np.minimum.at(parent, parent[b], low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        if (parent == before).all():
            break
    order = np.argsort(parent, kind="stable")
    roots = parent[order]
    first = np.searchsorted(roots, roots)
    place = np.arange(n_nodes) - first
    inner = place > 0
    above = first + np.maximum(place - 1, 0) // 16
    return np.stack([order[inner], order[above[inner]]], axis=1)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Every node points to a node that it can reach, at first the smallest of its
    neighbours.  In each round, the tree of a node is hung below the smallest
    tree it has a link to, and every pointer is followed one step further, so
    that rounds grow with the logarithm of the component's size.  All steps are
    joins and minima over tables stored between rounds; only the number of links
    whose ends still differ reaches the driver.  No links give no rows.
    """
    links = stored(links.select("a", "b").where("a <> b"), "component-links")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pointers = stored(
        ends.groupBy("a").agg(F.min("b").alias("low"))
        .select(F.col("a").alias("node"), F.least("a", "low").alias("up")), "component-pointers")
    while True:
        pointers = _followed(pointers)
        of_a = pointers.select(F.col("node").alias("a"), F.col("up").alias("up_a"))
        of_b = pointers.select(F.col("node").alias("b"), F.col("up").alias("up_b"))
        links = stored(
            links.select("a", "b").join(of_a, "a").join(of_b, "b").where("up_a <> up_b"), "component-links")
        if links.isEmpty():
            break
        lower = (
            links.select(F.greatest("up_a", "up_b").alias("node"), F.least("up_a", "up_b").alias("low"))
            .groupBy("node").agg(F.min("low").alias("low"))
        )
        pointers = stored(
            pointers.join(lower, "node", "left").select("node", F.least("up", "low").alias("up")),
            "component-pointers")
    return pointers.select("node", F.col("up").alias("component"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Follow every pointer until it ends at a node that points to itself."""
    while True:
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("further"))
        followed = stored(pointers.join(further, "up", "left").select(
            "node", F.coalesce("further", "up").alias("to"), "up"), "component-pointers")
        settled = followed.where(F.col("to") != F.col("up")).isEmpty()
        pointers = followed.select("node", F.col("to").alias("up"))
        if settled:
            return pointers
