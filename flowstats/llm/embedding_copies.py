"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one representative for each group.

Vectors are assigned to the cell whose centre has the highest cosine.  Products
are computed in blocks within cells.  So that no link across a border is lost,
a vector also visits every later cell in which a vector within the angle of the
threshold can lie: a partner is nearer to the other centre than to the vector's
own, so the plane between the two centres must be within that angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import pair_slices, shuffles_removed, stored
from flowstats.llm.components import connected_components, spanning_links
from flowstats.sources.sinks import new_state_path

#: Vectors in a cell on average, centres at most, and vectors that centres are fitted on at most.
CELL_VECTORS = 4_000
MOST_CELLS = 1_024
SAMPLE = 20_000
#: Vectors of a cell that one task compares; larger cells are cut into slices.
GROUP_ROWS = 4_000
#: Components of vectors that one wave of comparisons copies at least.
WAVE_COMPONENTS = 32_000_000
_TILE = 512


def spherical_centres(vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Unit centres of ``n_cells`` cells, by k-means on cosines until no vector changes its cell."""
    centres = vectors[np.random.default_rng(3).permutation(len(vectors))[:n_cells]]
    cells = None
    while True:
        nearest = np.argmax(vectors @ centres.T, axis=1)
        if cells is not None and (nearest == cells).all():
            return centres
        before, cells = cells, nearest
        sums = np.zeros_like(centres)
        np.add.at(sums, cells, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
        if before is not None and (before != cells).mean() < 1e-3:
            return centres


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _cells_of(centres: dict[int, np.ndarray], threshold: float):
    """The cells that each vector lies in (first) or visits, among the ``centres`` for its length."""
    apart = {n: np.linalg.norm(c[:, None] - c[None], axis=2) for n, c in centres.items() if len(c) <= 256}
    reach = np.sqrt(1 - threshold ** 2) + 1e-9

    def place(vectors: pa.Array, own_centres: np.ndarray, distances: np.ndarray | None) -> Iterator[list[int]]:
        for at in range(0, len(vectors), _TILE):
            cosines = _unit(vectors[at:at + _TILE]) @ own_centres.T
            homes = np.argmax(cosines, axis=1)
            for home, own in zip(homes, cosines):
                between = np.linalg.norm(own_centres - own_centres[home], axis=1) if distances is None else distances[home]
                visited = np.flatnonzero(own - own[home] >= -reach * between)
                yield [int(home), *visited[visited > home].tolist()]

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        found: list = [[0]] * len(vectors)  # vectors of a length without centres share one cell
        for length in np.intersect1d(lengths, list(centres)).tolist():
            rows = np.flatnonzero(lengths == length)
            for row, visits in zip(rows, place(vectors.take(pa.array(rows)), centres[length], apart.get(length))):
                found[row] = visits
        return pa.array(found, pa.list_(pa.int32()))

    return cells


def _compare(threshold: float):
    """Count the links of each vector of a group and connect those linked, block by block."""

    def compare(group: pa.Table) -> pa.Table:
        node, copies, visits, cut = (group[c].to_numpy() for c in ("node", "copies", "visits", "slice"))
        vectors = _unit(group["vector"].combine_chunks())
        left = np.flatnonzero(cut == group["left_slice"][0].as_py())
        right = np.flatnonzero(cut == group["right_slice"][0].as_py())
        same = np.array_equal(left, right)
        links, forest = np.zeros(len(node), np.int64), np.empty((0, 2), np.int64)
        for at in range(0, len(left), _TILE):
            own = left[at:at + _TILE]
            near = vectors[own] @ vectors[right].T >= threshold
            near &= ~(visits[own][:, None] & visits[right][None])  # two visitors meet elsewhere
            if same:
                near &= own[:, None] < right[None]
            links[own] += near @ copies[right]
            links[right] += copies[own] @ near
            i, j = np.nonzero(near)
            if len(i):
                forest = spanning_links(np.concatenate([forest, np.stack([own[i], right[j]], axis=1)]), len(node))
        counted = np.flatnonzero(links)
        return pa.table({
            "a": np.concatenate([node[counted], node[forest[:, 0]]]),
            "b": pa.array([None] * len(counted), pa.int64()) if not len(forest) else pa.concat_arrays(
                [pa.array([None] * len(counted), pa.int64()), pa.array(node[forest[:, 1]])]),
            "links": np.concatenate([links[counted], np.zeros(len(forest), np.int64)]),
        })

    return compare


def near_copies(rows: DataFrame, threshold: float = 0.93, identity: str = "vec_id", vector: str = "embedding",
                label: str = "label") -> DataFrame:
    """Identity, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows are linked if their labels are equal and the cosine of their
    vectors, in double precision, is at least ``threshold``; vectors of different
    lengths have no cosine.  Rows whose label or vector is null, or whose vector
    is empty, zero, or holds null or non-finite components, link with nothing and
    are kept.  Equal vectors of a label are compared once and counted each.
    ``rows`` is read three times, so it should be a stored table.
    """
    usable = (
        F.col(label).isNotNull() & F.coalesce(F.size(vector) > 0, F.lit(False))
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    key = F.struct(F.xxhash64("label", "vector").alias("one"), F.hash("vector", "label").alias("two"))
    flat = rows.select(F.col(identity).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                       F.coalesce(usable, F.lit(False)).alias("usable")).withColumn("key", F.when(F.col("usable"), key))
    with shuffles_removed(rows.sparkSession):
        keyed = stored(flat.select("id", "key"), "embedding-keys")
        alone = keyed.where("key is null").select(
            F.col("id").alias(identity), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
            F.lit(True).alias("kept"))
        n = keyed.where("key is not null").select("key").distinct().count()
        if not n:
            return alone
        named = _named(flat.where("usable"), n, threshold)
    return keyed.where("key is not null").join(named, "key").select(
        F.col("id").alias(identity), "n_links", F.col("name").alias("component_id"), (F.col("id") == F.col("name")).alias("kept"),
    ).unionByName(alone)


def _centres(keyed: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Centres for each length of vector, fitted on a bounded sample of the ``n`` different vectors."""
    sample = keyed if n <= SAMPLE else keyed.where(
        F.pmod(F.xxhash64(F.xxhash64("key")), F.lit(1 << 30)) < (1 << 30) * SAMPLE / n)
    fitted_on = sample.groupBy("key").agg(F.first("vector").alias("vector")).select("vector").toArrow()["vector"].combine_chunks()
    lengths, centres = pc.list_value_length(fitted_on), {}
    for length in pc.unique(lengths).to_pylist():
        own = _unit(fitted_on.filter(pc.equal(lengths, length)))
        cells = n * len(own) // len(fitted_on) // CELL_VECTORS
        centres[length] = spherical_centres(own, min(MOST_CELLS, max(1, cells), len(own)))
    return centres


def _links(distinct: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links of the ``n`` different vectors, found in waves.

    A vector is copied to every cell and slice in which it is compared.  Only the
    copies of one wave, about half as many as there are vectors, are on disk at a time.
    """
    placed = distinct.select("node", "label", "length", "copies", "vector", F.posexplode("cells").alias("visit", "cell"))
    groups = ["label", "length", "cell", "left_slice", "right_slice"]
    group_rows = max(GROUP_ROWS, min(4 * GROUP_ROWS, n // 1_000))
    copied = pair_slices(placed.withColumn("visits", F.col("visit") > 0).drop("visit"), groups[:3], "node", group_rows)
    size = copied.agg(F.sum(F.col("length").cast("bigint"))).first()[0]
    whole = distinct.agg(F.sum(F.col("length").cast("bigint"))).first()[0]
    waves = -(-size // max(WAVE_COMPONENTS, whole // 2))
    path = new_state_path(distinct.sparkSession, "embedding-links")
    schema = "a bigint, b bigint, links bigint"
    for wave in range(waves):
        own = copied if waves == 1 else copied.where(F.pmod(F.xxhash64(*groups), F.lit(waves)) == wave)
        own.groupBy(*groups).applyInArrow(_compare(threshold), schema).write.mode("append").parquet(path)
    return distinct.sparkSession.read.schema(schema).parquet(path)


def _named(keyed: DataFrame, n: int, threshold: float) -> DataFrame:
    """``(key, name, n_links)`` of the ``n`` different vectors: the smallest identity reachable and the rows linked."""
    cells = _cells_of(_centres(keyed, n), threshold)
    distinct = stored(keyed.groupBy("key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumns(
            {"node": F.xxhash64("key"), "length": F.size("vector"), "cells": cells("vector")}), "embedding-distinct")
    found = _links(distinct, n, threshold)
    linked = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("b is not null"))
    nodes = stored(
        distinct.select("key", "node", "first_id", "copies")
        .join(linked, F.col("node") == F.col("a"), "left").drop("a")
        .join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")), "embedding-nodes")
    names = nodes.groupBy("component").agg(F.min("first_id").alias("name"))
    return stored(nodes.join(names, "component").select(
        "key", "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "embedding-names")
