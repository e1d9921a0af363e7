"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to 16 dimensions, and each half is decoded to
the nearest point of the E8 lattice. The two points name a cell; as a close pair may
lie on both sides of a cell's wall, each vector is also filed under the nearest
point of the lattice's other coset, so neighbouring cells meet. Several tables with
projections of their own make it very unlikely that a pair meets nowhere.

Vectors that share a cell are compared by cosine in double precision, in groups of
bounded size. This gives the links that tie components together; the number of links of
each vector is then counted inside its component, where every pair stands once.
Equal vectors are one vector with a weight, so they cost one row. Pairs are never
emitted.

Odd rows: vectors that are null, empty, zero or hold null or non-finite components, and
rows with a null label, link with nothing; vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import U, mix
from shoplens.llm.components import connected_components, in_blocks, stars
from shoplens.llm.sources import embeddings, keep

BLOCK_ROWS = 4000


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: finite components, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def numbers(df: DataFrame, vector: str) -> F.Column:
    """A vector as it is shuffled: single precision stays, as half the bytes hold the same values."""
    kind = dict(df.dtypes)[vector]
    return F.col(vector).cast(kind if kind == "array<float>" else "array<double>")


def unit_rows(column) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0)
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates and an even sum."""
    point = np.round(x)
    off = x - point
    worst = np.argmax(np.abs(off), axis=1)
    odd = np.flatnonzero(point.sum(1) % 2)
    point[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
    return point


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, and that of the other coset; doubled, so whole."""
    whole, half = 2 * nearest_d8(x), 2 * nearest_d8(x - 0.5) + 1
    near = (((2 * x - whole) ** 2).sum(1) <= ((2 * x - half) ** 2).sum(1))[:, None]
    return np.where(near, whole, half).astype(np.int64), np.where(near, half, whole).astype(np.int64)


def cells(rows: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """Names of the cells of each row: four per table."""
    rng, out = np.random.default_rng(seed), []
    for table in range(tables):
        axes, _ = np.linalg.qr(rng.standard_normal((max(16, rows.shape[1]), 16)))
        x = rows @ axes[:rows.shape[1]] * (scale * np.sqrt(rows.shape[1])) + rng.random(16)
        halves = []
        for k in (0, 8):
            names = []
            for point in e8_points(x[:, k:k + 8]):
                name = np.full(len(x), U(table * 2 + k // 8 + 1))
                for c in point.view(np.uint64).T:
                    name = mix(name * U(3) + c)
                names.append(name)
            halves.append(names)
        out += [mix(a * U(5) + b) for a in halves[0] for b in halves[1]]
    return np.array(out).T


def _file(tables: int, scale: float, seed: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                names = cells(unit_rows(part.column("embedding")), tables, scale, seed)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("label"), pa.FixedSizeListArray.from_arrays(
                        pa.array(names.view(np.int64).ravel()), names.shape[1]).cast(pa.list_(pa.int64()))],
                    names=["node", "label", "cells"])
    return file


def _clusters(table: pa.Table):
    """(rows of the table, unit vectors) of each cluster."""
    cluster = table.column("cluster").to_numpy()
    order = np.argsort(cluster, kind="stable")
    cuts = np.flatnonzero(np.append(True, cluster[order][1:] != cluster[order][:-1]))
    column = table.column("embedding").combine_chunks()
    for rows in np.split(order, cuts[1:]):
        yield rows, unit_rows(column.take(pa.array(rows)))


def _tie(least: float):
    def tie(table: pa.Table) -> pa.Table:
        """Stars that join what is linked within the group; each vector is reached once."""
        nodes = table.column("node").to_numpy()
        found = np.arange(len(nodes))
        for rows, unit in _clusters(table):
            left = np.arange(len(rows))
            while len(left):
                first, queue, left = rows[left[0]], left[:1], left[1:]
                while len(queue) and len(left):
                    near = (unit[queue[:256]] @ unit[left].T).max(0) >= least
                    found[rows[left[near]]] = first
                    queue, left = np.concatenate([queue[256:], left[near]]), left[~near]
        return stars(nodes, found)
    return tie


def _count(least: float):
    def count(table: pa.Table) -> pa.Table:
        """For each vector the weight of the others linked to it in this group."""
        nodes, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
        side = table.column("side").to_pandas().fillna(-1).to_numpy()
        total = np.zeros(len(nodes), np.int64)
        for rows, unit in _clusters(table):
            for at in range(0, len(rows), 512):
                here = slice(at, at + 512)
                linked = unit[here] @ unit.T >= least
                linked[np.arange(linked.shape[0]), np.arange(at, at + linked.shape[0])] = False
                linked &= (side[rows][here, None] < 0) | (side[rows][here, None] != side[rows][None])
                total[rows[here]] += linked @ weight[rows]
        return pa.table({"node": pa.array(nodes), "links": pa.array(total)})
    return count


def near_vectors(vectors: DataFrame, least: float = 0.98, tables: int = 10, scale: float = 0.5, seed: int = 3,
                 vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id; links need equal labels and ``least`` cosine."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                          numbers(vectors, embedding).alias("embedding"))
    rows = rows.withColumn("name", F.when(F.col("label").isNotNull() & usable("embedding"), F.xxhash64("label", "embedding")))
    distinct = keep(rows.where("name is not null and vec_id is not null").groupBy("name", "label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")))
    filed = distinct.select("node", "label", F.size("embedding").alias("size"), "embedding").mapInArrow(
        _file(tables, scale, seed), "node bigint, label string, cells array<bigint>")
    filed = filed.select("node", "label", F.explode("cells").alias("cell")).select(
        "node", F.xxhash64("label", "cell").alias("cluster"))
    filed = keep(filed.distinct())
    shared = filed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cluster")
    dealt = in_blocks(filed.join(shared, "cluster"), "node", BLOCK_ROWS)
    directions = distinct.select("node", "weight", "embedding")
    ties = dealt.join(directions, "node").groupBy("group").applyInArrow(_tie(least), "a bigint, b bigint")
    components = keep(connected_components(ties))
    dealt = in_blocks(components.withColumnRenamed("component", "cluster"), "node", BLOCK_ROWS)
    links = dealt.select("group", "side", "node", "cluster").join(directions, "node").groupBy("group").applyInArrow(
        _count(least), "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.select("name", "node", "weight").join(links, "node", "left").join(components, "node", "left")
    return rows.select("vec_id", "name").join(found, "name", "left").select(
        "vec_id", F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings; one vector of each is kept."""
    return near_vectors(embeddings(spark, data_dir)).withColumn("kept", F.col("vec_id") == F.col("component_id"))
