"""Approximate nearest neighbours along shifted space-filling curves.

Unit vectors are projected at random to eight dimensions, shifted, and ordered along
a Hilbert curve; each of ``curves`` orderings has a projection and shift of its own.
Spark cuts every ordering into ``slots`` ranges of equal size (fewer, if they would hold
under ``LEAST_ROWS`` rows). A query looks into the
range it falls in and the two beside it: a task compares a block of queries with a
block of rows by one matrix product and keeps the best of each query. The lists of
all curves merge, and the best ``k`` remain, by cosine in double precision.

All rows are indexed, and a window is a share of the rows, so recall does not fall as
the table grows: about 0.97 for vectors without any structure.

Odd rows: vectors that are null, empty, zero or hold null or non-finite components take
no part; vectors of different lengths never meet; ties go to the smaller id; rows that
repeat an id with the same vector count once; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.lattice import numbers, unit_rows, usable
from shoplens.llm.sources import embeddings, keep

AXES, BITS = 8, 7
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000
LEAST_ROWS = 200  # of a range, so that small tables are searched whole


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of whole coordinates below 2^bits along the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations of each level, coarse to fine
        below = (1 << level) - 1
        for i in range(len(x)):
            on = (x[i] >> level & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(on, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):  # Gray code across the axes
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> level & 1)
    return place


def places(rows: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Position of each unit vector on each curve."""
    rng, out = np.random.default_rng(seed), []
    width = rows.shape[1]
    for _ in range(curves):
        axes, _ = np.linalg.qr(rng.standard_normal((max(AXES, width), AXES)))
        spread = np.clip(rows @ axes[:width] * np.sqrt(width), -4, 4) + 4 + rng.random(AXES) / 2
        out.append(hilbert(np.floor(spread / 8.5 * (1 << BITS)), BITS))
    return np.array(out).T


def _order(curves: int, seed: int):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = places(unit_rows(part.column("embedding")), curves, seed)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), curves).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("size"), lists],
                                                 names=["vec_id", "size", "places"])
    return order


def _best(k: int):
    def best(table: pa.Table) -> pa.Table:
        """The k nearest rows of each query in one pair of blocks."""
        asks = table.column("asks").to_numpy()
        ids, unit = table.column("vec_id").to_numpy(), unit_rows(table.column("embedding"))
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        for at in range(0, len(queries), 256):
            part = queries[at:at + 256]
            cosine = np.round(unit[part] @ unit[rows].T, 12)
            cosine[ids[part][:, None] == ids[rows][None]] = -np.inf
            found = min(k, len(rows))
            if not found:
                continue
            edge = np.partition(cosine, len(rows) - found, axis=1)[:, len(rows) - found]
            for q, near, least in zip(part, cosine, edge, strict=True):
                hit = np.flatnonzero((near >= least) & (near > -np.inf))
                hit = rows[hit[np.argsort(-near[hit], kind="stable")[:k]]]
                out.append((np.full(len(hit), ids[q]), ids[hit], (unit[hit] * unit[q]).sum(1)))
        a, b, c = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"query_id": pa.array(a), "vec_id": pa.array(b), "score": pa.array(c)})
    return best


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, curves: int = 16, slots: int = 25, seed: int = 29) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` where ``is_query`` holds."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), numbers(vectors, "embedding").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable("embedding") & F.col("vec_id").isNotNull())
    placed = rows.select("vec_id", F.size("embedding").alias("size"), "embedding").mapInArrow(
        _order(curves, seed), "vec_id bigint, size int, places array<bigint>")
    placed = keep(placed.select("vec_id", "size", F.posexplode("places").alias("curve", "place")))
    cuts = placed.groupBy("size", "curve").agg(
        F.percentile_approx("place", [i / slots for i in range(1, slots)], 2000).alias("cuts"), F.count(F.lit(1)).alias("n"))
    step = F.greatest(F.lit(1), F.ceil(F.lit(slots * LEAST_ROWS) / F.col("n")))  # every so many cuts
    cuts = cuts.select("size", "curve", F.filter("cuts", lambda _, i: (i + 1) % step == 0).alias("cuts"))
    slot = F.size(F.filter("cuts", lambda c: c < F.col("place")))
    placed = placed.join(F.broadcast(cuts), ["size", "curve"]).withColumn("slot", slot)  # a row per curve and vector length
    held = rows.select("vec_id", "embedding", "asks")
    filled = placed.join(held.select("vec_id", "asks"), "vec_id")
    filled = filled.groupBy("size", "curve", "slot").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("m"))
    near = Window.partitionBy("size", "curve").orderBy("slot").rangeBetween(-1, 1)
    filled = filled.withColumn("row_blocks", F.ceil(F.col("n") / BLOCK_ROWS)).withColumn(
        "query_blocks", F.greatest(F.lit(1), F.ceil(F.sum("m").over(near) / BLOCK_QUERIES))).drop("n", "m")
    filled = keep(filled)
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    keys = ["size", "curve", "slot", "row_block", "query_block"]
    dealt = placed.join(F.broadcast(filled), ["size", "curve", "slot"])  # at most ``slots`` rows per curve and length
    stored = dealt.withColumn("row_block", mine % F.col("row_blocks")).withColumn("query_block", every("query_blocks"))
    asked = placed.join(held.where("asks").select("vec_id"), "vec_id").withColumn(
        "slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))
    asked = asked.join(F.broadcast(filled), ["size", "curve", "slot"]).withColumn(
        "query_block", mine % F.col("query_blocks")).withColumn("row_block", every("row_blocks"))
    both = stored.select(*keys, "vec_id", F.lit(False).alias("asks")).union(asked.select(*keys, "vec_id", F.lit(True).alias("asks")))
    found = both.join(held.drop("asks"), "vec_id").groupBy(*keys).applyInArrow(
        _best(k), "query_id bigint, vec_id bigint, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(embeddings(spark, data_dir), F.col("vec_id") % 50 == 0)
