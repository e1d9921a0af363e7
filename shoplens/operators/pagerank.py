"""Weighted PageRank on DataFrames, by doubling.

With damping d, n nodes and transition probabilities T (out-weights
normalised per source; dangling nodes spread evenly), the ranks solve
r = (1 - d)/n + d (T r + D(r)/n), where D(r) is the mass on dangling nodes.
The constant term is the same for every node, so r is proportional to the
solution x of x = 1 + d T x, and r = x / sum(x).

Unrolling that equation m times gives x = c_m + d^m T^m x with
c_m = sum_{i<m} d^i T^i 1, and both halves double cheaply:
c_2m = c_m + d^m T^m c_m and T^2m = T^m T^m (a join of the kernel with itself
and a sum per (source, target)). After k doublings, c_m with m = 2^k is
within d^m of x, so about eight doublings reach double precision instead of
a few hundred power iterations.

Squaring densifies a large sparse graph, so each squared kernel's size is
checked against ``max_kernel_rows``; beyond it the job keeps the largest
kernel it has and iterates x <- c_m + d^m T^m x, each step worth m power
iterations. Every intermediate is cut from its lineage with ``checkpoint()``
in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def _compose(first: DataFrame, then: DataFrame) -> DataFrame:
    """Kernel of applying ``first`` and then ``then``."""
    l, r = first.alias("l"), then.alias("r")
    return (
        l.join(r, F.col("l.dst") == F.col("r.src"))
        .groupBy(F.col("l.src").alias("src"), F.col("r.dst").alias("dst"))
        .agg(F.sum(F.col("l.p") * F.col("r.p")).alias("p"))
    )


def _apply(vector: DataFrame, kernel: DataFrame, zero: DataFrame) -> DataFrame:
    """(node, y) with y(b) = sum_a x(a) p(a, b); nodes without inflow get 0."""
    flow = kernel.join(vector, kernel["src"] == vector["node"]).select(
        F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c")
    )
    return flow.unionByName(zero).groupBy("node").agg(F.sum("c").alias("y"))


def _step(base: DataFrame, vector: DataFrame, kernel: DataFrame, zero: DataFrame, scale: float) -> DataFrame:
    """base + scale * kernel(vector), as (node, x)."""
    y = _apply(vector, kernel, zero)
    return base.join(y, "node").select("node", (F.col("x") + scale * F.col("y")).alias("x"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_kernel_rows: int = 50_000_000, max_iter: int = 400) -> DataFrame:
    """Stationary ranks ``(node, rank_value)`` summing to 1.

    ``edges``: ``(src, dst, w)`` with positive weights; ``nodes``: ``(node)``,
    every node of the graph, with or without edges.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    zero = nodes.select("node", F.lit(0.0).alias("c"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    kernel = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    c = nodes.select("node", F.lit(1.0).alias("x")).checkpoint()
    m = 1
    while damping ** m >= tol:
        squared = _compose(kernel, kernel).checkpoint()
        if squared.count() > max_kernel_rows:
            break
        c = _step(c, c, kernel, zero, damping ** m).checkpoint()
        kernel, m = squared, 2 * m
    x = c
    if damping ** m >= tol:
        for _ in range(max_iter):
            new = _step(c, x, kernel, zero, damping ** m).checkpoint()
            delta = new.join(x.withColumnRenamed("x", "old"), "node").agg(
                F.sum(F.abs(F.col("x") - F.col("old"))).alias("delta"), F.sum("x").alias("total")
            ).first()
            x = new
            if delta["delta"] < tol * delta["total"]:
                break
    total = x.agg(F.sum("x").alias("total")).withColumn("_one", F.lit(1))
    return x.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "node", (F.col("x") / F.col("total")).alias("rank_value")
    )
