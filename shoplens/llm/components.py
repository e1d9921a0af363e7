"""Connected components, and the exact comparison of everything inside a group.

Both are for relations too large to list: groups may hold thousands of close
copies, so pairs are never emitted as rows, only what ties a group together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sources import keep


def _least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``least``, the smallest b of each a."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def stars(nodes: np.ndarray, classes: np.ndarray) -> pa.Table:
    """Edges (a, b) from the smallest node of each class, where that is another one, to the rest."""
    order = np.lexsort((nodes, classes))
    nodes, classes = nodes[order], classes[order]
    first = np.flatnonzero(np.append(True, classes[1:] != classes[:-1])[:len(classes)])
    least = np.repeat(nodes[first], np.diff(np.append(first, len(nodes))))
    return pa.table({"a": pa.array(least[least != nodes], pa.int64()), "b": pa.array(nodes[least != nodes], pa.int64())})


def _state(edges: DataFrame):
    """Count and checksum of ``edges``: equal before and after a round that changes nothing."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); component is the smallest node.

    Alternates two steps: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours too. The edges end as stars around the smallest
    nodes. Each round is written to the checkpoint folder. The smallest neighbour
    comes from a pre-aggregated minimum, so a node with many edges is no single task.
    """
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)  # stars are settled already: one round confirms it
    for _ in range(rounds):
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _least(large)
        small = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b"))).distinct()
        edges = keep(small)
        now = _state(edges)
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def in_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """``members`` (with ``cluster``) with the groups in which their clusters are compared.

    A cluster of up to ``block`` rows is in one group, together with other small
    ones. A larger one is dealt into blocks, and each pair of blocks is a group:
    ``side`` is 0 or 1 where the two blocks are to be compared with each other, and
    null where the rows of one block are compared among themselves. So a task holds at
    most two blocks (or as many rows of small clusters), however large a cluster is.
    """
    sizes = keep(members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")))
    rows = sizes.agg(F.sum("n")).first()[0] or 0
    n = F.ceil(F.col("n") / block)
    mine = F.pmod(F.xxhash64(F.col(key)), F.col("blocks"))
    small = F.struct(F.pmod(F.xxhash64("cluster"), F.lit(1 + rows // block)).alias("a"), F.lit(-1).cast("bigint").alias("b"),
                     F.lit(-1).cast("bigint").alias("c"))
    large = F.struct(F.xxhash64("cluster").alias("a"), F.least("mine", "other").alias("b"), F.greatest("mine", "other").alias("c"))
    dealt = members.join(sizes.withColumn("blocks", n).drop("n"), "cluster").withColumn("mine", mine)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return dealt.withColumn("group", F.when(F.col("blocks") == 1, small).otherwise(large)).withColumn(
        "side", F.when(F.col("mine") != F.col("other"), (F.col("mine") > F.col("other")).cast("int"))).drop("mine", "other", "blocks")
