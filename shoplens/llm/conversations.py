"""Prefix trie of conversations: what turns they share, and what sharing them saves.

A node is a distinct sequence of first turns. Building it turn by turn would take as many
steps as the longest conversation has turns, so sequences are cut at half depth, as in van
Emde Boas's layout. A cut prefix is named by the combined hashes of its turns: the upper
trie and the forests below its cut nodes then no longer depend on each other, and each is
cut in half again, down to single turns. All halves are worked on side by side. Totals
take the way back: what the lower half of a conversation adds is grafted onto its upper
half, and each node sums what its members bring.

A node is counted once through its smallest member. Conversations are split into stretches
of ``STRETCH`` turns, so a very long one is no single task, and hot nodes are summed before
they are shuffled. Texts are hashed where they are read and not shuffled.

Odd rows: a null role or text is an empty one; a null turn comes first; turns with the same
number are ordered by role and text hash; rows without a conversation are left out;
without conversations the trie is empty; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.sources import keep

STRETCH = 1024
MEMBERS = 4096


def placed_turns(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, chars, last): the turns numbered from 1, and the root of every conversation at 0.

    ``a`` and ``b`` are a hash of the turn, 128 bits together.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.length(text).cast("bigint").alias("chars")).withColumn("cell", F.floor(F.coalesce("turn", F.lit(-1)) / STRETCH))
    hashed = keep(hashed)
    own = Window.partitionBy("conv_id")
    cells = hashed.groupBy("conv_id", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(own.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.select("conv_id", "cell", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(own).alias("turns"))
    place = F.row_number().over(Window.partitionBy("conv_id", "cell").orderBy(F.col("turn").asc_nulls_first(), "role", "x"))
    placed = hashed.withColumn("place", place).join(cells, ["conv_id", "cell"]).withColumn("depth", F.col("place") + F.col("before"))
    placed = placed.select("conv_id", "depth", F.xxhash64("depth", "x").alias("a"), F.xxhash64("y", "depth", "x").alias("b"), "chars",
                           (F.col("depth") == F.col("turns")).alias("last"))
    roots = everyone.select("conv_id").where("conv_id is not null").distinct().join(
        cells.where("before = 0").select("conv_id", "turns"), "conv_id", "left")
    nothing = F.lit(0).cast("bigint")
    return placed.union(roots.select("conv_id", nothing, nothing, nothing, nothing, F.col("turns").isNull()))


def across_halves(rows: DataFrame, longest: int, columns: dict[str, tuple], down: bool) -> DataFrame:
    """Combine ``columns`` of each row with those of all turns before it (``down``) or after it in its conversation.

    Each cut halves the stretches of the one before. One half of a stretch takes what the other half
    holds: the lower one the upper half's hashes, or the upper one the lower half's totals. No cut needs the
    result of another. ``columns`` maps a column to its aggregate and to the function that joins two values.
    """
    half, found = 1, {name: [F.col(name)] for name in columns}
    while half <= longest:
        block = F.floor(F.col("depth") / (2 * half))
        upper = F.col("depth").bitwiseAND(F.lit(half)) == 0
        gives, takes = (upper, ~upper) if down else (~upper, upper)
        if 2 * half <= STRETCH:
            inside = Window.partitionBy("conv_id", "stretch", block)
            other = {name: total(F.when(gives, F.col(name))).over(inside) for name, (total, _) in columns.items()}
        else:  # too long for one task: pre-aggregated, and joined to the turns
            totals = rows.where(gives).groupBy("conv_id", block.alias("block")).agg(
                *[total(name).alias(f"{name}_{half}") for name, (total, _) in columns.items()])
            rows = rows.withColumn("block", block).join(totals, ["conv_id", "block"], "left").drop("block")
            other = {name: F.col(f"{name}_{half}") for name in columns}
        for name in columns:
            found[name].append(F.coalesce(F.when(takes, other[name]), F.lit(0)))
        half *= 2
    return rows.withColumns({name: reduce(columns[name][1], values) for name, values in found.items()})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member lists, which arrive in order."""
    node, state = None, None
    row = lambda: pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for conv_id, depth, members in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "members")), strict=True):
            if (conv_id, depth) != node:
                if node:
                    yield row()
                node, state = (conv_id, depth), hashlib.sha256()
            else:
                state.update(b",")
            state.update(members.encode())
    if node:
        yield row()


def ends(finished: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of the nodes where conversations (``member``) end.

    Members are joined to text in ranges of ids, so that a node's list is never held as a whole.
    """
    lists = finished.groupBy("conv_id", "depth", F.floor(F.col("member") / MEMBERS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("members"))
    kinds = dict(lists.dtypes)
    return lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range").select(
        "conv_id", "depth", "members").mapInArrow(_digest, f"conv_id {kinds['conv_id']}, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member, ``conv_id``, and its ``depth``. n_convs counts the members,
    n_children and n_leaves the nodes right below and the childless ones in the subtree, saved_tokens the
    code points that the subtree need not store again, and ends_sha256 hashes the ids of the members that end here.
    ``everyone`` (conv_id) names conversations that count even without turns.
    """
    rows = placed_turns(turns, turns if everyone is None else everyone)
    rows = keep(rows.withColumn("stretch", F.floor(F.col("depth") / STRETCH)))
    longest = rows.agg(F.max("depth")).first()[0] or 0
    xor = (F.bit_xor, Column.bitwiseXOR)
    named = across_halves(rows.repartition("conv_id", "stretch"), longest, {"a": xor, "b": xor}, down=True)
    named = keep(named)
    nodes = named.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n"), F.min("last").alias("leaf"))
    owned = named.join(nodes, ["depth", "a", "b"]).select("conv_id", "depth", "stretch", "last", "owner", "n", (F.col("conv_id") == F.col("owner")).alias("own"),
                                                         ((F.col("n") - 1) * F.col("chars")).alias("saved"), F.col("leaf").cast("bigint").alias("leaves"))
    counted = owned.withColumns({c: F.when(F.col("own"), F.col(c)).otherwise(0) for c in ("saved", "leaves")})
    # The turns at the edges of a stretch are seen from the next one too
    edge = F.col("depth") % STRETCH
    seen = F.array_compact(F.array(F.col("stretch"), F.when((edge == 0) & (F.col("depth") > 0), F.col("stretch") - 1),
                                   F.when(edge == STRETCH - 1, F.col("stretch") + 1)))
    along = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    guest = F.floor(F.col("depth") / STRETCH) != F.col("stretch")
    linked = counted.withColumn("stretch", F.explode(seen)).withColumns({
        "parent": F.lag("owner").over(along), "child": F.coalesce(F.lead("own").over(along), F.lit(False)).cast("bigint")}).where(~guest)
    plus = (F.sum, Column.__add__)
    grafted = keep(across_halves(linked, longest, {"saved": plus, "leaves": plus}, down=False))
    trie = grafted.groupBy(F.col("owner").alias("conv_id"), "depth").agg(
        F.max(F.when(F.col("own"), F.col("parent"))).alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    finished = ends(grafted.where("last").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member")))
    return trie.join(finished, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
