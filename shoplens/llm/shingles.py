"""Near-duplicate texts: similarity join on word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity of
``threshold`` percent or more; links make classes. No linked pair is missed, no pair is
compared twice, and most are never compared:

* Texts with equal sets are one set.
* Each set is indexed under its rarest shingles. Two linked sets have so many in common
  that some of those must be among the rarest of both: one among the first n - o + 1 of n
  shingles, and s among the first n - o + s, where o is the least overlap a link allows.
  Rarity comes from hashed counts over all texts. They set the order and tell common
  shingles from others, alike for all sets, so a collision costs time but loses no link.
* Sets that share an uncommon shingle are paired, and a pair needs s of them. Those that
  share one of more than about ``LONG_LIST`` texts, as texts made of common phrases do,
  are all tied together: a list of any length gives a row per set.
* Paired and tied sets fall into one candidate group. Inside a group the
  sets lie by size, and a set is compared only with the block of positions whose sizes
  allow a link. A set that turns out similar passes on its class: it is taken off the
  lists at once, and what it links to is searched only among the sets still left.
  So a group of thousands of copies costs little more than its size.

Odd rows: a null text or one without words has no shingles and is alone; a text with
fewer than five words is one shingle; rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import U, blocks, mix, release, words
from shoplens.llm.components import connected_components, in_blocks, stars
from shoplens.llm.sources import documents, keep

WIDTH = 5
LONG_LIST = 64
SLOTS, PARTS = 1 << 21, 64  # counters of shingles, and the rows that carry them
BLOCK_ROWS = 4000
FILTER_BITS = 1 << 26


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and their offsets."""
    found, ends = words(data, offsets)
    sizes = np.diff(ends)
    names = found * U(3)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(found)) - np.repeat(ends[:-1], sizes)
    for k in range(1, WIDTH):  # shorter texts end in themselves
        next_ = np.append(found[k:], np.zeros(min(k, len(found)), np.uint64))
        names = np.where(place + k < np.repeat(sizes, sizes), mix(names * U(5) + next_), names)
    use = (place + WIDTH <= np.repeat(sizes, sizes)) | (place == 0)
    names, row = mix(names[use]), row[use]
    order = np.lexsort((names, row))
    names, row = names[order], row[order]
    new = np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1]))[:len(names)]
    return names[new], np.searchsorted(row[new], np.arange(len(sizes) + 1))


def _lists(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    counts = ends - starts
    offsets = np.append(0, np.cumsum(counts))
    take = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[take].view(np.int64)))


def _slots(names: np.ndarray) -> np.ndarray:
    return (names % U(SLOTS)).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int32)
    for batch in batches:
        for _, data, offsets in blocks(batch.column("text")):
            np.add.at(counts, _slots(shingle_sets(data, offsets)[0]), 1)
    if counts.any():
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "counts"])


def _total(table: pa.Table) -> pa.Table:
    total = np.zeros(SLOTS // PARTS, np.int64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_py(), np.uint16)
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()])})


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in the texts of ``rows``."""
    tallies = rows.select("text").mapInArrow(_tally, "part int, counts binary")
    counts = np.zeros((PARTS, SLOTS // PARTS), np.uint32)
    for row in tallies.groupBy("part").applyInArrow(_total, "part int, counts binary").collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def overlap(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """The fewest shingles that sets of these sizes share with any set they link to."""
    return np.maximum(1, -(-sizes * threshold // 100))


def _index(counts, threshold: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their rarest shingles, the common ones apart; linked sets share one common or ``need`` others."""
        others = np.median(counts.value)  # what a slot holds besides the shingle looked up
        limit = LONG_LIST + others + 4 * np.sqrt(others)
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                names, ends = shingle_sets(data, offsets)
                total = np.append(U(0), np.cumsum(mix(names + U(1)), dtype=np.uint64))
                sizes = np.diff(ends)
                row = np.repeat(np.arange(len(sizes)), sizes)
                least = overlap(sizes, threshold)
                shared = np.minimum(least, 1 + sizes // 16)
                held = counts.value[_slots(names)]
                order = np.lexsort((names, held, row))
                names, common = names[order], held[order] > limit
                place = np.arange(len(names)) - ends[row]
                used = place < (sizes - least + shared)[row]
                # Common shingles that two sets share are not counted, so as many fewer of the others are asked.
                need = np.maximum(1, shared - np.bincount(row[used & common], minlength=len(sizes)))
                columns = [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes), pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)), pa.array(need)]
                for part in (used & ~common, common & (place <= (sizes - least)[row])):
                    bounds = np.append(0, np.cumsum(part))[ends]
                    columns.append(_lists(names[part], bounds[:-1], bounds[1:]))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "whole", "need", "rare", "common"])
    return index


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column("text")):
            names, ends = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(first, len(offsets) - 1) for c in ("group", "doc_id", "cluster")]
                + [_lists(names, ends[:-1], ends[1:])], names=["group", "node", "cluster", "shingles"])


def classes_within(sets: np.ndarray, offsets: np.ndarray, threshold: int) -> np.ndarray:
    """The class of each set, named by one of its members; ``sets`` holds local numbers."""
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(sets, minlength=1)
    sets = sets[np.lexsort((sets, counts[sets], row))]  # rarest first
    sure = np.arange(len(sets)) - offsets[row] <= sizes[row] - overlap(sizes, threshold)[row]
    holders = row[sure][np.argsort(sets[sure], kind="stable")]  # of each number, the sets with it among their rarest
    held = np.append(0, np.cumsum(np.bincount(sets[sure], minlength=len(counts))))
    left = np.argsort(sizes, kind="stable")  # not in a class yet, by size
    mark, found, reached = np.zeros(len(counts), bool), np.arange(len(sizes)), np.zeros(len(sizes), bool)
    while len(left):
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            own = sets[offsets[x]:offsets[x + 1]]
            low, high = np.searchsorted(sizes[left], [-(-sizes[x] * threshold // 100), sizes[x] * 100 // threshold + 1])
            near = np.arange(low, high)
            rare = own[:sizes[x] - overlap(sizes[x], threshold) + 1]
            if (held[rare + 1] - held[rare]).sum() < sizes[x] * len(near):  # else comparing all is less work
                others = np.concatenate([holders[held[r]:held[r + 1]] for r in rare])
                reached[others] = True
                near = near[reached[left[low:high]]]
                reached[others] = False
            if not len(near):
                continue
            those = left[near]
            mark[own] = True
            begins = np.cumsum(sizes[those]) - sizes[those]
            take = np.repeat(offsets[those] - begins, sizes[those]) + np.arange(int(sizes[those].sum()))
            common = np.add.reduceat(mark[sets[take]].astype(np.int64), begins)
            mark[own] = False
            similar = common * 100 >= threshold * (sizes[x] + sizes[those] - common)
            if similar.any():
                queue += those[similar].tolist()
                found[those[similar]] = first
                left = np.delete(left, near[similar])
    return found


def _link(threshold: int):
    def link(table: pa.Table) -> pa.Table:
        """Stars that tie the classes within the group together."""
        cluster = table.column("cluster").to_numpy()
        nodes, lists = table.column("node").to_numpy(), table.column("shingles").combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.chunk(0)
        names, bounds = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        order = np.argsort(cluster, kind="stable")
        cuts = np.flatnonzero(np.append(True, cluster[order][1:] != cluster[order][:-1]))
        found = np.zeros(len(nodes), np.int64)
        for rows in np.split(order, cuts[1:]):
            parts = [names[bounds[r]:bounds[r + 1]] for r in rows]
            _, local = np.unique(np.concatenate(parts), return_inverse=True)
            offsets = np.append(0, np.cumsum([len(p) for p in parts]))
            found[rows] = rows[classes_within(local, offsets, threshold)]
        return stars(nodes, found)
    return link


def _pairs(threshold: int):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of sets that share a shingle, from rows in the order of their shingles."""
        left = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            rows = [np.append(a, batch.column(c).to_numpy()) for a, c in zip(left, ("shingle", "node", "need", "n"), strict=True)]
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last list may go on
            left = [c[cut:] for c in rows]
            yield within(*[c[:cut] for c in rows])
        yield within(*left)
        release()

    def within(shingle, node, need, n) -> pa.RecordBatch:
        found, ahead = [np.zeros((2, 0), np.int64)], 1
        while len(i := np.flatnonzero(shingle[ahead:] == shingle[:len(shingle) - ahead])):
            found.append(np.stack([i, i + ahead]))
            ahead += 1
        a, b = np.concatenate(found, 1)
        fits = (np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * threshold) & (node[a] != node[b])
        a, b = a[fits], b[fits]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), np.minimum(need[a], need[b]))], names=["a", "b", "need"])
    return pairs


def flagged(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_doubtful``: whether the doc_id may be among those of ``ids``.

    The ids are kept as a bitmap of fixed size, so a few others are flagged too.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    parts = ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    on = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(parts), part == F.col("_part"), "left").withColumn(
        "_doubtful", F.col("doc_id").isNotNull() & F.coalesce(on, F.lit(False))).drop("_part", "_bits")


def candidate_groups(sets: DataFrame, threshold: int) -> DataFrame:
    """(node, component) of sets (node, n_shingles, need, rare, common); linked sets are in one component."""
    inside = sets.select("node", F.explode("common").alias("shingle"))
    heads = inside.groupBy("shingle").agg(F.min("node").alias("a"))
    tied = inside.join(heads, "shingle").select("a", F.col("node").alias("b")).where("a <> b")
    rare = sets.select("node", "need", F.col("n_shingles").alias("n"), F.explode("rare").alias("shingle"))
    # A list of uncommon shingles is short, so its pairs are made where its rows meet, after one shuffle.
    pairs = rare.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_pairs(threshold), "a bigint, b bigint, need bigint")
    enough = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("need")).where("n >= need")
    return connected_components(enough.select("a", "b").union(tied))


def near_duplicates(docs: DataFrame, threshold: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of its class).

    Ids must be whole numbers; rows without an id are left out.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(rows))
    indexed = keep(rows.mapInArrow(_index(counts, threshold), "doc_id bigint, n_shingles bigint, whole bigint, need bigint, rare array<bigint>, common array<bigint>"))
    sets = indexed.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("node"))
    firsts = indexed.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = candidate_groups(firsts.withColumnRenamed("doc_id", "node"), threshold)
    dealt = in_blocks(groups.withColumnRenamed("component", "cluster"), "node", BLOCK_ROWS)
    dealt = keep(dealt.withColumnRenamed("node", "doc_id"))
    dealt = flagged(rows, dealt).where("_doubtful").join(dealt, "doc_id").select("group", "doc_id", "cluster", "text").mapInArrow(
        _full_sets, "group struct<a:bigint,b:bigint,c:bigint>, node bigint, cluster bigint, shingles array<bigint>")
    links = dealt.groupBy("group").applyInArrow(_link(threshold), "a bigint, b bigint")
    classes = connected_components(links)
    named = sets.join(classes, "node", "left").select(
        "whole", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return indexed.select("doc_id", "n_shingles", "whole").distinct().join(named, ["whole", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(documents(spark, data_dir))


def one_of_each_class(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each near-duplicate class.

    Rows without an id stay. Only texts that may have to go, or whose id is repeated, are shuffled.
    """
    found = near_duplicates(docs, threshold)
    gone = keep(found.where("doc_id <> component_id").select("doc_id"))
    repeated = docs.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).count().where("count > 1").select("doc_id")
    marked = flagged(docs, keep(gone.union(repeated)))
    judged = marked.where("_doubtful").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return marked.where("not _doubtful").select(docs.columns).unionByName(judged.select(docs.columns))
