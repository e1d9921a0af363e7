"""Remove substrings that repeat anywhere in the corpus, by distributed prefix doubling.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

A suffix array over every byte would need a row per byte, so positions are ranked
in stretches. Within each window of ``length`` bytes one substring of ``SAMPLE``
bytes is marked, the one with the least hash; as the choice depends on the bytes
alone, equal windows mark equal substrings. Windows in a row with the same mark
form a stretch (about 30 positions). Stretches are then ranked, in rounds:

* Spark sorts them by the name of a core, a substring that all their windows hold,
  and the name of everything they cover. Stretches alone with their core are unique
  and leave. Those that cover the same bytes as an earlier one are repeats.
* The others are cut into shorter stretches, whose windows share a longer core. The
  cores grow from ``SAMPLE`` to ``length`` bytes, where equal core and equal window
  are the same thing.

Names are 64-bit hashes and a repeat needs two equal ones. Within a block of texts
repeats are found before the first shuffle, so a passage that a third of all
documents hold sends one stretch per block, not one per document.

Odd rows: null and empty texts have nothing to remove; rows that repeat an id count
as one document and must have the same text; texts under ``length`` bytes stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrays import BLOCK, U, Slices, blocks, mix
from shoplens.llm.sources import documents

SAMPLE = 32
SIZES = (16, 4, 1)  # windows in a stretch, round by round


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Starts, numbers of windows, distances to the mark, names of the marks and of the covered bytes."""
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    text = Slices(data)
    names = mix((text.sums[SAMPLE:] - text.sums[:-SAMPLE]) * text.back[:len(data) - SAMPLE + 1])
    low = U((1 << 22) - 1)
    least = (names & ~low) | np.arange(len(names), dtype=np.uint64)
    width, span = length - SAMPLE + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span:width - span + count])
    mark = (least & low).astype(np.int32)
    whole = np.repeat(offsets[1:], np.diff(offsets))[:count] - np.arange(count) >= length
    starts = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (whole[1:] != whole[:-1])))
    ends = np.append(starts[1:], count)
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    return starts, ends - starts, mark[starts] - starts, names[mark[starts]], text.hash(starts, ends + length - 1)


def parts_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A block, or a long text in parts that overlap by less than a window."""
    if len(offsets) > 2:
        yield 0, data, offsets
        return
    for at in range(0, max(1, len(data) - length + 1), BLOCK):
        part = data[at:at + BLOCK + length - 1]
        yield at, part, np.array([0, len(part)])


def pieces_of(ids: pa.Array, rank: np.ndarray, row: np.ndarray, place: np.ndarray, n: np.ndarray, ahead: np.ndarray,
              cores: np.ndarray, covers: np.ndarray) -> pa.RecordBatch:
    """Pieces as rows (doc_id, at, core, cover); repeats within the block are known, and joined where they touch.

    ``at`` packs start, number of windows and distance to the mark. Cover 0 marks a known repeat.
    """
    order = np.lexsort((place, rank[row], covers))
    new = np.append(True, covers[order][1:] != covers[order][:-1])[:len(order)]
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    known = covers == 0
    known[order] |= (place[order] != place[head]) | (rank[row[order]] != rank[row[head]])
    start = row[known] << 32 | place[known]
    order = np.argsort(start, kind="stable")
    start, end = merge(start[order], (start + n[known])[order], 22)
    place = np.append(place[~known] << 31 | n[~known] << 8 | ahead[~known], (start & 0xFFFFFFFF) << 31 | (end - start) << 8)
    spread = mix(start.astype(np.uint64) + mix(covers.sum(keepdims=True)))  # known repeats have no company to meet
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(np.append(row[~known], start >> 32))), pa.array(place),
         pa.array(np.append(cores[~known], spread).view(np.int64)),
         pa.array(np.append(covers[~known], np.zeros(len(start), np.uint64)).view(np.int64))],
        names=["doc_id", "at", "core", "cover"])


def ranks(ids: pa.Array) -> np.ndarray:
    """The order of the ids of a batch; null comes first, as in Spark."""
    return pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def _scan(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            rank = ranks(ids)
            for first, data, offsets in blocks(batch.column("text")):
                for at, part, rows in parts_of(data, offsets, length):
                    starts, n, ahead, marks, covers = stretches(part, rows, length)
                    row = np.searchsorted(rows, starts, "right") - 1
                    yield pieces_of(ids, rank, row + first, starts - rows[row] + at, n, ahead, marks, covers)
    return scan


def judge(pieces: DataFrame) -> DataFrame:
    """(doc_id, found): the repeats of each document, and its open pieces, whose core has other company.

    Both windows need one shuffle and one sort. ``found`` holds ``at``, doubled, plus 1 for open pieces.
    """
    alike = Window.partitionBy("core").orderBy("cover", "doc_id", "at").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("core", "cover").orderBy("doc_id", "at")
    judged = pieces.withColumn("open", F.first("cover").over(alike) != F.last("cover").over(alike)).withColumn(
        "repeat", (F.col("cover") == 0) | (F.rank().over(same) > 1)).where("repeat or open")
    packed = F.col("at") * 2 + F.when(F.col("repeat"), 0).otherwise(1)
    return judged.groupBy("doc_id").agg(F.collect_list(packed).alias("found"))


def cut_pieces(size: int, length: int, start: np.ndarray, n: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut where the distance to the mark is a multiple of ``size``: piece, start, windows, distance, start of the core.

    Equal windows have equal distances, so they land in parts with one core: the
    ``length + 1 - size`` bytes that all windows at these ``size`` distances hold.
    """
    last = ahead - n + 1
    parts = ahead // size - last // size + 1
    piece = np.repeat(np.arange(len(start)), parts)
    least = (last // size)[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
    least *= size
    far, near = np.minimum(ahead[piece], least + size - 1), np.maximum(last[piece], least)
    mark = (start + ahead)[piece]
    return piece, mark - far, far - near + 1, far, mark - least


def _cut(length: int, size: int):
    """Name the parts of each document's open pieces; known repeats pass."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id"), batch.column("found")
            rank, found = ranks(ids), lists.flatten().to_numpy()
            counts = pc.list_value_length(lists).fill_null(0).to_numpy()
            ends = np.append(0, np.cumsum(counts))
            for first, data, offsets in blocks(batch.column("text")):
                here = slice(first, first + len(offsets) - 1)
                row = np.repeat(np.arange(len(offsets) - 1), counts[here])
                place, n, ahead, is_open = unpack(found[ends[here.start]:ends[here.stop]])
                known, none = ~is_open, np.zeros(int((~is_open).sum()), np.uint64)
                if len(none):
                    yield pieces_of(ids, rank, row[known] + first, place[known], n[known], ahead[known], none, none)
                row, place, n, ahead = row[is_open], place[is_open], n[is_open], ahead[is_open]
                start = place + offsets[row]
                for at in range(0, len(data), BLOCK):
                    mine = np.flatnonzero((start >= at) & (start < at + BLOCK))
                    if not len(mine):
                        continue
                    text = Slices(data[at:at + BLOCK + 2 * length])  # a piece covers less than twice the length
                    piece, begin, windows, far, core = cut_pieces(size, length, start[mine] - at, n[mine], ahead[mine])
                    own = row[mine][piece]
                    yield pieces_of(ids, rank, own + first, begin + at - offsets[own], windows, far,
                                    text.hash(core, core + length + 1 - size), text.hash(begin, begin + windows + length - 1))
    return cut


def unpack(found: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, distance to the mark, and whether a piece is open."""
    return found >> 32, found >> 9 & 0x7FFFFF, found >> 1 & 255, (found & 1).astype(bool)


def merge(starts: np.ndarray, ends: np.ndarray, bits: int = 63) -> tuple[np.ndarray, np.ndarray]:
    """Join intervals, sorted by start, that touch or overlap, if their starts agree but for the last ``bits``."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.append(True, (starts[1:] > reach[:-1]) | (starts[1:] >> bits != starts[:-1] >> bits)))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                view = memoryview(text.as_buffer() or b"")
                a = b = np.zeros(0, np.int64)
                if found.is_valid:
                    a, n, _, _ = unpack(np.sort(found.values.to_numpy()))
                    a, b = merge(a, a + n + length - 1)
                sizes.append(len(view))
                removed.append(int((b - a).sum()))
                spans.append(len(a))
                kept.append(b"".join(view[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(view)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    Every round joins its findings to the texts by a left join of the same form, so
    Spark shuffles the texts once for all of them; only names travel besides.
    """
    if not SAMPLE < length < 256 + SAMPLE:
        raise ValueError("length must be between 33 and 287 bytes")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    form = f"doc_id {kind}, at bigint, core bigint, cover bigint"
    pieces = rows.mapInArrow(_scan(length), form)
    for size in SIZES:
        open_text = F.when(F.col("found").isNotNull(), F.col("text")).alias("text")
        pieces = rows.join(judge(pieces), "doc_id", "left").select("doc_id", open_text, "found").mapInArrow(_cut(length, size), form)
    return rows.join(judge(pieces), "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _remove(length), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes seen before."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
