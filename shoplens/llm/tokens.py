"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression. Each character becomes a
symbol: its class (letter, number, white space, other) and what follows it. A
symbol acts on the cutter's state as a transition function; composing functions
is associative, so the state before every character of a block comes from a scan
that doubles its reach until each composed function no longer depends on where
it started. A piece starts where the state and the symbol say so. The pieces are

* ``'s 't 're 've 'm 'll 'd`` after anything but a space or another mark;
* runs of letters, of numbers or of other marks, with one space before them;
* white space, without the last character before a word.

The distinct pieces of a block are looked up in a cache of merged pieces; new ones
are merged together, one pair per piece and step, always the pair of lowest rank
and the leftmost of equals.

Encoded texts are packed ids (unsigned 32-bit, little-endian) with the byte
offset at which each token ends; decoding joins the tokens' bytes.

Odd rows: a null or empty text has no tokens; decoding null gives empty bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shoplens.llm.arrays import blocks
from shoplens.llm.sources import documents

RANKS = "byte_bpe_50k.tiktoken"
LONG_PIECE = 48
CACHED_PIECES = 300_000
NONE = np.int32(2**31 - 1)

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, JOINS, LAST = range(8)  # symbols
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, PREFIX, ONE_MORE, TWO_MORE = range(8)  # states
FRESH = 8  # added to the symbol of a text's first character

# Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if symbol >= FRESH:
        return step(CLOSED, symbol - FRESH)
    if state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACE}
    if symbol in (SHORT, LONG):
        if state in (PREFIX, IN_OTHERS):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol in run:
        return run[symbol], state not in (PREFIX, run[symbol])
    return (PREFIX if symbol == JOINS else CLOSED), True


@cache
def transitions() -> tuple[np.ndarray, ...]:
    """For each symbol its function; composition; the value of constant functions; where pieces start."""
    functions = [tuple(step(s, x)[0] for s in range(8)) for x in range(2 * FRESH)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    first = np.array([known[f] for f in functions], np.uint16)
    at = 0
    while at < len(functions):  # close the set under composition
        for f in list(functions):
            for a, b in ((functions[at], f), (f, functions[at])):
                both = tuple(b[a[s]] for s in range(8))
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
        at += 1
    after = np.array([[known[tuple(g[f[s]] for s in range(8))] for g in functions] for f in functions], np.uint16)
    constant = np.array([f[0] if len(set(f)) == 1 else 255 for f in functions], np.uint8)
    starts = np.array([[step(s, x)[1] for x in range(2 * FRESH)] for s in range(8)])
    return first, after, constant, starts


@cache
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of a block of texts start."""
    if not len(data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    fresh = np.searchsorted(at, np.unique(offsets[:-1][np.diff(offsets) > 0]))
    symbol = classes()[chars]
    following = np.append(symbol[1:], SPACE)
    following[fresh[1:] - 1] = SPACE  # a text's end counts as white space
    space = symbol == SPACE
    before_word = space & (following != SPACE)
    marks = np.flatnonzero(chars == 39)
    ends = np.append(fresh[1:], len(chars))[np.searchsorted(fresh, marks, "right") - 1]
    a, b = (np.where(marks + i < ends, chars[np.minimum(marks + i, len(chars) - 1)], 0) for i in (1, 2))
    symbol[marks[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    pair = a.astype(np.int64) * 0x110000 + b
    symbol[marks[np.isin(pair, [ord(x) * 0x110000 + ord(y) for x, y in ("re", "ve", "ll")])]] = LONG
    symbol[before_word] = np.where(chars[before_word] == 32, JOINS, LAST)
    symbol[fresh] += FRESH

    first, after, constant, starts = transitions()
    reached, reach = first[symbol], 1
    unsure = np.flatnonzero(constant[reached] == 255)
    while len(unsure):
        reached[unsure] = after[reached[unsure - reach], reached[unsure]]
        unsure = unsure[constant[reached[unsure]] == 255]
        reach *= 2
    state = np.append(np.uint8(CLOSED), constant[reached[:-1]])
    return at[starts[state, symbol]]


class Vocabulary:
    """Token ranks, the pairs that merge, and a cache of merged pieces."""

    def __init__(self, ranks: bytes):
        rows = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.widths = np.array([len(t) for t in tokens], np.int64)
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.slots = 1 << (4 * len(pairs)).bit_length()
        self.keys, self.merged = np.full(self.slots, -1, np.int64), np.full(self.slots, NONE, np.int32)
        keys, merged = (np.array(x) for x in zip(*pairs, strict=True))
        place, self.probes = self._slot(keys), 0
        while len(keys):  # linear probing: of the pairs that want a slot, one gets it
            free = np.flatnonzero(self.keys[place] == -1)
            _, one = np.unique(place[free], return_index=True)
            won = free[one]
            self.keys[place[won]], self.merged[place[won]] = keys[won], merged[won]
            left = np.ones(len(keys), bool)
            left[won] = False
            keys, merged, place = keys[left], merged[left], (place[left] + 1) & (self.slots - 1)
            self.probes += 1
        self.forget()

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(30)).astype(np.int64) & (self.slots - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        place = self._slot(keys)
        out = np.where(self.keys[place] == keys, self.merged[place], NONE)
        todo = np.flatnonzero((out == NONE) & (self.keys[place] != -1))
        while len(todo):
            place[todo] = (place[todo] + 1) & (self.slots - 1)
            there = self.keys[place[todo]]
            hit = there == keys[todo]
            out[todo[hit]] = self.merged[place[todo[hit]]]
            todo = todo[~hit & (there != -1)]
        return out

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.begins, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a queue of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pieces = [piece[i:i + 1] for i in range(len(ids))]
        queue = [(self.ranks[pieces[i] + pieces[i + 1]], i, 2) for i in range(len(ids) - 1)
                 if pieces[i] + pieces[i + 1] in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, width = heapq.heappop(queue)
            j = after[i] if pieces[i] else len(ids)
            if j >= len(ids) or len(pieces[i]) + len(pieces[j]) != width or self.ranks.get(pieces[i] + pieces[j]) != rank:
                continue
            pieces[i], pieces[j], ids[i] = pieces[i] + pieces[j], b"", rank
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := self.ranks.get(pieces[a] + pieces[b])) is not None:
                    heapq.heappush(queue, (r, a, len(pieces[a]) + len(pieces[b])))
        return [x for x, p in zip(ids, pieces, strict=True) if p]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each has."""
        widths = np.array([len(p) for p in pieces])
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), widths)
        done_ids, done_owner = [], []
        while len(ids):
            rank = np.full(len(ids), NONE, np.int32)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.pair_ranks(ids[:-1], ids[1:]), NONE)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            spans = np.diff(np.append(begins, len(ids)))
            best = np.minimum.reduceat(rank, begins)
            merges = best != NONE
            of = np.repeat(best, spans)
            finished = of == NONE
            done_ids.append(ids[finished])
            done_owner.append(owner[finished])
            hits = np.flatnonzero((rank == of) & ~finished)
            hits = hits[np.append(True, owner[hits][1:] != owner[hits][:-1])] if len(hits) else hits
            ids[hits] = best[merges]
            finished[hits + 1] = True
            ids, owner = ids[~finished], owner[~finished]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def learn(self, pieces: list[bytes]) -> None:
        """Merge new pieces and add them to the cache."""
        whole = [self.ranks.get(p) for p in pieces]
        hard = [p for p, r in zip(pieces, whole, strict=True) if r is None and len(p) <= LONG_PIECE]
        merged, counts = self.merge(hard) if hard else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        known = [(p, r) for p, r in zip(pieces, whole, strict=True) if r is not None]
        long = [(p, self.merge_long(p)) for p, r in zip(pieces, whole, strict=True) if r is None and len(p) > LONG_PIECE]
        new = [p for p, _ in known] + hard + [p for p, _ in long]
        counts = np.concatenate([np.ones(len(known), np.int64), counts, np.array([len(x) for _, x in long], np.int64)])
        ids = np.concatenate([np.array([r for _, r in known], np.int32), merged,
                              np.array([i for _, x in long for i in x], np.int32)])
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.begins, self.counts = np.concatenate([self.begins, begins]), np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and the offsets of each text's ids."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.rows) > CACHED_PIECES:
            self.forget()
        if new := [p for p in distinct if p not in self.rows]:
            self.learn(new)
        row = np.array([self.rows[p] for p in distinct])[pieces.indices.to_numpy()]
        counts = self.counts[row]
        ends = np.cumsum(counts)
        take = np.repeat(self.begins[row] - ends + counts, counts) + np.arange(ends[-1])
        return self.ids[take], np.append(0, ends)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _added(docs: DataFrame, columns: list[str], make) -> DataFrame:
    """``docs`` with binary columns that ``make`` derives from each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = make(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(x, pa.binary()) for x in new]],
                names=[str(i) for i in range(len(batch.columns) + len(new))])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *[StructField(c, BinaryType()) for c in columns]]))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", offsets: bool = True) -> DataFrame:
    """``docs`` with packed ``ids`` and, if asked, packed ``token_ends`` in bytes."""
    docs = docs.drop("ids", "token_ends")  # replaced
    shared, at = docs.sparkSession.sparkContext.broadcast(ranks), docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[list[bytes]]:
        words, ids, ends = vocabulary(shared.value), [], []
        for _, data, rows in blocks(batch.column(at)):
            found, bounds = words.encode(data, rows)
            found = found.astype("<u4")
            ids += [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if offsets:
                reach = np.cumsum(words.widths[found])
                ends += [(reach[a:b] - r).astype("<u4").tobytes()
                         for a, b, r in zip(bounds[:-1], bounds[1:], rows, strict=False)]
        return [ids, ends] if offsets else [ids]

    return _added(docs, ["ids", "token_ends"] if offsets else ["ids"], make)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """``encoded`` with the bytes of its packed ids in ``decoded``."""
    encoded = encoded.drop("decoded")
    shared, at = encoded.sparkSession.sparkContext.broadcast(ranks), encoded.columns.index(ids)

    def make(batch: pa.RecordBatch) -> list[list[bytes]]:
        words, out = vocabulary(shared.value), []
        for _, data, rows in blocks(batch.column(at).fill_null(b"")):
            found = data.copy().view("<u4")
            joined = words.tokens.take(pa.array(found)).buffers()[2] if len(found) else b""
            reach = np.append(0, np.cumsum(words.widths[found]))[rows // 4]
            view = memoryview(joined)
            out += [bytes(view[a:b]) for a, b in zip(reach[:-1], reach[1:], strict=True)]
        return [out]

    return _added(encoded, ["decoded"], make)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, encoded and decoded again, as counts and digests."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), ranks, offsets=False).drop("text")
    return decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
