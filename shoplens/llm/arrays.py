"""Text columns as byte arrays, for the operators that work on Arrow batches.

A batch is cut into blocks of a quarter megabyte, so the memory of a task does
not depend on how many rows a batch has. Words are maximal runs of bytes other
than white space (space and 0x09-0x0D) and are compared with A-Z lowered; a
word's name is a 64-bit hash of its bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
U = np.uint64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
_BASE = U(0x9E3779B97F4A7C15)
_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {}


def blocks(column, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows and the end) of consecutive rows.

    A block holds up to ``size`` bytes or one longer text. Null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop
    release()


def release() -> None:
    """Hand freed memory back to the system: Spark keeps idle Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64; at least ``n`` of them."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK + 1024), base)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 4 * BLOCK:
            _powers[int(base)] = have
    return have


class Slices:
    """Hashes of any slice of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(len(data))[:len(data)], out=self.sums[1:])
        self.back = powers(len(data) + 1, _INVERSE)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; no word crosses a row's edge."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, tails: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the offsets of each row's words.

    With ``tails`` also the last two bytes of each word as a number.

    A long text is hashed piece by piece, cut at white space.
    """
    found, starts, last, at = [], [], [], 0
    while at < len(data):
        end = min(len(data), at + 2 * BLOCK)
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(data), end + 4096)
        part = _LOWER[data[at:end]]
        inner = offsets[(offsets > at) & (offsets < end)] - at
        s, e = word_bounds(part, np.concatenate([[0], inner, [len(part)]]))
        found.append(Slices(part).hash(s, e))
        starts.append(s + at)
        if tails:
            last.append(part[e - 1].astype(np.int32) << 8 | np.where(e - s > 1, part[e - 2], 0))
        at = end
    if not found:
        found, starts, last = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    out = np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets)
    return (*out, np.concatenate(last)) if tails else out
