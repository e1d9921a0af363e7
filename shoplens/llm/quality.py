"""Quality rules whose thresholds follow the texts themselves.

Every text is measured once: words, their length, symbols, repeated lines, and words in
repeated three-word windows. Texts of under ``min_words`` words, or that mostly repeat
themselves, fail anywhere. For the rest nothing is fixed: per language and source, a
quantile sketch of each measure gives its quartiles, and a text is dropped if it lies
``reach`` times their distance (and at least the measure's margin) beyond them.

Sketches merge. A source with few texts in a language takes the thresholds of the whole
language, whose sketch is merged from those of its sources, and a rare language those of
the whole table.

Odd rows: a null text has no words and fails; null languages and sources are groups of
their own; rows that repeat an id are separate documents; an empty table gives an empty
result; further columns of the input are ignored, or kept by ``keep_good_texts``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import _SPACE, BLOCK, Slices, U, blocks, mix, word_bounds
from shoplens.llm.sources import documents, keep
from shoplens.operators.joins import broadcast_if_bounded

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = b"#*$%&|<>"
#: Each measure with the least distance from the quartiles at which a text is dropped.
MARGINS = {"word_length": 1.0, "symbols": 0.1, "repeated_lines": 0.5, "repeated_words": 0.4}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def slice_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered slices, a stretch of the text at a time."""
    out, at, most = np.zeros(len(starts), np.uint64), 0, 2 * BLOCK
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(ends, base + most, "right"))
        if stop <= at:  # a slice longer than a stretch
            out[at] = int.from_bytes(hashlib.blake2b(data[base:ends[at]], digest_size=8).digest(), "little")
            at += 1
            continue
        out[at:stop] = Slices(data[base:ends[stop - 1]]).hash(starts[at:stop] - base, ends[at:stop] - base)
        at = stop
    return out


def repeated(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names stand twice or more, and which of them stand further up already."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice, again = np.zeros(len(names), bool), np.zeros(len(names), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text in a block, as columns."""
    count = lambda at: np.diff(np.searchsorted(at, offsets))
    starts, ends = word_bounds(data, offsets)
    n_words = count(starts)
    spaces, inner = count(np.flatnonzero(_SPACE[data])), count(np.flatnonzero(data & 0xC0 == 0x80))
    names, row = slice_names(data, starts, ends), np.repeat(np.arange(len(n_words)), n_words)
    covered = np.zeros(len(names), bool)
    if len(names) > 2:
        whole = np.flatnonzero(row[2:] == row[:-2])
        windows = mix(mix(mix(names[whole] + U(1)) * U(3) + names[whole + 1]) * U(5) + names[whole + 2])
        found = whole[repeated(mix(windows + row[whole].astype(np.uint64)))[0]]
        for i in range(3):
            covered[found + i] = True
    breaks = np.flatnonzero(data == 10)
    tops, tails = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(breaks, offsets[1:]))
    used = np.searchsorted(starts, tails) > np.searchsorted(starts, tops)  # lines with a word
    tops, tails = tops[used], tails[used]
    line_row = np.searchsorted(offsets, tops, "right") - 1
    again = repeated(mix(slice_names(data, tops, tails) + line_row.astype(np.uint64)))[1]
    return np.stack([n_words, np.diff(offsets) - spaces - inner, count(np.flatnonzero(_IS_SYMBOL[data])), count(tops[again]),
                     count(starts[covered]), count(tops)], 1).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measures(data, offsets) for _, data, offsets in blocks(batch.column("text"))]
        columns = np.concatenate(found or [np.zeros((0, len(COUNTS)), np.int64)]).T
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *map(pa.array, columns)], names=[*rest, *COUNTS])


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """doc_id, lang, source and the ``COUNTS`` of every text."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang"),
                       F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:3])
    return rows.mapInArrow(_measure, f"{kinds}, {', '.join(f'{c} bigint' for c in COUNTS)}")


def rates() -> dict[str, Column]:
    """The measures that are held against thresholds; null where there is nothing to measure."""
    per = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return {"word_length": per("word_chars", "n_words"), "symbols": per("n_symbols", "n_words"),
            "repeated_lines": per("n_dup_lines", "n_lines"), "repeated_words": per("n_repeat_words", "n_words")}


def thresholds(measured: DataFrame, reach: float = 3.0, least: int = 200) -> DataFrame:
    """(lang, source, bounds) from the quartiles of each measure; ``bounds`` has a (low, high) for each of ``MARGINS``.

    Groups of fewer than ``least`` texts take the merged sketches of their language, or else of all texts.
    """
    n = F.count(F.lit(1)).alias("n")
    own = keep(measured.groupBy("lang", "source").agg(
        n, *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates().items()]))
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MARGINS]]
    wider, widest = own.groupBy("lang").agg(*merged), own.agg(*merged)
    found = own.alias("a").join(wider.alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang"))).join(
        F.broadcast(widest.alias("c")))  # one row
    bounds = []
    for name, margin in MARGINS.items():
        sketch = F.when(F.col("a.n") >= least, F.col(f"a.{name}")).when(F.col("b.n") >= least, F.col(f"b.{name}")).otherwise(
            F.col(f"c.{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        away = F.greatest(F.lit(margin), reach * (high - low))
        bounds.append(F.struct((low - away).alias("low"), (high + away).alias("high")).alias(name))
    return found.select("a.lang", "a.source", F.struct(*bounds).alias("bounds"))


def rate_texts(measured: DataFrame, min_words: int = 50, most_repeated: float = 0.5, reach: float = 3.0,
               least: int = 200) -> DataFrame:
    """``measured`` with base_failed, the bounds of its group, and kept."""
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = keep(measured.withColumn("base_failed", failed))
    bounds = broadcast_if_bounded(keep(thresholds(measured.where("not base_failed"), reach, least)))
    joined = measured.alias("m").join(bounds.alias("t"), F.col("m.lang").eqNullSafe(F.col("t.lang"))
                                      & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
    within = F.lit(True)
    for name, rate in rates().items():
        within &= F.coalesce(rate.between(F.col(f"bounds.{name}.low"), F.col(f"bounds.{name}.high")), F.lit(True))
    return joined.select("m.*", "bounds", (~F.col("base_failed") & within).alias("kept"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    rated = rate_texts(measure_texts(documents(spark, data_dir)))
    return rated.select("doc_id", *COUNTS[:-1], "base_failed", "kept")
