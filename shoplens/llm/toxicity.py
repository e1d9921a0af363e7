"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of letters, one of toxic and one of ordinary texts, give every text two
log-likelihoods; their difference per letter says how toxic it reads. Letters
rather than words, because insults come with endings that no sample has seen.

Each model predicts a letter from the four before it: the class's own count less a
discount, and what the discounts leave goes to the shared backoff, which counts over
both classes how many different letters stand before the last four. A rare
expression therefore mostly follows the shared counts and speaks for neither class.

The counts come from a bounded sample (about ``most`` labelled texts of each class)
and are made by Spark; a logistic curve, fitted on other labelled texts, turns the
difference into a probability. There are at most 2^25 strings of five letters, so
the model is small whatever the sample holds.

Odd rows: a null or empty text gets the score of a text that tells nothing;
without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.llm.arrays import blocks
from shoplens.llm.sampling import per_class
from shoplens.llm.sources import documents, fold

THRESHOLD = 0.3
SYMBOLS, ORDER = 32, 5
UNIT = 1 / 1024  # scores of letters are kept in these steps

# 0 is a gap, 1-26 are letters in either case, 27-31 the bytes of longer characters.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 5


def letter_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter (or first gap after one) with the four before it, as a number.

    Also the offsets of each text's numbers. A text starts after gaps.
    """
    symbol = _SYMBOL[data]
    before = np.append(np.int32(0), symbol[:-1]) if len(symbol) else symbol
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = 0
    at = np.flatnonzero((symbol > 0) | (before > 0))
    ends = np.searchsorted(at, offsets)
    symbol, row = symbol[at], np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(ends))
    out = symbol.copy()
    for back in range(1, ORDER):
        same = row[back:] == row[:-back]
        out[back:] += np.where(same, symbol[:-back], 0) << (5 * back)
    return out, ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in blocks(batch.column("text")):
            found, ends = letter_strings(data, offsets)
            kind = np.repeat(toxic[first:first + len(offsets) - 1], np.diff(ends))
            names, n = np.unique(found.astype(np.int64) * 2 + kind, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n.astype(np.int64))], names=["name", "n"])


class ClassModels:
    """Log-likelihood ratio, toxic over ordinary, of every string of five letters."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, discount: float = 0.75):
        """``counts``: two rows, ordinary and toxic, with a column for each of ``strings``."""
        tails, distinct = np.unique(strings % SYMBOLS**(ORDER - 1), return_counts=True)
        shorter, at = np.unique(tails // SYMBOLS, return_inverse=True)
        shared = (distinct + 0.1) / (np.bincount(at, distinct) + 0.1 * SYMBOLS)[at]
        shared = shared[np.searchsorted(tails, strings % SYMBOLS**(ORDER - 1))]
        heads, at = np.unique(strings // SYMBOLS, return_inverse=True)
        own = np.maximum(counts - discount, 0)
        total, used = (np.array([np.bincount(at, row, len(heads)) for row in x]) for x in (counts, own))
        rest = np.where(total > 0, 1 - used / np.maximum(total, 1), 1)
        likely = own / np.maximum(total, 1)[:, at] + rest[:, at] * shared
        self.strings, self.heads = strings, heads
        self.known = self._steps(np.log(likely[1] / likely[0]))
        self.unknown = self._steps(np.log(np.maximum(rest[1], 1e-6) / np.maximum(rest[0], 1e-6)))
        self.curve = np.zeros(3)

    @staticmethod
    def _steps(ratio: np.ndarray) -> np.ndarray:
        return np.clip(np.round(ratio / UNIT), -32000, 32000).astype(np.int16)

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros((SYMBOLS**(ORDER - 1), SYMBOLS), np.int16)
        table[self.heads] = self.unknown[:, None]
        table.reshape(-1)[self.strings] = self.known
        return table.reshape(-1)

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: log-likelihood ratio per letter and per root of the letters, and 1."""
        found, ends = letter_strings(data, offsets)
        total = np.append(0, np.cumsum(self.table[found], dtype=np.int64))
        total, n = (total[ends[1:]] - total[ends[:-1]]) * UNIT, np.maximum(np.diff(ends), 1)
        return np.column_stack([total / n, total / np.sqrt(n), np.ones(len(n))])

    def fit_curve(self, features: np.ndarray, toxic: np.ndarray, ridge: float = 1e-2) -> None:
        """Logistic regression by Newton's method; a step that does not help is halved."""
        def loss(curve: np.ndarray) -> float:
            margin = features @ curve
            return float(np.logaddexp(0, margin).sum() - margin @ toxic + ridge / 2 * curve @ curve)

        self.curve = np.zeros(features.shape[1])
        for _ in range(30):
            p = self.probability(features)
            slope = features.T @ (toxic - p) - ridge * self.curve
            bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(self.curve))
            move = np.linalg.solve(bend, slope)
            while loss(self.curve + move) > loss(self.curve) and np.abs(move).max() > 1e-9:
                move = move / 2
            self.curve = self.curve + move

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.curve, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000, seed: int = 5) -> ClassModels | None:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks; None unless both classes occur.

    Four fifths of the labels are for the counts, the others for the curve; of either
    part about 2 * ``most`` are used. They are sampled before the texts are read and
    sent to the tasks, which that bound allows, so no text is shuffled.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5))
    rows = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(per_class(rows.where(part > 0), "toxic", "doc_id", most, seed)), "doc_id")
    counted = sample.select("toxic", "text").mapInArrow(_count, "name bigint, n bigint")
    counted = counted.groupBy("name").agg(F.sum("n").alias("n")).toPandas()
    strings, at = np.unique(counted["name"].to_numpy() // 2, return_inverse=True)
    counts = np.zeros((2, len(strings)))
    counts[counted["name"].to_numpy() % 2, at] = counted["n"]
    if not len(counts[0]) or not counts.sum(1).all():
        return None
    model = ClassModels(strings, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [shared.value.features(data, offsets) for _, data, offsets in blocks(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), *[pa.array(c) for c in np.concatenate(found).T]], names=["toxic", "a", "b", "c"])

    check = rows.where(part == 0).withColumn("all", F.lit(1))
    check = texts.join(F.broadcast(per_class(check, "all", "doc_id", 2 * most, seed + 1)), "doc_id")
    held = check.select("toxic", "text").mapInArrow(measure, "toxic int, a double, b double, c double").toPandas()
    if len(held):
        held = held.sort_values(["a", "b", "toxic"])
        model.fit_curve(held[["a", "b", "c"]].to_numpy(), held["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ClassModels | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is labelled toxic."""
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, found = shared.value, [np.zeros(0)]
            for _, data, offsets in blocks(batch.column(at)):
                found.append(np.zeros(len(offsets) - 1) if model is None else model.probability(model.features(data, offsets)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))],
                                             names=[str(i) for i in range(len(batch.columns) + 1)])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
