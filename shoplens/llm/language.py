"""Language identification with string kernels.

The kernel of two texts counts the letter n-grams (1 to 3 bytes) that both hold,
over the geometric mean of what each holds. A few hundred labelled texts are
landmarks: the kernel values against them, whitened (Nystrom), are a text's
features, and one ridge regression per language separates it from the rest.
At scoring, a block of texts is one presence matrix; two matrix products give the
scores.

The model is fitted on a bounded sample: about ``per_language`` labelled texts
of each language. Its size depends on that number and the number of languages
only, so it is sent to every task.

Odd rows: a null text, or one without a letter, is ``und`` with score 0. If no
row has a language, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shoplens.llm.arrays import blocks
from shoplens.llm.sampling import per_class
from shoplens.llm.sources import documents, fold

GRAMS = 8192
UNKNOWN = "und"

# Letters of either case and all bytes of longer characters; the rest is a gap.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: 1 where it holds an n-gram of that hash, else 0."""
    rows = len(offsets) - 1
    marks = np.zeros(rows * GRAMS, np.float32)
    code = _LETTER[data]
    row = np.repeat(np.arange(rows, dtype=np.int64) * GRAMS, np.diff(offsets))
    gram = np.zeros(len(code), np.int64)
    for n in range(1, 4):
        gram = gram[:len(code) - n + 1] * 157 + code[n - 1:]
        if not len(gram):
            break
        inside = row[:len(gram)] == row[n - 1:]
        slot = ((gram * 4 + n) * 0x9E3779B1 >> 15) & (GRAMS - 1)
        marks[(row[:len(gram)] + slot)[inside]] = 1
    return marks.reshape(rows, GRAMS)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class KernelModel:
    """Nystrom features and one-versus-rest ridge regressions."""

    def __init__(self, marks: np.ndarray, labels: list[str], landmarks: int, ridge: float, seed: int):
        self.languages = sorted(set(labels))
        pick = np.random.default_rng(seed).permutation(len(marks))[:landmarks]
        self.landmarks = self._unit(marks[pick]).T.copy()
        between = self._unit(marks[pick]) @ self.landmarks
        values, vectors = np.linalg.eigh(between.astype(np.float64))
        keep = values > 1e-6 * max(values.max(), 1e-6)
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        features = np.hstack([self.kernel(marks) @ whiten, np.ones((len(marks), 1))])
        sign = np.where(np.array(labels)[:, None] == np.array(self.languages)[None], 1.0, -1.0)
        weight = 1.0 / np.maximum(1, (sign > 0).sum(0))[np.argmax(sign, 1)]
        gram = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
        fitted = np.linalg.solve(gram, features.T @ (sign * weight[:, None]))
        self.weights = (whiten @ fitted[:-1]).astype(np.float32)
        self.offset = fitted[-1].astype(np.float32)

    @staticmethod
    def _unit(marks: np.ndarray) -> np.ndarray:
        return marks / np.sqrt(np.maximum(1, marks.sum(1, keepdims=True)))

    def kernel(self, marks: np.ndarray) -> np.ndarray:
        return (marks @ self.landmarks) / np.sqrt(np.maximum(1, marks.sum(1, keepdims=True)))

    def scores(self, marks: np.ndarray) -> np.ndarray:
        """Shares that add up to 1 over the languages."""
        margin = 6 * (self.kernel(marks) @ self.weights + self.offset)
        margin = np.exp(margin - margin.max(1, keepdims=True))
        return margin / margin.sum(1, keepdims=True)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [row.tobytes() for _, data, offsets in blocks(batch.column("text"))
                for row in np.packbits(presence(data, offsets).astype(bool), axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bits, pa.binary())], names=["label", "bits"])


def fit_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 1e-3,
                  seed: int = 11) -> KernelModel | None:
    """Fit on a sample of ``labelled`` (doc_id, text, lang); None without labels."""
    sample = per_class(labelled.where(F.col("text").isNotNull()), "lang", "doc_id", per_language, seed)
    rows = sample.select(F.col("lang").alias("label"), "text").mapInArrow(_packed, "label string, bits binary").collect()
    if not rows:
        return None
    rows.sort()
    marks = np.unpackbits(np.array([np.frombuffer(r["bits"], np.uint8) for r in rows]), axis=1).astype(np.float32)
    return KernelModel(marks, [r["label"] for r in rows], landmarks, ridge, seed)


def identify(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """``docs`` with lang_pred and score added; only ``text`` is looked at."""
    docs = docs.drop("lang_pred", "score")  # replaced
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, column, best, share = shared.value, batch.column(names.index("text")), [], []
            for first, data, offsets in blocks(column):
                rows = len(offsets) - 1
                plain = np.zeros(len(data) + 1, np.int64)
                np.cumsum((_LETTER[data] > 0) & (data < 128), out=plain[1:])
                lettered = plain[offsets[1:]] > plain[offsets[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = has_letter(column[first + int(i)].as_py())
                if model is None:
                    best += [UNKNOWN] * rows
                    share += [0.0] * rows
                    continue
                for at in range(0, rows, 512):
                    part = offsets[at:at + 513]
                    scores = model.scores(presence(data[part[0]:part[-1]], part - part[0]))
                    for found, row in zip(lettered[at:at + 512], scores, strict=True):
                        best.append(model.languages[int(row.argmax())] if found else UNKNOWN)
                        share.append(float(row.max()) if found else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(share, pa.float64())],
                names=[*map(str, range(len(names))), "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    return fold(doc_id, 4) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def keep_known_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without texts in no learned language: those without a letter or below ``least``."""
    labelled = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    guess = identify(docs.select(F.struct("*").alias("document"), "text"), fit_languages(labelled))
    return guess.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("document.*")
