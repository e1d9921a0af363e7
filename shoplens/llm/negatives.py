"""Hard negatives: rows of other labels that score just below an anchor's positives.

Vectors are compared as whole numbers (``scale`` times each component, rounded down), so
every score is exact. An anchor's positives are its best rows of the same label. For each
positive, the negatives are the best rows of other labels whose score lies in a window
below the positive's.

Most rows need no scoring. The angles of every vector to a few reference directions (some
rows of the table) are stored with it. By the triangle inequality they bound the angle between an anchor and a
row, and with both lengths the score. Rows are put in order of their nearest direction and
their angle to it, and cut into short runs; an anchor is multiplied only with the runs whose
bounds, widened by more than any rounding error, reach into its score window. A first
search over a few blocks of rows finds scores to beat, which narrow the windows of the second.

Anchors and rows meet in blocks, so a task holds a bounded number of either, whatever the
size of a label; only the best rows of each block leave it.

Odd rows: a null label, a null vector, one with null or non-finite components, or one too
long for exact scores (a squared length of 2^53 after scaling) takes no part; zero
vectors do; vectors of different lengths never meet; ties go to the smaller id; of rows that share an
id one counts; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.sources import keep

BLOCK_ROWS, BLOCK_ASKS, RUN = 20_000, 10_000, 256
DIRECTIONS = 16
NOTHING = -(2.0**62)


def matrix(column) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(1))


def with_angles(rows: DataFrame, directions: int = DIRECTIONS, seed: int = 5) -> DataFrame:
    """``rows`` with ``angles`` between the vector and each reference direction; a right angle for zero vectors."""
    drawn = rows.orderBy(F.xxhash64(F.lit(seed), "id")).select("vector").limit(directions).collect()
    drawn = [np.array(r[0], np.float64) for r in drawn]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                around = np.array([np.ones(size), *[d for d in drawn if len(d) == size and d.any()]])
                around /= np.sqrt((around * around).sum(1, keepdims=True))
                x = matrix(part.column("vector"))
                found = np.arccos(np.clip(x @ around.T / np.maximum(lengths(x), 1)[:, None], -1, 1)).astype(np.float32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(around)).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "angles"])

    return rows.mapInArrow(add, "id bigint, label bigint, vector array<int>, angles array<float>")


def score_bounds(asked: tuple, run: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of each asking vector with any row of a run."""
    (length, angle), (sizes, others) = asked, run
    low, high = others.min(0), others.max(0)
    near = np.maximum(np.maximum(low - angle, angle - high), 0).max(1)
    far = np.minimum(angle + high, 2 * np.pi - angle - low).min(1).clip(0, np.pi)
    ends = [np.cos(x)[:, None] * length[:, None] * np.array([sizes.min(), sizes.max()]) for x in (far, near)]
    slack = 1 + 2e-6 * length * sizes.max()  # far above the rounding of angles and products
    return ends[0].min(1) - slack, ends[1].max(1) + slack


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k largest of each row, ties to the left; ``NOTHING`` never counts."""
    found = scores > NOTHING
    if scores.shape[1] <= k:
        return found
    edge = np.partition(scores, -k, axis=1)[:, -k][:, None]
    over, tied = scores > edge, scores == edge
    return found & (over | tied & (np.cumsum(tied, 1) <= k - over.sum(1, keepdims=True)))


def _search(k: int, same: bool):
    def search(table: pa.Table) -> pa.Table:
        """The k best rows of each question in one pair of blocks."""
        asks = table.column("ask").is_valid().to_numpy()
        rows, questions = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        out = [(np.zeros(0, np.int64),) * 3]
        if len(rows) and len(questions):
            ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"))
            own, own_label, lines = (questions.column(c).to_numpy() for c in ("id", "label", "ask"))
            low, high = (questions.column(c).to_numpy().astype(np.float64) for c in ("low", "high"))
            asking = matrix(questions.column("vector"))
            length, angle = lengths(vectors), matrix(rows.column("angles"))
            mine = lengths(asking), matrix(questions.column("angles"))
            order = np.lexsort((angle.min(1), angle.argmin(1)))
            for at in range(0, len(order), RUN):
                run = order[at:at + RUN]
                run = run[np.argsort(ids[run])]  # so that ties on the left have smaller ids
                least, most = score_bounds(mine, (length[run], angle[run]))
                near = np.flatnonzero((most >= low) & (least <= high))
                for part in np.split(near, range(4096, len(near), 4096)):
                    score = asking[part] @ vectors[run].T
                    fits = (score >= low[part, None]) & (score <= high[part, None]) & (ids[run][None] != own[part, None])
                    fits &= (labels[run][None] == own_label[part, None]) == same
                    score[~fits] = NOTHING
                    chosen = best(score, k)
                    line, place = np.nonzero(chosen)
                    out.append((lines[part[line]], ids[run[place]], score[line, place].astype(np.int64)))
                    full = chosen.sum(1) == k
                    low[part[full]] = np.maximum(low[part[full]], np.where(chosen, score, np.inf)[full].min(1))
        line, found, score = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.lexsort((found, -score, line))
        line, found, score = line[order], found[order], score[order]
        first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
        kept = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line)))) < k
        return pa.table({"ask": line[kept], "found": found[kept], "score": score[kept]})
    return search


def best_rows(questions: DataFrame, rows: DataFrame, k: int, same: bool) -> DataFrame:
    """(ask, found, score, rank): the k best rows for each of ``questions``.

    ``rows`` are (id, label, vector, angles); questions also have ``ask``, their name, and ``low`` and
    ``high``, between which scores count. Rows must have the same label, or another one.
    """
    size = F.size("vector")
    by = [size.alias("size"), *([F.col("label").alias("part")] if same else [F.lit(0).cast("bigint").alias("part")])]
    blocks = rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks"))
    asked = questions.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ASKS).alias("ask_blocks"))
    blocks = keep(blocks.join(asked, ["size", "part"]).withColumn("first", F.ceil(F.sqrt("row_blocks"))))
    every = lambda low, high: F.explode(F.when(F.col(low) < F.col(high), F.sequence(F.col(low), F.col(high) - 1)))
    dealt = lambda frame: frame.select("*", *by).join(blocks, ["size", "part"]).withColumn("none", F.lit(0).cast("bigint"))
    keys, kinds = ["size", "part", "ask_block", "row_block"], "ask bigint, found bigint, score bigint"
    none = F.lit(None).cast("bigint")
    stored = dealt(rows).withColumn("row_block", F.pmod(F.xxhash64("id"), "row_blocks")).withColumn("ask_block", every("none", "ask_blocks"))
    stored = stored.select(*keys, "first", "id", "label", "vector", "angles", none.alias("ask"), none.alias("low"), none.alias("high"))

    def search(asks: DataFrame, low: str, high: str, few: Column) -> DataFrame:
        mine = dealt(asks).withColumn("ask_block", F.pmod(F.xxhash64("ask"), "ask_blocks")).withColumn("row_block", every(low, high))
        both = stored.where(few).drop("first").union(mine.select(*keys, "id", "label", "vector", "angles", "ask", "low", "high"))
        return both.groupBy(*keys).applyInArrow(_search(k, same), kinds)

    top = Window.partitionBy("ask").orderBy(F.desc("score"), "found")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
    before = keep(ranked(search(questions, "none", "first", F.col("row_block") < F.col("first"))))
    beaten = before.where(F.col("rank") == k).select("ask", F.col("score").alias("least"))
    narrowed = questions.join(beaten, "ask", "left").withColumn("low", F.greatest("low", "least")).drop("least")
    after = search(narrowed, "first", "row_blocks", F.col("row_block") >= F.col("first"))
    return ranked(before.drop("rank").union(after))


def whole_vectors(vectors: DataFrame, scale: int, vec_id: str, embedding: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part; labels are named by a hash."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
                          F.transform(embedding, lambda x: x.cast("double") * scale).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**27))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & (F.size("vector") > 0))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("int")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    one = F.min(F.struct("label", "vector")).alias("row")
    return rows.where(square < 2.0**53).groupBy("id").agg(one).select("id", "row.label", "row.vector")


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least: int = 80, most: int = 100, scale: int = 256,
                   vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The k negatives of each of an anchor's k positives score from ``least`` to ``most`` percent of the
    positive's score.
    """
    rows = keep(with_angles(keep(whole_vectors(vectors, scale, vec_id, embedding, label))))
    anchors = rows.join(vectors.where(is_anchor).select(F.col(vec_id).cast("bigint").alias("id")).distinct(), "id", "left_semi")
    edge = F.lit(2**61)
    asks = anchors.select(F.col("id").alias("ask"), "*", F.negative(edge).alias("low"), edge.alias("high"))
    positives = best_rows(asks, rows, k, same=True).select(
        F.col("ask").alias("id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    positives = keep(positives.selectExpr(
        "*", "xxhash64(id, positive_id) ask", f"({least} * positive_score + pmod(-{least} * positive_score, 100)) div 100 low",
        f"({most} * positive_score - pmod({most} * positive_score, 100)) div 100 high"))  # whole scores, rounded inwards
    asks = positives.where("low <= high").join(anchors, "id").select("ask", "id", "label", "vector", "angles", "low", "high")
    found = best_rows(asks, rows, k, same=False)
    return found.join(positives.drop("low", "high"), "ask").select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
