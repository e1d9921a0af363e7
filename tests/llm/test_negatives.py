"""Hard negatives against brute force, with odd rows and blocks of a few rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import negatives


def rows():
    rng = np.random.default_rng(8)
    x = rng.standard_normal((260, 12)) * rng.uniform(0.2, 2, (260, 1))
    x[100:180] = x[3]  # equal vectors, so ties
    x[200:220] = x[5] + 0.01 * rng.standard_normal((20, 12))
    x[230] = 0
    return [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(x)]


def expected(found, k):
    ids = np.array([r[0] for r in found])
    labels, v = np.array([r[2] for r in found]), np.floor(256 * np.array([r[1] for r in found])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:k]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:k]
            out |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [20_000, 40])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ASKS", block)
    monkeypatch.setattr(negatives, "RUN", 16)
    odd = [(1000, None, 0), (1010, [None] * 12, 0), (1020, [float("nan")] * 12, 0), (1030, [1e30] * 12, 0), (1040, [1.0] * 12, None),
           (1050, [1.0, 2.0], 0), (1060, [], 0), (None, [1.0] * 12, 0), rows()[0]]
    frame = spark.createDataFrame([(*r, 7) for r in rows() + odd], "vec_id bigint, embedding array<double>, label int, score int")
    got = negatives.hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0, k=3)
    assert {tuple(r) for r in got.collect()} == expected(rows(), 3)


def test_bounds_hold():
    rng = np.random.default_rng(1)
    asked, run, around = (np.floor(300 * rng.standard_normal((n, 6))) for n in (50, 40, 5))
    around /= negatives.lengths(around)[:, None]
    angle = lambda x: np.arccos(x @ around.T / negatives.lengths(x)[:, None])
    low, high = negatives.score_bounds((negatives.lengths(asked), angle(asked)), (negatives.lengths(run), angle(run)))
    scores = asked @ run.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
