"""The embedding operators against brute force, with odd rows."""

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import curves, lattice

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 64))
    x[200:260] = x[0] + 0.05 * rng.standard_normal((60, 64))  # one large group of close vectors
    x[260:290] = x[1]  # and one of equal ones
    return x.astype(np.float32), [int(i) % 2 if i < 200 else 0 for i in range(300)]


def frame(spark):
    x, labels = vectors()
    rows = [(i, v.tolist(), c) for i, (v, c) in enumerate(zip(x, labels, strict=True))]
    odd = [(1000, None, 0), (1001, [], 0), (1002, [0.0] * 64, 0), (1003, [float("nan")] * 64, 0), (1004, [None] * 64, 0),
           (1005, x[0].tolist(), None), (1006, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def cosines():
    x = vectors()[0].astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_components_match_brute_force(spark):
    labels = np.array(vectors()[1])
    linked = (cosines() >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    root = np.arange(300)
    for _ in range(20):
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(300)])
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(frame(spark)).collect()}
    assert {i: got[i] for i in range(300)} == {i: (int(linked[i].sum()), int(root[i])) for i in range(300)}
    assert all(got[i] == (0, i) for i in range(1000, 1007))


def test_nearest_recall(spark):
    near, hits = cosines(), 0
    got = {}
    for r in curves.nearest(frame(spark), F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert set(got) >= set(range(0, 300, 10)) and not set(got) & {1000}
    for q in range(0, 300, 10):
        order = [i for i in np.lexsort((np.arange(300), -np.round(near[q], 10))) if i != q][:5]
        hits += len({v for _, v in got[q]} & set(order))
    assert hits >= 0.9 * 5 * 30


def test_small_tables_are_searched_whole(spark):
    near = cosines()
    for size in (0, 1, 2, 4, 7, 30):
        rows = [(i, vectors()[0][i].tolist(), 0) for i in range(size)]
        got = {}
        for r in curves.nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True)).orderBy("rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        want = {q: [int(i) for i in np.argsort(-near[q, :size]) if i != q][:5] for q in range(size)}
        assert got == {q: found for q, found in want.items() if found}
