"""The recurrent language model: probabilities, gradients, whole texts and held-out scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import recurrent
from shoplens.llm.recurrent import END, HIDDEN, OWN


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts on two topics with words of their own; some rows are odd."""
    rng = random.Random(3)
    topics = [["".join(rng.choice(letters) for _ in range(6)) for _ in range(60)] for letters in ("abcdef", "uvwxyz")]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=rng.randint(40, 160)))) for i in range(3000)]
    rows += [(None, "no id"), (3000, None), (3001, ""), (3002, "once"), (3002, "once"), (3003, " ".join(rng.choices(topics[0], k=9000)))]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()


@pytest.fixture(scope="module")
def model(docs):
    vocabulary = recurrent.Vocabulary(recurrent.count_words(docs))
    return vocabulary, *recurrent.fit_network(docs, vocabulary)


def test_training_reads_every_token(model):
    vocabulary, _, read = model
    assert read == vocabulary.tokens


def test_probabilities_sum_to_one(model):
    _, network, _ = model
    tokens = np.arange(END + 1)
    for state in np.random.default_rng(0).uniform(-1, 1, (5, HIDDEN)).astype(np.float32):
        found, _ = network.predict(np.tile(state, (len(tokens), 1)), tokens)
        assert np.exp(found.astype(np.float64)).sum() == pytest.approx(1, abs=1e-3)


def test_words_of_a_class_depend_on_the_context(model):
    """The first class holds words of both topics, since there are fewer than its places on the first."""
    vocabulary, network, _ = model
    words = np.flatnonzero(vocabulary.start[1][0] > recurrent.NEVER)
    states = np.array([[-0.9] * HIDDEN, [0.9] * HIDDEN], np.float32)
    found = np.array([network.predict(np.tile(s, (len(words), 1)), words)[0] for s in states])
    assert np.ptp(found[0] - found[1]) > 0.1


def test_slopes_match_the_loss():
    rng = np.random.default_rng(1)
    start = [np.zeros(recurrent.CLASSES, np.float32), np.zeros((recurrent.GROUPS, recurrent.SLOTS), np.float32)]
    network = recurrent.Network(start)
    for k, v in network.p.items():
        network.p[k] = v.astype(np.float64) + rng.normal(0, 0.2, v.shape)
    x, y = rng.integers(0, END + 1, (2, 6, 5))
    h = rng.normal(0, 0.3, (5, HIDDEN))
    slopes, _, _ = network.slopes(x, y, h)
    for k, v in network.p.items():
        way, step = slopes[k] / np.linalg.norm(slopes[k]), 0.02
        losses = []
        for sign in (1, -1):
            network.p[k] = v + sign * step * way
            losses.append(network.slopes(x, y, h)[2])
        network.p[k] = v
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(np.linalg.norm(slopes[k]), rel=0.02), k


def test_whole_texts_are_read_as_one_by_one(model):
    _, network, _ = model
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, OWN, n).astype(np.int16) % 100 for n in (0, 1, 31, 32, 33, 64, 200)]
    expected = []
    for text in texts:
        h, before, total = np.zeros((1, HIDDEN), np.float32), END, 0.0
        for token in [*text.astype(int), END]:
            states, _ = network.run(np.array([[before]]), h)
            h, before = states[-1], token
            total += float(network.predict(h, np.array([token]))[0][0])
        expected.append(total / np.log(10))
    assert recurrent.read_together(network, texts) == pytest.approx(expected, rel=1e-4)


def test_held_out_texts_beat_word_frequencies(docs):
    scored = recurrent.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).toPandas()
    assert len(scored) == docs.select("doc_id").distinct().count()
    held_out = scored[(scored.doc_id % 5 == 0) & (scored.doc_id < 3000)]
    assert held_out.score.sum() > held_out.base_score.sum() * 0.95
    assert (scored.score <= 0).all()
