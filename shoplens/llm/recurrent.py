"""Language-model scores from a gated recurrent network trained on the whole corpus.

The network reads a document token by token. One softmax gives the class of the next
token, a second one the word within its class, both from the network's state. Words
too rare for output weights of their own are grouped by how they end; such a class is
predicted like the others, and a word's share in it follows the corpus counts. So every
word has a probability, and they sum to 1.

* Counts, the output words and the classes come from all training documents.
* Training runs in rounds, each over its part of the documents, so that together they
  cover every one. Each partition starts from the shared weights and runs truncated
  backpropagation over its own texts, in windows of ``WINDOW`` tokens that hand on the
  state; then the weights are averaged, weighted by tokens. The network starts as the
  plain word frequencies, so little text does not make it worse than they are.
* At scoring many documents run side by side, and each carries its state from window
  to window to its end, so the score is that of the whole text.

A plain add-0.1 unigram score stands beside it for comparison.

Odd rows: a null or empty text is one token, the end; rows that repeat an id, null
included, are scored as one text each and summed; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import blocks, words
from shoplens.llm.sources import documents, fold, keep

GROUPS, SLOTS = 32, 64  # classes of words with output weights, and words in each
OWN = GROUPS * SLOTS
ENDINGS = 16  # classes of the other words
END = OWN + ENDINGS  # a token is one of OWN words, an ending class or the end
CLASSES = GROUPS + ENDINGS + 1
HIDDEN, WINDOW, STREAMS, SIDE_BY_SIDE = 16, 32, 128, 2048
FREQUENT = 100_000  # words whose counts every task holds; the others are joined
ADDED = 0.1
NEVER = -1e4


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, ending, n); the ends of texts have the ending -1."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"word": pa.array([0]), "ending": pa.array([-1], pa.int32()), "n": pa.array([len(batch)])})
        for _, data, offsets in blocks(batch.column("text"), 1 << 22):
            names, _, tails = words(data, offsets, tails=True)
            names, first, n = np.unique(names, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(names.view(np.int64)), "ending": pa.array(tails[first]), "n": pa.array(n)})


def count_words(training: DataFrame) -> DataFrame:
    """How often each word occurs: word (hash), ending, n."""
    rows = training.select("text").mapInArrow(_count, "word bigint, ending int, n bigint")
    return keep(rows.groupBy("word", "ending").agg(F.sum("n").alias("n")))


class Vocabulary:
    """Frequent words sorted by name, the classes of endings, and the corpus totals."""

    def __init__(self, counts: DataFrame, most: int = FREQUENT):
        """Only the frequent words and sums by count and by ending reach the driver."""
        text = counts.where("ending >= 0")
        level = F.floor(F.log2("n") * 16).cast("int")
        levels = sorted(text.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect(), reverse=True)
        least, held = None, 0
        for r in levels:
            held += r["words"]
            if held > most:
                break
            least = r["n"]
        top = text.where(F.col("n") >= least if least else F.lit(False)).toArrow()
        names, tails, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
        names = names.astype(np.int64).view(np.uint64)
        order = np.argsort(names)
        self.names, tails, n = names[order], tails[order].astype(np.int64), n[order].astype(np.float64)
        own = np.argsort(-n, kind="stable")[:OWN]
        own = own[np.argsort(tails[own], kind="stable")]  # words that end alike share a class

        mass, kinds = np.zeros(65536), np.zeros(65536)
        for r in text.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            mass[r["ending"]], kinds[r["ending"]] = r["n"], r["words"]
        ends = counts.where("ending < 0").agg(F.sum("n")).first()[0] or 0
        self.tokens, self.distinct = int(mass.sum()) + ends, int(kinds.sum()) + (ends > 0)
        self.base = np.log10(self.tokens + ADDED * (self.distinct + 1))
        np.subtract.at(mass, tails[own], n[own])
        np.subtract.at(kinds, tails[own], 1)
        weight = mass + ADDED * kinds
        before = np.cumsum(weight) - weight
        place = np.minimum(ENDINGS - 1, before * ENDINGS / max(weight.sum(), ADDED)).astype(np.int64)
        self.by_ending = (OWN + place).astype(np.int16)
        size = np.bincount(place, weight, ENDINGS) + ADDED  # and one word never seen
        self.size = np.log10(size)

        self.units = self.by_ending[tails]
        self.units[own] = np.arange(len(own))
        self.plain = np.log10(n + ADDED)
        self.share = np.where(self.units < OWN, 0, self.plain - self.size[np.maximum(self.units, OWN) - OWN])
        self.end_known, self.end_plain = int(ends > 0), np.log10(ends + ADDED)
        inner = np.zeros(OWN)
        inner[:len(own)] = n[own]
        outer = np.concatenate([inner.reshape(GROUPS, SLOTS).sum(1), size, [ends + ADDED]])
        self.start = [np.where(x > 0, np.log(np.maximum(x, ADDED) / np.maximum(x.sum(-1, keepdims=True), ADDED)), NEVER).astype(np.float32)
                      for x in (outer, inner.reshape(GROUPS, SLOTS))]
        self.start[1][outer[:GROUPS] == 0] = 0  # classes without words are never predicted

    def find(self, names: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the frequent words (-1 for others), and every word's token."""
        if not len(self.names):
            return np.full(len(names), -1), self.by_ending[tails]
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        found = self.names[at] == names
        return np.where(found, at, -1), np.where(found, self.units[at], self.by_ending[tails])


ONE_THREAD = 1 << 18  # multiplications up to which a matrix product stays in its own thread


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in pieces of rows, so that a task keeps to its one core."""
    rows = max(1, ONE_THREAD // b.size)
    whole = len(a) // rows * rows
    out = np.empty((len(a), b.shape[1]), np.result_type(a, b))
    np.matmul(a[:whole].reshape(-1, rows, a.shape[1]), b, out=out[:whole].reshape(-1, rows, b.shape[1]))
    np.matmul(a[whole:], b, out=out[whole:])
    return out


def _crossed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` in such pieces."""
    rows = max(1, ONE_THREAD // (a.shape[1] * b.shape[1]))
    whole = len(a) // rows * rows
    parts = a[:whole].reshape(-1, rows, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, rows, b.shape[1])
    return parts.sum(0) + a[whole:].T @ b[whole:]


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of each row, their sums, and the log probability of the one at ``at``.

    The scores start as logarithms of shares, so only the cut at 80 is needed
    to keep their exponentials finite.
    """
    np.minimum(x, 80, out=x)
    found = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    total = np.einsum("ij->i", x)
    return x, total, found - np.log(total)


class Network:
    """A gated recurrent unit with a softmax over classes and one over the words of a class."""

    def __init__(self, start: list[np.ndarray], seed: int = 2):
        """``start``: log frequencies of the classes, and of the words by class."""
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {"x": draw(END + 1, 3 * HIDDEN), "h": draw(HIDDEN, 3 * HIDDEN), "class": np.zeros((HIDDEN, CLASSES), np.float32),
                  "class_bias": start[0].copy(), "word": np.zeros((GROUPS, HIDDEN, SLOTS), np.float32), "word_bias": start[1].copy()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, weights: np.ndarray) -> None:
        at = 0
        for k, v in self.p.items():
            self.p[k] = weights[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def run(self, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of ``inputs`` (steps, documents)."""
        p, states, kept = self.p, np.empty((*inputs.shape, HIDDEN), np.float32), []
        drive = p["x"][inputs]
        for t in range(len(inputs)):
            back = _product(h, p["h"])
            gates = 1 / (1 + np.exp(-drive[t, :, :2 * HIDDEN] - back[:, :2 * HIDDEN]))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(drive[t, :, 2 * HIDDEN:] + r * back[:, 2 * HIDDEN:])
            kept.append((h, z, r, new, back[:, 2 * HIDDEN:]))
            h = z * h + (1 - z) * new
            states[t] = h
        return states, kept

    def predict(self, states: np.ndarray, tokens: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each token after its state.

        With ``slopes`` the gradients of the mean loss are put there, and the
        states' own gradient is returned as well.
        """
        p, row = self.p, np.arange(len(tokens))
        group = np.where(tokens < OWN, tokens // SLOTS, tokens - OWN + GROUPS)
        outer, total, found = _softmax(_product(states, p["class"]) + p["class_bias"], group)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(GROUPS + 1))
        order = order[:edges[-1]]  # tokens with output weights, by class
        mine, slot = states[order], tokens[order] % SLOTS
        parts = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        inner = p["word_bias"][tokens[order] // SLOTS]
        for g, s in parts:
            inner[s] += _product(mine[s], p["word"][g])
        inner, share, chosen = _softmax(inner, slot)
        found[order] += chosen
        if slopes is None:
            return found, None
        outer *= (1 / (total * len(tokens)))[:, None]
        inner *= (1 / (share * len(tokens)))[:, None]
        outer[row, group] -= 1 / len(tokens)
        inner[row[:len(order)], slot] -= 1 / len(tokens)
        slopes["class"], slopes["class_bias"] = _crossed(states, outer), outer.sum(0)
        slopes["word"], slopes["word_bias"] = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
        back, own = _product(outer, p["class"].T), np.empty_like(mine)
        for g, s in parts:
            slopes["word"][g], slopes["word_bias"][g] = _crossed(mine[s], inner[s]), inner[s].sum(0)
            own[s] = _product(inner[s], p["word"][g].T)
        back[order] += own
        return found, back

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients over one window (steps, streams), the state after it, and the mean loss."""
        states, kept = self.run(inputs, h)
        g = {}
        found, back = self.predict(states.reshape(-1, HIDDEN), targets.ravel(), g)
        back, dh, drive = back.reshape(states.shape), 0, np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        g["h"] = np.zeros_like(self.p["h"])
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, new, inner = kept[t]
            dh = dh + back[t]
            dn = dh * (1 - z) * (1 - new * new)
            dz, dr = dh * (before - new) * z * (1 - z), dn * inner * r * (1 - r)
            both = np.concatenate([dz, dr, dn * r], 1)
            drive[t] = np.concatenate([dz, dr, dn], 1)
            g["h"] += _crossed(before, both)
            dh = dh * z + _product(both, self.p["h"].T)
        order = np.argsort(inputs, axis=None, kind="stable")
        used, first = np.unique(inputs.ravel()[order], return_index=True)
        g["x"] = np.zeros_like(self.p["x"])
        g["x"][used] = np.add.reduceat(drive.reshape(-1, 3 * HIDDEN)[order], first)
        return g, states[-1], -float(found.mean())


class Trainer:
    """Truncated backpropagation with Adam."""

    def __init__(self, network: Network, rate: float = 1e-2):
        self.network, self.rate, self.step = network, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}

    def learn(self, tokens: np.ndarray) -> None:
        """One pass over whole texts, each followed by its end; none of them is left out."""
        streams = max(1, min(STREAMS, len(tokens) // (2 * WINDOW)))
        steps = -(-len(tokens) // streams)
        shape = lambda x: np.resize(x, streams * steps).reshape(streams, steps).T  # the last stream is filled up from the first
        inputs, targets = shape(np.append(END, tokens[:-1])), shape(tokens)
        h = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, steps, WINDOW):
            slopes, h, _ = self.network.slopes(inputs[at:at + WINDOW], targets[at:at + WINDOW], h)
            self.step += 1
            for k, (m, v) in self.moments.items():
                slope = np.clip(slopes[k], -1, 1)
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                self.network.p[k] -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def _train(shared):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row: the partition's weights times its tokens."""
        vocabulary, network = shared.value
        weights, seen = network.flat(), 0
        own = Network(vocabulary.start)
        own.load(weights)
        trainer = Trainer(own)
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                names, bounds, tails = words(data, offsets, tails=True)
                tokens = np.insert(vocabulary.find(names, tails)[1].astype(np.int64), bounds[1:], END)
                trainer.learn(tokens)
                seen += len(tokens)
        if seen:
            yield _weights(seen, own.flat().astype(np.float64) * seen)
    return train


def _weights(tokens: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([total.tobytes()], pa.binary())], names=["tokens", "weights"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, total = 0, 0
    for batch in batches:
        for n, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            tokens, total = tokens + n, total + np.frombuffer(weights.as_buffer(), np.float64)
    if tokens:
        yield _weights(tokens, total)


def fit_network(training: DataFrame, vocabulary: Vocabulary, rounds: int = 4) -> tuple[Network, int]:
    """A network trained on every row of ``training`` (doc_id, text), and the tokens it read.

    Partitions send their weights to 8 tasks that add them up, so the driver
    gets 8 rows a round, however many partitions there are.
    """
    network, read = Network(vocabulary.start), 0
    for turn in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast((vocabulary, network))
        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        kind = "tokens bigint, weights binary"
        sums = part.mapInArrow(_train(shared), kind).repartition(8).mapInArrow(_add, kind).collect()
        if tokens := sum(r["tokens"] for r in sums):
            network = Network(vocabulary.start)
            network.load(sum(np.frombuffer(r["weights"], np.float64) for r in sums) / tokens)
            read += tokens
        shared.unpersist()
    return network, read


def _others(shared):
    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (doc_id, word, n) of the words that are not frequent."""
        vocabulary = shared.value
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                names, bounds, tails = words(data, offsets, tails=True)
                rest = np.flatnonzero(vocabulary.find(names, tails)[0] < 0)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))[rest]
                order = np.lexsort((names[rest], row))
                names, row = names[rest][order], row[order]
                new = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1]))[:len(row)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[new] + first)), pa.array(names[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(row))))], names=["doc_id", "word", "n"])
    return others


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        for batch in batches:
            docs, parts = [], [np.zeros((0, 4))]
            for _, data, offsets in blocks(batch.column("text")):
                names, bounds, tails = words(data, offsets, tails=True)
                place, tokens = vocabulary.find(names, tails)
                known, plain, share = place >= 0, np.zeros(len(place)), np.zeros(len(place))
                plain[known], share[known] = vocabulary.plain[place[known]], vocabulary.share[place[known]]
                share[~known] = -vocabulary.size[tokens[~known] - OWN]
                sums = [np.append(0, np.cumsum(x, dtype=np.float64)) for x in (known, plain, share)]
                sums = [s[bounds[1:]] - s[bounds[:-1]] for s in sums]
                parts.append(np.column_stack([np.diff(bounds) + 1, sums[0] + vocabulary.end_known, sums[1] + vocabulary.end_plain, sums[2]]))
                docs += np.split(tokens.astype(np.int16), bounds[1:-1])
            total = np.concatenate(parts)
            total[:, 3] += read_together(network, docs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1].astype(np.int64)),
                 pa.array(total[:, 2]), pa.array(total[:, 3])], names=["doc_id", "n_tokens", "n_known", "plain", "model"])
    return score


def read_together(network: Network, docs: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each document's tokens, its end included."""
    length = np.array([len(x) + 1 for x in docs], np.int64)
    total = np.zeros(len(docs))
    order = np.argsort(-length, kind="stable")
    for group in (order[i:i + SIDE_BY_SIDE] for i in range(0, len(docs), SIDE_BY_SIDE)):
        h = np.zeros((len(group), HIDDEN), np.float32)
        for at in range(0, int(length[group[0]]), WINDOW):
            live = int(np.searchsorted(-length[group], -at, "left"))  # these have tokens left
            x = np.full((live, WINDOW + 1), END, np.int64)  # the token before the window, and the window
            for i, d in enumerate(group[:live]):
                part = docs[d][max(0, at - 1):at + WINDOW]
                x[i, int(at == 0):int(at == 0) + len(part)] = part
            states, _ = network.run(x[:, :-1].T, h[:live])
            h = states[-1]
            steps = np.arange(at, at + WINDOW)[:, None] < length[group[:live]]
            found = np.zeros(steps.shape)
            found[steps] = network.predict(states[steps], x[:, 1:].T[steps])[0]
            total[group[:live]] += found.sum(0)
    return total / np.log(10)


def score_texts(docs: DataFrame, training: F.Column) -> DataFrame:
    """One row per id of ``docs`` (doc_id, text), learned from the rows where ``training`` holds.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score, score (log10).
    """
    kind, context = dict(docs.dtypes)["doc_id"], docs.sparkSession.sparkContext
    docs, learned = docs.select("doc_id", "text"), docs.where(training).select("doc_id", "text")
    counts = count_words(learned)
    vocabulary = Vocabulary(counts)
    network, _ = fit_network(learned, vocabulary)
    shared = context.broadcast((vocabulary, network))
    scored = docs.mapInArrow(_score(shared), f"doc_id {kind}, n_tokens bigint, n_known bigint, plain double, model double")
    others = docs.mapInArrow(_others(context.broadcast(vocabulary)), f"doc_id {kind}, word bigint, n bigint")
    c = F.coalesce("c", F.lit(0))
    others = others.join(counts.where("ending >= 0").select("word", F.col("n").alias("c")), "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("n_known"), F.sum(F.col("n") * F.log10(c + ADDED)).alias("plain"))
    rest = others.select("doc_id", F.lit(0).cast("bigint").alias("n_tokens"), "n_known", "plain", F.col("plain").alias("model"))
    return scored.union(rest).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("plain").alias("plain"),
        F.sum("model").alias("score")).select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * F.lit(float(vocabulary.base))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = score_texts(documents(spark, data_dir).select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
