"""Score text quality with random-indexing word vectors and a small neural network.

Every word gives two terms: its fingerprint, and its shape (how letters, case,
digits and marks follow each other), which also tells whether it repeats the
word before. Each term has a sparse random index vector. A term's word vector
is the normalised sum of the index vectors around it in all texts, labelled or
not. Terms are hashed to ``BUCKETS`` rows, so the vectors have a fixed size, and
every task adds up its own texts before the sums of all tasks meet.

A text is the mean of its terms' vectors, with its length. A network with one
hidden layer turns it into a probability, whose temperature is then fitted on
texts that the network has not learned from. Null and empty texts have a zero
mean and get a score like any other.

The network is fitted on at most ``sample`` labelled texts, chosen by a hash of
their id, of which only the means reach the driver. Every text is scored as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm import words as w

BUCKETS, SIZE, NONZERO = 1 << 15, 48, 4
HIDDEN = 24

_CLASS = np.arange(256, dtype=np.int64)
_CLASS[ord("a"):ord("z") + 1] = _CLASS[128:] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")
_CHANGE = np.random.default_rng(3).integers(0, 2**64, 1 << 16, np.uint64)


def terms(data: np.ndarray, words: w.Words) -> np.ndarray:
    """The buckets of each word's two terms, one row per word."""
    if not len(words.key):
        return np.empty((0, 2), np.int64)
    kind = np.where(w.IN_WORD[data], _CLASS[data], 0)
    before = np.concatenate([[0], kind[:-1]])
    before[words.start] = 0
    change = np.where((kind != before) & (kind > 0), _CHANGE[(before << 8) | kind], np.uint64(0))
    shape = np.add.reduceat(change, words.start)
    repeats = np.concatenate([[False], (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])])
    both = np.stack([words.key, w.mix(shape + repeats.astype(np.uint64))], axis=1)
    return (w.mix(both) % np.uint64(BUCKETS)).astype(np.int64)


def _context_sums(batches: Iterator[pa.RecordBatch], words: int = 500_000) -> Iterator[pa.RecordBatch]:
    """For each term of a task's texts, the sum of the index vectors beside it; read in runs of about ``words``."""
    rng = np.random.default_rng(9)
    place = rng.integers(0, SIZE, (BUCKETS, NONZERO))
    sign = rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))
    total = np.zeros(BUCKETS * SIZE)

    def add(term: np.ndarray, near: np.ndarray) -> None:
        for i in range(NONZERO):
            total[:] += np.bincount(term * SIZE + place[near, i], sign[near, i], len(total))

    def add_run(run: list[tuple[np.ndarray, np.ndarray]]) -> None:
        found = np.concatenate([terms for terms, _ in run])
        together = np.concatenate([np.append(text[1:] == text[:-1], False) for _, text in run if len(text)])[:-1]
        for a in range(2):
            add(found[:, a], found[:, 1 - a])
            for b in range(2):
                add(found[1:, a][together], found[:-1, b][together])
                add(found[:-1, a][together], found[1:, b][together])

    run, size = [], 0
    for part in w.slices(batches):
        found, text = _read(part)
        run.append((found, text))
        size += len(text)
        if size >= words:
            add_run(run)
            run, size = [], 0
    if size:
        add_run(run)
    sums = total.reshape(BUCKETS, SIZE).astype(np.int64)
    used = np.flatnonzero(sums.any(axis=1))
    for rows in np.array_split(used, 8):
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * SIZE, pa.array(sums[rows].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(rows), lists], ["term", "sums"])


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors by random indexing over the ``text`` of all rows."""
    sums = docs.select("text").mapInArrow(_context_sums, "term long, sums array<long>").groupBy("term").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(SIZE))).alias("sums")).toArrow()
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[sums["term"].to_numpy()] = sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def pooled(found: np.ndarray, text: np.ndarray, n: int, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean vector per kind of term, and its length."""
    count = np.bincount(text, minlength=n)
    full = np.flatnonzero(count)
    first = (np.cumsum(count) - count)[full]
    out = np.zeros((n, 2 * SIZE + 1))
    if len(full):
        for kind in range(2):
            sums = np.add.reduceat(vectors[found[:, kind]], first, axis=0)
            out[full, kind * SIZE:(kind + 1) * SIZE] = sums / count[full, None]
    out[:, -1] = np.log1p(count) / 10
    return out


class Network:
    """Two layers, trained by Adam on the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.01):
        rng = np.random.default_rng(1)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 0.01
        self.weights = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        first, second, step = ([0.0] * 4, [0.0] * 4, 0)
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                for i, g in enumerate(self._gradients(x[rows], y[rows])):
                    first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                    self.weights[i] = self.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (
                        np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, _, c, _ = self.weights
        x = (x - self.mean) / self.spread
        hidden = np.tanh(x @ a + self.weights[1])
        error = (1 / (1 + np.exp(-(hidden @ c + self.weights[3]))) - y) / len(y)
        back = np.outer(error, c) * (1 - hidden**2)
        return [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.spread @ a + b) @ c + d

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature with the least logistic loss."""
        scores, options = self.logits(x), np.geomspace(0.25, 8, 60)
        self.temperature = min(options, key=lambda t: np.logaddexp(0, np.where(y > 0, -scores, scores) / t).sum())

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x) / self.temperature))


def _read(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = w.flat(part["text"])
    found = w.find_words(data, offsets)
    return terms(data, found), found.text


def fit(labelled: DataFrame, vectors: np.ndarray) -> Network | float:
    """The network for rows with ``doc_id``, ``text`` and ``label``.

    Where all labels are equal, that label (0.5 without any) takes the network's place.
    """

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            x = pooled(*_read(part), part.num_rows, vectors)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([part["place"], part["label"].cast(pa.int32()), lists],
                                             ["place", "label", "x"])

    rows = labelled.select(F.xxhash64("doc_id", "text").alias("place"), "label", "text").mapInArrow(
        pool, "place long, label int, x array<double>").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("label", "ascending")])  # so that reruns agree
    y = rows["label"].to_numpy().astype(float)
    if len(set(y)) < 2:
        return float(y[0]) if len(y) else 0.5
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    check = np.arange(len(y)) % 5 == 0
    network = Network(x[~check], y[~check])
    network.calibrate(x[check], y[check])
    return network


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                  sample: int = 8000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance of label 1) and ``predicted`` for every text.

    ``labels`` has ``doc_id`` and ``label``. Rows where ``held_out`` is true are not learned from.
    """
    chosen = labels.where("label is not null").where(~F.coalesce(held_out, F.lit(True))).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    vectors = context_vectors(docs)
    network = fit(docs.select("doc_id", "text").join(chosen, "doc_id"), vectors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            x = pooled(*_read(part), part.num_rows, vectors)
            scores = np.full(len(x), network) if isinstance(network, float) else network(x)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], pa.array(scores)],
                                             ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
