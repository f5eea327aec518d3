"""A text-quality classifier: a factorisation machine over words and structure.

Each text is a vector of hashed word frequencies and of figures about its
structure.  The machine adds to the linear score one low-rank term for all pairs
of features, which costs no more than the linear part:
``sum_{i<j} <v_i, v_j> x_i x_j = (|V'x|^2 - |(V'^2)(x^2)|) / 2``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import map_texts, split_words, text_bytes

#: Cells that words are hashed into.
WORD_CELLS = 1 << 10

#: Labelled documents that a fit uses at most, those with the smallest hashes of
#: their ids.  Their feature vectors take about 4 KB each on the driver.
TRAINING_ROWS = 8000


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(np.float64)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: word frequencies by cell (unit length), then structure.

    A null or empty text gives zeros."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    n = len(texts)
    cell = words.doc * WORD_CELLS + (words.hash >> np.uint64(54)).astype(np.int64)
    x = np.bincount(cell, minlength=n * WORD_CELLS).reshape(n, WORD_CELLS).astype(np.float32)
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1)[:, None]

    size = np.maximum(np.diff(bounds), 1)
    count = np.diff(words.first)
    many = np.maximum(count, 1)
    capital = (data >= 65) & (data <= 90)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit, space = (data >= 48) & (data <= 57), (data == 32) | ((data >= 9) & (data <= 13))
    mark = ~(letter | digit | space)
    pair = mark[1:] & (data[1:] == data[:-1]) if len(data) else mark
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])]) if len(words.hash) else np.zeros(0, bool)
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], np.float64)
    full_stops = _per_text((data == 46) | (data == 44), bounds)
    structure = np.stack(
        [
            np.log1p(np.diff(bounds)) / 10,
            np.log1p(count) / 10,
            _per_text(capital, bounds) / size,
            _per_text(digit, bounds) / size,
            _per_text(space, bounds) / size,
            _per_text(mark, bounds) / size,
            _per_text(np.concatenate([pair, np.zeros(len(data) - len(pair), bool)]), bounds) / size,
            _per_text(data == 10, bounds) / many,
            full_stops / many,
            _per_text(mark, bounds) / many - full_stops / many,
            _per_text(again, words.first) / many,
            distinct / many,
            distinct / many * np.log1p(count) / 10,
            size / many / 20,
        ],
        axis=1,
    )
    structure[np.diff(bounds) == 0] = 0
    return np.concatenate([x, structure.astype(np.float32)], axis=1)


@dataclass
class FactorisationMachine:
    """``centre`` and ``scale`` prepare the features; the rest are the weights."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def prepare(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) * self.scale, -8, 8)

    def margin(self, z: np.ndarray) -> np.ndarray:
        pairs = (z @ self.factors) ** 2 - (z * z) @ (self.factors**2)
        return self.bias + z @ self.linear + 0.5 * pairs.sum(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of :func:`features`."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.prepare(x)).astype(np.float64), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, rate: float = 0.01, penalty: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over shuffled mini-batches.

    Without rows, or with one label only, the machine scores every text by the
    share of label 1 (one half without rows)."""
    width = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    scale = np.ones(width, np.float32)
    centre = np.zeros(width, np.float32)
    if len(x):
        centre[WORD_CELLS:] = x[:, WORD_CELLS:].mean(0)
        scale[WORD_CELLS:] = 1 / np.maximum(x[:, WORD_CELLS:].std(0), 1e-3)
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(centre, scale, float(np.log(share / (1 - share))), np.zeros(width, np.float32), np.zeros((width, rank), np.float32))
    if len(np.unique(y)) < 2:
        return machine
    machine.factors = rng.normal(0, 0.01, (width, rank)).astype(np.float32)
    z = machine.prepare(x)
    state = [np.zeros(s, np.float32) for s in ((), (), (width,), (width,), (width, rank), (width, rank))]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
            step += 1
            b = z[rows]
            error = ((1 / (1 + np.exp(-np.clip(machine.margin(b), -30, 30)))) - y[rows]).astype(np.float32) / len(rows)
            inner = b @ machine.factors
            slopes = (
                error.sum(),
                b.T @ error + penalty * machine.linear,
                b.T @ (error[:, None] * inner) - ((b * b).T @ error)[:, None] * machine.factors + penalty * machine.factors,
            )
            moves = []
            for k, slope in enumerate(slopes):
                state[2 * k] = 0.9 * state[2 * k] + 0.1 * slope
                state[2 * k + 1] = 0.999 * state[2 * k + 1] + 0.001 * slope**2
                moves.append(rate * (state[2 * k] / (1 - 0.9**step)) / (np.sqrt(state[2 * k + 1] / (1 - 0.999**step)) + 1e-8))
            machine.bias -= float(moves[0])
            machine.linear -= moves[1]
            machine.factors -= moves[2]
    return machine


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn ``labels.quality`` (0 or 1) from the texts of the labelled documents.

    At most ``rows`` labelled documents are used; rows whose id or label is null
    are left out."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(rows)
    )

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([r.tobytes() for r in features(batch.column("text"))], pa.binary())]

    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_texts(labelled, ["doc_id", "_label"], "x binary", measure).toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("_label", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32)
    return fit(x.reshape(len(found), -1) if len(found) else features(pa.array([""]))[:0], found["_label"].to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, machine: FactorisationMachine, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality.

    The score rests on the text alone; null and empty texts get the score of an
    empty text.  An existing column ``score`` is replaced.  ``keep`` names the
    columns to return, all by default."""
    model = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(model.value.score(features(batch.column("text"))), pa.float64())]

    return map_texts(documents, keep, "score double", run)
