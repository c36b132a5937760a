"""Document quality scored by a factorisation machine.

A document is described by its hashed words, by statistics of its structure and by
its length.  Every feature has a weight and a short factor vector; the product of
two factor vectors weighs the pair of features.  All pairs together cost linear
time, because their sum is half of (square of the sum minus sum of the squares).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import utf8_values

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 8_000

WORD_FEATURES = 1 << 14
FACTORS = 6

_PUNCTUATION = b"!\"'(),-.:;?"
_SYMBOLS = b"#*$%&|<>@^_~=+/\\[]{}"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STATISTICS = 12
_FEATURES = WORD_FEATURES + _STATISTICS


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the features of one whole text."""
    words = text.split()
    count, size = max(len(words), 1), max(len(text), 1)
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / size
    distinct = set(words)
    lines = text.split(b"\n")
    letters = sum(map(len, words)) / count
    statistics = (
        1.0,
        np.log1p(len(words)) / 10,
        min(letters / 10, 2.0),
        min(8 * share(_SYMBOLS), 2.0),
        min(8 * share(_PUNCTUATION), 2.0),
        min(4 * share(_UPPER), 2.0),
        min(8 * share(_DIGITS), 2.0),
        len(distinct) / count,
        2 * sum(map(bytes.__eq__, words[1:], words)) / count,
        1 - len(set(lines)) / len(lines),
        np.log1p(size / len(lines)) / 10,
        float(len(words) < 20),
    )
    hashed = np.fromiter(map(zlib.crc32, distinct), dtype=np.int64, count=len(distinct)) % WORD_FEATURES
    numbers = np.concatenate((hashed, np.arange(WORD_FEATURES, _FEATURES)))
    values = np.concatenate((np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), statistics))
    return numbers, values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, weights and factors of a fitted model."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of documents whose features begin at ``starts``, and the factor sums behind them."""
        weighed = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(weighed, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", weighed, weighed), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * (np.einsum("ij,ij->i", sums, sums) - squares), sums

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not texts:
            return np.zeros(0)
        numbers, values, starts = join_features([text_features(text) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self.margins(numbers, values, starts)[0], -30, 30)))


def join_features(documents: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of several documents in flat arrays, with the place where each begins."""
    sizes = np.array([len(numbers) for numbers, _ in documents])
    numbers, values = (np.concatenate(column) for column in zip(*documents))
    return numbers, values, np.cumsum(sizes) - sizes


def fit_machine(
    documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.1
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss.

    Without any labels the model scores every text 0.5.
    """
    draw = np.random.default_rng(7)
    machine = FactorisationMachine(
        0.0, np.zeros(_FEATURES, dtype=np.float32), draw.normal(0, 0.05, (_FEATURES, FACTORS)).astype(np.float32)
    )
    if not len(labels):
        machine.factors[:] = 0
        return machine
    seen_weights, seen_factors, seen_bias = np.full(_FEATURES, 1e-3), np.full((_FEATURES, FACTORS), 1e-3), 1e-3
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // batch)):
            numbers, values, starts = join_features([documents[i] for i in rows])
            margins, sums = machine.margins(numbers, values, starts)
            error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[rows]
            owner = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(numbers))))
            slope = (error[owner] * values / len(rows))[:, None]
            used, place = np.unique(numbers, return_inverse=True)
            steps = np.concatenate((slope, slope * (sums[owner] - machine.factors[numbers] * values[:, None])), axis=1)
            gathered = np.stack([np.bincount(place, column, len(used)) for column in steps.T], axis=1)
            gathered[:, 0] += 1e-5 * machine.weights[used]
            gathered[:, 1:] += 1e-4 * machine.factors[used]
            seen_weights[used] += gathered[:, 0] ** 2
            seen_factors[used] += gathered[:, 1:] ** 2
            seen_bias += error.mean() ** 2
            machine.weights[used] -= rate * gathered[:, 0] / np.sqrt(seen_weights[used])
            machine.factors[used] -= rate * gathered[:, 1:] / np.sqrt(seen_factors[used]) / 2
            machine.bias -= rate * error.mean() / np.sqrt(seen_bias)
    return machine


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "label", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on ``labelled`` documents; the caller bounds their number.

    Null texts are empty, rows without a label are left out.  Features are
    computed on the executors; ``rows`` is the most that is fetched.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(value) for value in utf8_values(batch.column(0))]
            numbers = pa.array([one for one, _ in found], pa.list_(pa.int32()))
            values = pa.array([two for _, two in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([numbers, values, batch.column(1)], ["numbers", "values", "label"])

    chosen = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("double").alias("label")).limit(rows)
    table = chosen.mapInArrow(describe, "numbers array<int>, values array<float>, label double").toArrow()
    documents = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(table["numbers"], table["values"])]
    order = sorted(range(len(documents)), key=lambda i: (len(documents[i][0]), documents[i][0].tobytes()))
    return fit_machine([documents[i] for i in order], table["label"].to_numpy()[order])


def score_column(machine: FactorisationMachine, text: Column) -> Column:
    """Probability (double) that each whole text has label 1; null texts are empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = utf8_values(batch)
            yield pa.array(np.concatenate([np.zeros(0), *(machine.scores(texts[i : i + 100]) for i in range(0, len(texts), 100))]))

    return score.asNondeterministic()(text)
