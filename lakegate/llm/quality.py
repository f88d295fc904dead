"""Text quality by a factorisation machine.

Hashed words, statistics of the text's structure, and its size interact pairwise through low-rank
factors. The sum of all pairwise terms is half of (sum of factors) squared minus the sum of squared
factors, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.samples import labelled_sample

BUCKETS = 512  # of hashed words
UPPER, DIGITS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TEXTS_AT_ONCE = 256


def features(text: bytes) -> np.ndarray:
    """Shares of hashed words, then structure statistics and size."""
    lowered = text.lower()
    words, size = lowered.split(), max(1, len(text))
    hashed = np.fromiter(map(crc32, words), np.int64, len(words)) & (BUCKETS - 1)
    counts, n = np.bincount(hashed, minlength=BUCKETS), max(1, len(words))
    lines = [line for line in text.split(b"\n") if line]
    plain = len(text.translate(None, MARKS))
    repeats = sum(map(eq, words, words[1:]))
    structure = [
        len(set(words)) / n,
        len(set(words)) / math.sqrt(n),
        repeats / n,
        (len(text) - len(text.translate(None, UPPER))) / size,
        (len(text) - len(text.translate(None, DIGITS))) / size,
        (len(text) - plain) / size,
        (len(text) - plain) / n,
        sum(map(len, words)) / n / 10,
        len(set(lines)) / max(1, len(lines)),
        len(lines) / n,
        text.count(b"|") / n,
        text.count(b". ") / n,
        text.count(b"!") / n,
        counts.max() / n,
        math.log1p(len(words)) / 10,
        math.log1p(len(text)) / 10,
    ]
    return np.concatenate([np.sqrt(counts / n), structure]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + weights . x + pairwise terms), x standardised."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors**2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) * self.scale, -6, 6)
        return 1 / (1 + np.exp(-np.clip(self._margin(x), -30, 30)))


def fit(x: np.ndarray, labels: np.ndarray, rank: int = 6, epochs: int = 40, rate: float = 0.01, shrink: float = 2e-3, seed: int = 5) -> FactorisationMachine:
    """Fit on dense rows by Adam on the logistic loss with shrinkage.

    With fewer than two classes the score is their share, or one half without rows.
    """
    width, rng = x.shape[1], np.random.default_rng(seed)
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    deviation = x.std(axis=0) if len(x) else np.ones(width)
    scale = np.where(deviation > 1e-6, 1 / np.maximum(deviation, 1e-6), 0) * np.where(np.arange(width) < BUCKETS, 0.3, 1.0)
    machine = FactorisationMachine(x.mean(axis=0) if len(x) else np.zeros(width), scale.astype(np.float32), math.log(share / (1 - share)), np.zeros(width), rng.normal(0, 0.01, (width, rank)))
    if len(set(labels.tolist())) < 2:
        machine.scale[:] = 0
        return machine
    x = np.clip((x - machine.mean) * machine.scale, -6, 6)
    parameters = [machine.weights, machine.factors]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            part = x[rows]
            error = (1 / (1 + np.exp(-np.clip(machine._margin(part), -30, 30))) - labels[rows]) / len(rows)
            summed = part @ machine.factors
            slopes = [part.T @ error, part.T @ (error[:, None] * summed) - ((part * part).T @ error)[:, None] * machine.factors]
            machine.bias -= 10 * rate * error.sum()
            step += 1
            for parameter, slope, (first, second) in zip(parameters, slopes, moments, strict=True):
                slope = slope + shrink * parameter
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                parameter -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return machine


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, fit_rows: int = 6000) -> FactorisationMachine:
    """Learn ``labels.quality`` from up to ``fit_rows`` labelled documents that ``usable`` admits."""

    @F.arrow_udf("array<float>")
    def described(texts: pa.Array) -> pa.Array:
        rows = [features(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(rows, pa.list_(pa.float32()))

    sample = labelled_sample(documents, labels, "quality", usable, fit_rows).select("label", described("text").alias("x")).toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy() if sample.num_rows else np.empty(0, np.float32)
    return fit(x.reshape(sample.num_rows, -1) if sample.num_rows else np.empty((0, len(features(b"")))), sample["label"].to_numpy())


def with_quality(documents: DataFrame, machine: FactorisationMachine, column: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1 in ``column``, higher for better texts.

    Only the text is read; null counts as empty. Rows are neither dropped nor merged, and all other
    columns stay; one named like ``column`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts[start : start + TEXTS_AT_ONCE].cast(pa.binary()).to_pylist()
            scores.append(machine.scores(np.stack([features(text or b"") for text in part])))
        return pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())

    return documents.withColumn(column, score("text"))
