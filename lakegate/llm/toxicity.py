"""Toxicity by weak supervision.

Terms that mark toxic texts (words, beginnings of words, and beginnings that several words of a text
share) are dealt to many voters: each votes where a text holds one of its terms. A generative label model learns from the votes alone how
often each voter speaks on either class and which voters repeat each other. Its posterior labels
train a linear classifier on the terms themselves, which scores every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.samples import labelled_sample

EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BEGINNINGS = range(4, 9)  # bytes of a word's beginning that make a pattern


def terms(text: bytes) -> set[bytes]:
    """Distinct lower-cased words without marks at their edges, and the beginnings of longer ones.

    A beginning ends in one ``*``; one that two or more distinct words share is also there with two.
    """
    words = {word.strip(EDGES) for word in text.lower().split()}
    found = set(words)
    for size in BEGINNINGS:
        once = set()
        for word in words:
            if len(word) > size:
                start = word[:size] + b"*"
                found.add(start + b"*" if start in once else start)
                once.add(start)
    return found


@dataclass
class LabelModel:
    """Per voter: how often it votes on toxic and on clean texts, and its weight against repetition."""

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        # Most voters have nothing to say on a text in another language: all silence is one opinion.
        said, silent = np.log(self.on_toxic / self.on_clean), np.log((1 - self.on_toxic) / (1 - self.on_clean))
        margin = np.log(self.prior / (1 - self.prior)) + votes @ (self.weight * said) + (1 - votes) @ silent / len(silent)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_label_model(votes: np.ndarray, prior: float = 0.1, rounds: int = 30) -> LabelModel:
    """Expectation-maximisation over unlabelled votes (texts by voters, 0 or 1).

    ``prior`` is the share of toxic texts, which one-sided votes cannot tell.
    Each voter should hold terms of every kind: voters that share no texts count as correlated.

    Voters that agree beyond what the class explains are correlated; a voter's weight is one over
    one plus the sum of its correlations, so that repeated evidence counts once.
    """
    toxic = np.clip(votes.sum(axis=1) / 2, 0.01, 0.99)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        mass, rest = toxic.sum() + 1, (1 - toxic).sum() + 1
        on_toxic, on_clean = (votes.T @ toxic + 0.1) / (mass + 1), (votes.T @ (1 - toxic) + 0.01) / (rest + 1)
        on_clean = np.minimum(on_clean, on_toxic)  # a voter never speaks for a clean text
        residual = votes - toxic[:, None] * on_toxic - (1 - toxic)[:, None] * on_clean
        covariance = residual.T @ residual / len(votes)
        deviation = np.sqrt(np.diag(covariance)) + 1e-6
        correlation = covariance / np.outer(deviation, deviation)
        weight = 1 / (1 + np.maximum(correlation - 0.1, 0).sum(axis=1) - np.maximum(np.diag(correlation) - 0.1, 0))
        model = LabelModel(prior, on_toxic, on_clean, weight)
        toxic = model.posterior(votes)
    return model


def fit_linear(x: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.05, shrink: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by Adam; the last weight is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    weights = np.zeros(x.shape[1])
    weights[-1] = -3
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - labels) / len(x) + shrink * np.r_[weights[:-1], 0]
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    """Weight of each term, and the bias of a text without any."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        margin = self.bias + sum(self.weights[term] for term in terms(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def mine_terms(sample: DataFrame, most: int, least_texts: int = 3, precision: float = 0.7) -> list[bytes]:
    """Terms found in at least ``least_texts`` toxic texts and seldom in clean ones, best first."""

    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["label"].to_pylist(), strict=True):
                (toxic if label else clean).update(terms(text))
        every = list(toxic.keys() | clean.keys())
        columns = [pa.array(every, pa.binary()), pa.array([toxic[t] for t in every], pa.int64()), pa.array([clean[t] for t in every], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])

    counted = sample.select("text", "label").mapInArrow(count, "term binary, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    marking = counted.where((F.col("toxic") >= least_texts) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean") + 1)))
    return [bytes(row.term) for row in marking.orderBy(F.desc(F.col("toxic") - 3 * F.col("clean")), "term").limit(most).collect()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, fit_rows: int = 6000, most_terms: int = 600, voters: int = 24) -> ToxicityModel:
    """Learn from up to ``fit_rows`` labelled documents that ``usable`` admits.

    The labels only choose the voters' terms and give the share of toxic texts; each text is
    labelled by the votes. Without toxic texts
    to learn from, every score is low.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, "toxic", usable, fit_rows).persist()
    try:
        chosen = mine_terms(sample, most_terms)
        if not chosen:
            return ToxicityModel({}, -3.0)
        place = {term: n for n, term in enumerate(chosen)}

        @F.arrow_udf("array<int>")
        def held(texts: pa.Array) -> pa.Array:
            return pa.array([[place[t] for t in terms(text) & place.keys()] for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))

        hits, labels_seen = zip(*sample.select(held("text"), "label").collect(), strict=True)
    finally:
        sample.unpersist()
    x = np.zeros((len(hits), len(chosen)), np.float32)
    for row, found in enumerate(hits):
        x[row, found] = 1
    votes = np.stack([x[:, n::voters].any(axis=1) for n in range(min(voters, len(chosen)))], axis=1).astype(np.float64)
    weights = fit_linear(x, fit_label_model(votes, min(max(float(np.mean(labels_seen)), 0.01), 0.5)).posterior(votes))
    return ToxicityModel(dict(zip(chosen, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1 in ``column``, higher for likelier toxic texts.

    Only the text is read, whole; null counts as empty. Rows are neither dropped nor merged, and
    all other columns stay; one named like ``column`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text or b"") for text in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return documents.withColumn(column, score("text"))
