"""Quality classifier learned from trusted positives and unlabelled text.

Only texts known to be good are labelled; everything else is an unlabelled mixture of
good and bad. The classifier minimises the non-negative unbiased risk: losses on
unlabelled texts count as negative, the share of good texts among them is taken off with
the help of the positives, and when that difference falls below zero the step is undone
instead of followed. The share itself is estimated first, from the score range in which
positives are most over-represented against the mixture.

Texts are described by the make-up of their characters and words, not by language,
source or id. Training takes at most ``SAMPLE`` positives and as many unlabelled texts,
the first by a hash of their ids; scoring covers every document in one pass.

Null and empty texts get a score like any other text. Without a trusted positive every
score is 0.5. Repeated rows are scored alike, and training sees one row of an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most positives, and most unlabelled texts, that training sees.
SAMPLE = 10_000
#: Words over which variety is measured, so that long texts don't seem repetitive for their length.
STRETCH = 1000
HIDDEN = 16
EPOCHS = 80
BATCH = 512

_KIND = np.full(256, 6)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:'\"-()?", b"#*$%&|<>!=+_~^@/\\{}[]`")):
    _KIND[list(_bytes)] = _kind


def describe(text: str | None) -> np.ndarray:
    """Length, character make-up and repetition of one text."""
    raw = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(_KIND, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=7)
    words = raw.split()
    n = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    return np.array(
        [
            np.log1p(len(words)),
            np.log1p((len(raw) - kinds[3]) / n),
            kinds[0] / max(1.0, kinds[0] + kinds[1]),
            *(kinds[2:] / max(1, len(raw))),
            again / n,
            sum(len(set(words[i : i + STRETCH])) for i in range(0, len(words), STRETCH)) / n,
            np.log1p(raw.count(b"\n") / n),
        ]
    )


@dataclass
class Model:
    """A one-layer network over standardised descriptions."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_forward(self.weights, self.standard(x))[1]))

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -5, 5)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = weights
    hidden = np.tanh(x @ w + b)
    return hidden, np.clip(hidden @ v + c[0], -30, 30)


def _slopes(weights: list[np.ndarray], x: np.ndarray, toward: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weights for a loss whose slope at each row's output is ``toward``."""
    hidden, _ = _forward(weights, x)
    back = np.outer(toward, weights[2]) * (1 - hidden**2)
    return [x.T @ back, back.sum(0), hidden.T @ toward, np.array([toward.sum()])]


def _fit(positive: np.ndarray, mixed: np.ndarray, prior: float | None, seed: int) -> list[np.ndarray]:
    """Weights by Adam; with no ``prior`` the plain classifier of positives against the mixture."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (positive.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = max(300, EPOCHS * len(mixed) // BATCH)
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), BATCH)]
        u = mixed[rng.integers(0, len(mixed), BATCH)]
        at_p, at_u = (1 / (1 + np.exp(-_forward(weights, x)[1])) for x in (p, u))
        share = 1.0 if prior is None else prior
        # slopes of the logistic loss: score - 1 for label 1, score for label 0
        as_good = _slopes(weights, p, share * (at_p - 1) / BATCH)
        as_bad = _slopes(weights, u, at_u / BATCH)
        if prior is not None:
            taken_off = _slopes(weights, p, -share * at_p / BATCH)
            as_bad = [a + b for a, b in zip(as_bad, taken_off)]
            loss_as_bad = lambda score: -np.log(1 - np.minimum(score, 1 - 1e-12)).mean()
            if loss_as_bad(at_u) < share * loss_as_bad(at_p):
                as_good, as_bad = [np.zeros_like(g) for g in as_good], [-g for g in as_bad]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, slope in enumerate(a + b for a, b in zip(as_good, as_bad)):
            slope = slope + 1e-4 * weights[i]
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.001 * (slope**2 - second[i])
            weights[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, mixed: np.ndarray) -> float:
    """Share of positives in the mixture, from scores of rows that the scorer was not fitted on.

    Above any threshold the mixture holds at least the share's part of the positives, so
    the ratio of the two tails bounds the share; the tightest bound, widened by its sampling error, wins.
    """
    thresholds = np.unique(np.concatenate([positive, mixed]))
    tail = lambda x: 1 - np.searchsorted(np.sort(x), thresholds) / len(x)
    p, u = tail(positive), tail(mixed)
    error = np.sqrt(np.log(40) / 2) * (len(positive) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((u + error) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / max(p[best], 1e-9), 0.01, 0.99))


def train(positive: np.ndarray, mixed: np.ndarray, seed: int = 7) -> Model | None:
    """The model for descriptions of trusted positives and of unlabelled texts; None without positives."""
    if not len(positive) or not len(mixed):
        return None
    model = Model(mixed.mean(0), mixed.std(0) + 1e-3, [], 0.5)
    p, u = model.standard(positive), model.standard(mixed)
    plain = _fit(p[::2], u[::2], None, seed)
    unseen = lambda x: _forward(plain, x[1::2] if len(x) > 1 else x)[1]
    model.prior = estimate_prior(unseen(p), unseen(u))
    model.weights = _fit(p, u, model.prior, seed)
    return model


def learn(docs: DataFrame, positives: DataFrame, id_column: str = "doc_id", sample: int = SAMPLE) -> Model | None:
    """Trains on ``docs(id, text)``, of which ``positives(id)`` names the trusted ones."""

    def chosen(ids: DataFrame, trusted: bool) -> DataFrame:
        first = ids.select(F.col(id_column).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(sample)
        return first.distinct().withColumn("trusted", F.lit(trusted))

    rows = chosen(positives, True).unionByName(chosen(docs, False))  # at most two samples of ids
    texts = docs.select(id_column, "text").join(F.broadcast(rows), F.col(id_column) == F.col("_id")).select("_id", "trusted", "text")
    one_each = texts.groupBy("_id", "trusted").agg(F.min("text").alias("text"))
    got = one_each.select("_id", "trusted", _described(F.col("text")).alias("x")).toPandas().sort_values(["trusted", "_id"])
    of = lambda trusted: np.array(got["x"][got["trusted"] == trusted].tolist())
    return train(of(True), of(False))


def _described(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([describe(t) for t in texts])

    return of(text)


def score(text: Column, model: Model | None) -> Column:
    """Chance that a text is good."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.array([describe(t) for t in texts]).reshape(len(texts), -1)))

    return of(text)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of the ids, whose labels training never sees."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def classify(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs(id, text, ...)`` with ``held_out``, ``score`` and ``predicted``, learned from ``labels(id, quality)``."""
    seen = ~held_out(id_column)
    model = learn(docs.where(seen), labels.where(seen & (F.col("quality") == 1)), id_column)
    return (
        docs.withColumn("held_out", held_out(id_column))
        .withColumn("score", score(F.col("text"), model))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
