"""Text quality by random-indexing word vectors and a small neural network.

Every token slot has a fixed sparse random index vector.  The vector of a
slot is the sum of the index vectors of its neighbours over the whole corpus,
so tokens used alike get alike vectors.  A document is the mean of its
tokens' vectors and indexes, a two-layer network scores it, and a temperature
fitted on documents kept back from training turns scores into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.samples import fold, labelled_texts
from tablelab.sources.tables import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
SLOTS = 1 << 13
WIDTH = 32
# Slots of their own: a token like the one before it, and a word in capitals.
SAME, CAPITALS, FIRST = 0, 1, 2
CACHE = 500_000


class _Slots(dict):
    """Slot of a token, by its spelling."""

    def __missing__(self, token: str) -> int:
        if len(token) > 1 and token.isupper():
            slot = CAPITALS
        else:
            slot = FIRST + zlib.crc32(token.lower().encode("utf-8", "replace")) % (SLOTS - FIRST)
        if len(self) >= CACHE:
            self.clear()
        self[token] = slot
        return slot

    def of(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall(text) if text else []
        found = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if len(found) > 1:
            found[1:][found[1:] == found[:-1]] = SAME
        return found


def index_vectors() -> np.ndarray:
    """Sparse random vectors of zeros and a few plus and minus ones, the same in every run."""
    random = np.random.default_rng(20)
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    for sign in (1, -1, 1, -1):
        vectors[np.arange(SLOTS), random.integers(0, WIDTH, SLOTS)] += sign
    return vectors


def context_vectors(documents: DataFrame, reach: int = 2) -> np.ndarray:
    """Sum of the neighbours' index vectors for every slot, over all texts, scaled to unit length."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, index = _Slots(), index_vectors()
        total, pending, size = np.zeros((SLOTS, WIDTH)), [], 0

        def add(tokens: np.ndarray) -> None:
            rows = index[tokens]
            around = np.zeros_like(rows)
            for k in range(1, reach + 1):
                around[k:] += rows[:-k]
                around[:-k] += rows[k:]
            for j in range(WIDTH):
                total[:, j] += np.bincount(tokens, weights=around[:, j], minlength=SLOTS)

        for batch in batches:
            for text in batch["text"]:
                found = slots.of(text)
                pending.append(found)
                size += len(found)
                if size > 200_000:
                    add(np.concatenate(pending))
                    pending, size = [], 0
        if size:
            add(np.concatenate(pending))
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        if len(used):  # an empty column of arrays has no type
            yield pd.DataFrame({"slot": used, "sums": list(total[used])})

    parts = documents.select("text").mapInPandas(partial, "slot int, sums array<double>")
    rows = parts.groupBy("slot").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(WIDTH)]).alias("sums")).collect()
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    for slot, sums in rows:  # one row per slot at most
        vectors[slot] = sums
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Token vectors, input scaling, both layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def pool(self, tokens: np.ndarray) -> np.ndarray:
        """Mean token vector, and the shares of repeats and capitals; zeros without tokens."""
        if not len(tokens):
            return np.zeros(self.vectors.shape[1] + 3)
        marks = [(tokens == SAME).mean(), (tokens == CAPITALS).mean(), np.log1p(len(tokens)) / 10]
        return np.concatenate([self.vectors[tokens].mean(axis=0), marks])

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        x = np.hstack([(pooled - self.mean) / self.spread, np.ones((len(pooled), 1))])
        hidden = np.hstack([np.maximum(x @ self.first, 0), np.ones((len(x), 1))])
        return hidden @ self.second / self.temperature


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(rows: list[tuple[str, int]], vectors: np.ndarray, *, hidden: int = 24, epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Fit the network by Adam on four fifths of the texts, the temperature on the rest."""
    random, slots = np.random.default_rng(5), _Slots()
    inputs = vectors.shape[1] + 3
    blank = QualityModel(vectors, np.zeros(inputs), np.ones(inputs), np.zeros((inputs + 1, 1)), np.zeros(2), 1.0)
    if not rows:
        return blank
    pooled = np.array([blank.pool(slots.of(t)) for t, _ in rows])
    labels = np.array([float(y == 1) for _, y in rows])
    mean, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    x = np.hstack([(pooled - mean) / spread, np.ones((len(pooled), 1))])
    order = random.permutation(len(x))
    kept, fitted = order[::5], np.array([i for k, i in enumerate(order) if k % 5], dtype=int)
    layers = [random.normal(0, (2 / (inputs + 1)) ** 0.5, (inputs + 1, hidden)), random.normal(0, 0.1, hidden + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(random.permutation(fitted), max(1, len(fitted) // 64)):
            if not len(at):
                continue
            step += 1
            active = np.maximum(x[at] @ layers[0], 0)
            outer = np.hstack([active, np.ones((len(at), 1))])
            error = (_sigmoid(outer @ layers[1]) - labels[at]) / len(at)
            back = (error[:, None] * layers[1][:-1]) * (active > 0)
            for w, m, g in zip(layers, moments, (x[at].T @ back, outer.T @ error), strict=True):
                g = g + decay * w
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g**2
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, spread, layers[0], layers[1], 1.0)
    z, y = model.scores(pooled[kept]), labels[kept]

    def loss(t: float) -> float:
        p = np.clip(_sigmoid(z / t), 1e-9, 1 - 1e-9)
        return -float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())

    return QualityModel(vectors, mean, spread, *layers, float(min(np.geomspace(0.2, 20, 41), key=loss)))


def quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 3000) -> QualityModel:
    """Word vectors from all documents; the network from at most ``per_label`` texts of each label."""
    return train(labelled_texts(documents, labels, "quality", per_label=per_label), context_vectors(documents))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts get that of a text without tokens."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = _Slots()
        for batch in batches:
            pooled = np.array([model.pool(slots.of(t)) for t in batch]).reshape(len(batch), -1)
            yield pd.Series(_sigmoid(model.scores(pooled)) if len(batch) else [], dtype=float)

    return score(text)


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds of five."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality_model(documents, labels.where(fold("doc_id", 5) != 0))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
