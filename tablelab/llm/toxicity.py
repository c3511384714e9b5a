"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the passages that set toxic
documents apart, one on ordinary text.  A window of text that the toxic
dictionary compresses better than the ordinary one speaks for toxicity; how
many windows of a document do so, and by how many bytes, is calibrated to a
probability on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.samples import fold, labelled_texts
from tablelab.sources.tables import read_table

WORD = re.compile(r"\w+")
GRAM = 5
MIN_MATCH = 4
# The compressor starts no match in the last eight bytes, so windows are padded.
BEFORE, AFTER = b" " * 9, b" " * 40
GAINS = 8
CACHE = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the calibrated weights."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=12, chain_log=12, search_log=4, min_match=MIN_MATCH, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0, write_dict_id=0, write_checksum=0,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


class _Gains(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by window."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.matches = {model.toxic[i : i + MIN_MATCH] for i in range(len(model.toxic))}

    def __missing__(self, window: str) -> int:
        data = BEFORE[-1:] + window.encode("utf-8", "replace")
        gain = 0
        # Without a match in the toxic dictionary it can save nothing.
        if not self.matches.isdisjoint([data[i : i + MIN_MATCH] for i in range(len(data) - MIN_MATCH + 1)]):
            data = BEFORE[1:] + data + AFTER
            gain = len(self.ordinary.compress(data)) - len(self.toxic.compress(data))
        if len(self) >= CACHE:
            self.clear()
        self[window] = gain = min(max(gain, 0), GAINS)
        return gain

    def features(self, text: str | None) -> np.ndarray:
        """Windows with at least 1, 2, ... bytes saved: their numbers, their shares, and whether there are any."""
        windows = WORD.findall(text.lower()) if text else []
        counts = np.bincount([self[w] for w in windows], minlength=GAINS + 1) if windows else np.zeros(GAINS + 1)
        above = np.cumsum(counts[::-1])[::-1][1:].astype(float)
        return np.concatenate([np.log1p(above), above / max(1, len(windows)) * 10, above > 0])


def _grams(word: str) -> set[bytes]:
    data = b" " + word.encode("utf-8", "replace")
    return {data[i : i + GRAM] for i in range(max(1, len(data) - GRAM + 1))}


def _distinct_words(texts: Iterable[str]) -> list[set[str]]:
    return [set(WORD.findall(t.lower())) for t in texts]


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int = 4096, ordinary_size: int = 12_288) -> tuple[bytes, bytes]:
    """Train a dictionary on each side.

    Toxic documents are mostly ordinary text, so their dictionary is trained
    on the words that hold byte sequences found in at least 2 % of toxic
    documents and eight times as often as in ordinary ones.
    """
    known: dict[str, set[bytes]] = {}
    found = []
    for texts in (toxic, ordinary):
        counts: Counter[bytes] = Counter()
        for words in _distinct_words(texts):
            grams: set[bytes] = set()
            for w in words:
                if w not in known:
                    known[w] = _grams(w)
                grams |= known[w]
            counts.update(grams)
        found.append(counts)
    least = max(3, len(toxic) * 0.02)
    rate = len(ordinary) / max(1, len(toxic))
    telling = {g for g, n in found[0].items() if n >= least and n * rate > 8 * (found[1][g] + 1)}
    marked = [w for t in toxic for w in WORD.findall(t.lower()) if not telling.isdisjoint(known[w])]
    plain = [w for t in ordinary for w in WORD.findall(t.lower())][:300_000]

    def train(words: list[str], most: int) -> bytes:
        samples = [f" {w}".encode("utf-8", "replace") for w in words]
        content = b"".join(dict.fromkeys(samples))
        if len(content) <= most:
            return content or b" " * 8
        try:
            return zstandard.train_dictionary(most, samples).as_bytes()[-most:]
        except zstandard.ZstdError:  # too few samples for the trainer: the samples themselves serve
            return content[-most:]

    return train(marked, size), train(plain, ordinary_size)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - labels) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Train on two thirds of the labelled texts and calibrate on the rest."""
    trained, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    toxic, ordinary = train_dictionaries([t for t, y in trained if y == 1], [t for t, y in trained if y != 1])
    model = ToxicityModel(toxic, ordinary, ())
    gains = _Gains(model)
    labels = np.array([float(y == 1) for _, y in held])
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(toxic, ordinary, (*[0.0] * (3 * GAINS), -5.0))
    weights = fit_logistic(np.array([gains.features(t) for t, _ in held]), labels)
    return ToxicityModel(toxic, ordinary, tuple(weights.tolist()))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from all of its windows; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains, weights = _Gains(model), np.array(model.weights)
        for batch in batches:
            z = np.array([gains.features(t) @ weights[:-1] + weights[-1] for t in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)


def toxicity_model(documents: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many ordinary labelled documents."""
    return fit_toxicity(labelled_texts(documents, labels, "toxic", per_label=per_label))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns."""
    return documents.where(toxicity_score(model, F.col("text")) < threshold)


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds of three."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity_model(documents, labels.where(fold("doc_id", 3) != 1))
    scored = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
