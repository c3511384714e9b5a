"""Language of a text by sparse multinomial logistic regression.

Features are hashed character n-grams (one to three characters, lower case,
words only) weighted by TF-IDF.  The weights are trained with
follow-the-regularised-leader under an elastic-net penalty, which leaves most
of them at zero, and a temperature fitted on texts kept back from training
turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.samples import fold, labelled_texts
from tablelab.sources.tables import read_table

BITS = 15
SIZE = 1 << BITS
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def slots(text: str | None) -> np.ndarray:
    """Hash slots of all n-grams of a text, one entry for each occurrence; empty without a letter."""
    words = NO_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, words)):  # fractions and numerals are word characters, but no letters
        return np.zeros(0, np.uint32)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (c[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (c[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
    return np.concatenate([one, two, three]) >> np.uint32(32 - BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, IDF-scaled weights (slot x language), intercepts and temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        z = (self.weights[found].mean(axis=0) + self.intercepts) / self.temperature
        p = np.exp(z - z.max())
        return p / p.sum()


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts, over the whole table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(SIZE, bool)
                present[slots(text)] = True
                seen += present
                rows += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.append(used, -1), "texts": np.append(seen[used], rows)})

    counts = documents.select("text").mapInPandas(count, "slot int, texts bigint").groupBy("slot").agg(F.sum("texts").alias("texts")).collect()
    seen, rows = np.zeros(SIZE), 0
    for slot, texts in counts:  # one row per slot at most
        if slot < 0:
            rows = texts
        else:
            seen[slot] = texts
    return seen, rows


def train(rows: list[tuple[str, str]], idf: np.ndarray, *, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 2, scale: float = 30.0) -> LanguageModel:
    """Fit on labelled texts in their given order; every fifth text only sets the temperature."""
    languages = tuple(sorted({y for _, y in rows}))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((SIZE, 1), np.float32), np.zeros(1), 1.0)
    code = {y: i for i, y in enumerate(languages)}
    examples = []
    for text, y in rows:
        found = slots(text)
        if len(found):
            used, counts = np.unique(found, return_counts=True)
            examples.append((np.append(used, SIZE), np.append(counts / len(found) * idf[used] * scale, 1.0), code[y]))
    order = np.random.default_rng(7).permutation(len(examples))
    kept, fitted = order[::5], [i for k, i in enumerate(order) if k % 5]
    z, n = np.zeros((SIZE + 1, len(languages))), np.zeros((SIZE + 1, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs = z[at]
        shrunk = np.where(np.abs(zs) <= l1, 0.0, zs - np.sign(zs) * l1)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    def softmax(v: np.ndarray) -> np.ndarray:
        e = np.exp(v - v.max())
        return e / e.sum()

    for _ in range(epochs):
        for i in fitted:
            at, x, y = examples[i]
            w = weights(at)
            error = softmax(x @ w)
            error[y] -= 1
            gradient = x[:, None] * error
            squares = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    w = weights(slice(None))
    scores = [(examples[i][1] @ w[examples[i][0]], examples[i][2]) for i in kept]

    def loss(temperature: float) -> float:
        return -sum(np.log(softmax(v / temperature)[y] + 1e-12) for v, y in scores)

    temperature = min(np.geomspace(0.1, 10, 41), key=loss) if scores else 1.0
    return LanguageModel(languages, (w[:SIZE] * idf[:, None] * scale).astype(np.float32), w[SIZE], float(temperature))


def language_model(documents: DataFrame, *, per_language: int = 1000) -> LanguageModel:
    """Fit on the documents that name a language.

    Document frequencies cover all of them; the weights are fitted on at most
    ``per_language`` texts of each language.
    """
    named = documents.where(F.col("lang").isNotNull())
    seen, rows = document_frequencies(named)
    idf = np.log((1 + rows) / (1 + seen)) + 1
    return train(labelled_texts(named, named, "lang", per_label=per_language), idf)


def detect_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text; ``und`` with score 0 if it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value in batch:
                found = slots(value)
                p = model.probabilities(found) if len(found) else None
                out.append((UNKNOWN, 0.0) if p is None else (model.languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return detect(text)


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three folds of four."""
    documents = read_table(spark, root, "documents")
    model = language_model(documents.where(fold("doc_id", 4) != 2))
    found = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), detect_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
