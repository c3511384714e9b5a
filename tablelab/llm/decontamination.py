"""Find benchmark items inside training documents.

Test items are kept in a BM25 index whose weights are divided by the item's
score against itself, so an item found whole scores 1 whatever its length.
Every passage of every document is a query.  Block-max WAND skips the blocks
of items whose best possible score stays below the threshold; what is
retrieved is verified on the words: question and answer must both overlap.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

WORD = re.compile(r"\w+")
BLOCK = 16
LIGHT = 0.4
K1, B = 1.2, 0.75
ITEMS_AT_ONCE = 20_000


def _shingles(words: list[str], size: int = 5) -> set[tuple[str, ...]]:
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Words of the question and of the answer: the answer is the last line or sentence of at least five words."""
    parts = [WORD.findall(p) for p in re.split(r"[.!?:]\s+|\n", text.lower())]
    answer: list[str] = []
    while parts and len(answer) < 5:
        answer = parts.pop() + answer
    question = [w for p in parts for w in p]
    return (question, answer) if question else (answer, [])


class ItemIndex:
    """BM25 postings of test items in blocks, with the best weight of every block."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        items = [(i, t) for i, t in items if t and WORD.search(t)]
        self.names = [i for i, _ in items]
        self.parts = [tuple(_shingles(p) for p in split_item(t)) for _, t in items]
        counts = [Counter(WORD.findall(t.lower())) for _, t in items]
        self.lengths = np.array([sum(c.values()) for c in counts] or [0])
        mean = self.lengths.mean() or 1.0
        frequency = Counter(w for c in counts for w in c)
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * self.lengths[item] / mean)
            weights = {w: np.log(1 + (len(items) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in c.items()}
            whole = sum(weights.values())
            for w, x in weights.items():
                postings[w].append((item, x / whole))
        self.terms: dict[str, tuple[float, dict[int, float], dict[int, list[tuple[int, float]]]]] = {}
        for w, found in postings.items():
            blocks: dict[int, list[tuple[int, float]]] = defaultdict(list)
            for item, x in found:
                blocks[item // BLOCK].append((item, x))
            best = {b: max(x for _, x in rows) for b, rows in blocks.items()}
            self.terms[w] = (max(best.values()), best, dict(blocks))
        # Frequent words that add up to at most LIGHT in any item: a match needs the rest from other words.
        light = np.zeros(len(items) or 1)
        self.heavy = {w: t[0] for w, t in self.terms.items()}
        for w, _ in frequency.most_common():
            at, x = zip(*postings[w], strict=True)
            light[list(at)] += x
            if light.max() > LIGHT:
                break
            self.heavy[w] = 0.0

    def search(self, words: set[str], threshold: float) -> list[int]:
        """All items that score at least ``threshold`` for a passage with these words."""
        rare = [w for w in words if self.heavy[w]]
        if sum(self.heavy[w] for w in rare) < threshold - LIGHT:
            return []
        bounds: dict[int, float] = defaultdict(float)
        for w in rare:
            for block, x in self.terms[w][1].items():
                bounds[block] += x
        found = []
        for block, bound in bounds.items():
            if bound < threshold - LIGHT:
                continue
            scores: dict[int, float] = defaultdict(float)
            for w in words:
                for item, x in self.terms[w][2].get(block, ()):
                    scores[item] += x
            found += [item for item, x in scores.items() if x >= threshold]
        return found

    def matches(self, text: str | None, threshold: float, overlap: float) -> list[object]:
        """Items whose question and answer both occur in the text."""
        if not text or not self.names:
            return []
        words = WORD.findall(text.lower())
        bounds = np.fromiter((self.heavy.get(w, 0.0) for w in words), float, len(words))
        # A passage spans the longest item twice and starts every item length, so each item lies whole in one.
        stride = max(8, int(self.lengths.max()))
        sums = np.concatenate([[0.0], np.cumsum(bounds)])
        found: set[int] = set()
        for start in range(0, max(1, len(words) - stride), stride):
            end = min(len(words), start + 2 * stride)
            if sums[end] - sums[start] < threshold - LIGHT:
                continue
            passage = words[start:end]
            near = set(self.search({w for w in passage if w in self.terms}, threshold)) - found
            if near:
                sizes = {min(5, len(next(iter(p)))) for i in near for p in self.parts[i] if p}
                present = set().union(*(_shingles(passage, n) for n in sizes))
                found |= {i for i in near if all(len(p & present) >= overlap * len(p) for p in self.parts[i])}
        return sorted(self.names[i] for i in found)


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items: ``key`` and ``items``, the ids found.

    An item is found where a passage reaches ``threshold`` of the item's own
    BM25 score and holds ``overlap`` of the five-word shingles of its question
    and of its answer.  Items come to the driver ``ITEMS_AT_ONCE`` at a time,
    and each such set is searched for in all documents, so a benchmark of any
    size is covered.  Null and empty texts and items match nothing; repeated
    rows give repeated results.
    """
    numbered = benchmark.select("item_id", "text").where(F.length("text") > 0)
    total = numbered.count()
    sets = max(1, -(-total // ITEMS_AT_ONCE))
    results = None
    for part in range(sets):
        index = ItemIndex([tuple(r) for r in numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == part).collect()])
        shared = documents.sparkSession.sparkContext.broadcast(index)

        @F.pandas_udf(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
        def items(texts: pd.Series) -> pd.Series:
            return pd.Series([shared.value.matches(t, threshold, overlap) for t in texts], dtype=object)

        found = documents.select(key, items("text").alias("items")).where(F.size("items") > 0)
        results = found if results is None else results.unionByName(found)
    return results


def drop_leaks(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Documents without benchmark items, with all their columns; rows with a null key are kept."""
    leaks = find_leaks(documents, benchmark, key=key).select(key).distinct()
    return documents.join(leaks, key, "left_anti").select(documents.columns)


def benchmark_leaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds benchmark items, with their ids."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
