"""Similar documents by the Jaccard index of their word n-grams.

Texts become sets of hashed five-word shingles; texts with equal sets are one
class member each, however many copies there are.  Sets that agree in a band
of MinHash values are compared value by value, and a pair is dropped as soon
as the posterior probability that it reaches the threshold falls below a
tolerance.  What is left joins sets into neighbourhoods, inside which every
pair is verified on the shingles themselves.

Large groups are cut into blocks, and each pair of blocks is one bounded
piece of work, so no group has to fit into a task.  A piece returns one row
for each member (its number of links and one member it belongs with), never
one for each pair.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.llm.storage import written
from tablelab.sources.tables import read_table

WORD = re.compile(r"\w+")
HASHES, BANDS, ROWS = 128, 20, 5
STEP = 16
BLOCK = 400
CACHE = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Sorted, distinct 32-bit hashes of the word n-grams of a text."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}

    def _hash(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHE:
                self.known.clear()
            found = self.known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, text: str | None) -> np.ndarray:
        """A text under ``words`` words is one shingle, one without a word is its own; blank texts have none."""
        words = WORD.findall(text.lower()) if text else []
        if not words:
            words = [text.strip()] if text and text.strip() else []
        hashes = np.fromiter(map(self._hash, words), np.uint64, len(words))
        if not len(hashes):
            return np.zeros(0, np.uint32)
        size = min(self.words, len(hashes))
        total = np.zeros(len(hashes) - size + 1, np.uint64)
        for k in range(size):
            total = (total + hashes[k : len(hashes) - size + 1 + k]) * MIX
            total ^= total >> np.uint64(29)
        return np.unique((total >> np.uint64(32)).astype(np.uint32))


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(3)
    return random.integers(1 << 20, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def sketches(documents: DataFrame, key: str, words: int) -> DataFrame:
    """Per document: key, a 128-bit hash of its shingle set (null without shingles), MinHash values and band hashes."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, (a, b) = Shingles(words), _permutations()
        for batch in batches:
            sets, values, bands = [], [], []
            for text in batch["text"]:
                found = shingles.of(text)
                if not len(found):
                    sets.append(None), values.append(None), bands.append(None)
                    continue
                least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
                for at in range(0, len(found), 512):
                    part = found[at : at + 512, None] * a
                    part += b
                    np.minimum(least, part.min(axis=0), out=least)
                sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                values.append((least >> np.uint32(8)).astype(np.uint16).tobytes())
                rows = least[: BANDS * ROWS].reshape(BANDS, ROWS)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) >> 1 for i, r in enumerate(rows)])
            yield pd.DataFrame({"key": batch["key"], "set": sets, "minhash": values, "bands": bands})

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), "text").mapInPandas(sketch, f"key {kind}, set binary, minhash binary, bands array<bigint>")


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal values after 16, 32, ... comparisons at which a pair still has a chance.

    The similarity has a uniform prior, so after ``m`` of ``n`` matches its
    posterior is proportional to ``s^m (1-s)^(n-m)``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(s) + (n - m) * np.log(1 - s)
            chance = np.exp(logs - logs.max())
            if chance[s >= threshold].sum() / chance.sum() >= tolerance:
                out.append(m)
                break
    return out


def in_blocks(rows: DataFrame, group: str, size: Column, member: str) -> DataFrame:
    """Cut groups into blocks of about ``BLOCK`` members and repeat rows for every pair of blocks.

    Adds ``cell`` (one pair of blocks of one group), ``block``, and
    ``alone`` for a block that meets itself.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("alone", F.col("other") == F.col("block"))
        .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .drop("other")
    )


def by_cell(work: Callable[[pd.DataFrame], pd.DataFrame], rows_at_once: int = 4000) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Feed rows sorted by ``cell`` to ``work`` in pieces that hold whole cells."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= rows_at_once:
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
                if whole:
                    yield work(rows.iloc[:whole])
                held = [rows.iloc[whole:]]
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least index connected with each of ``n`` rows by the pairs."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs inside cells, by distance; of two blocks only the pairs across."""
    cell, block, alone = (rows[c].to_numpy() for c in ("cell", "block", "alone"))
    for apart in range(1, len(rows)):
        left = np.flatnonzero(cell[apart:] == cell[:-apart])
        if not len(left):
            return
        yield (both := left[alone[left] | (block[left] != block[left + apart])]), both + apart


def candidate_edges(sets: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Edges between sets that share a band and pass the comparison of their MinHash values."""
    least = least_matches(threshold, tolerance)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(rows["minhash"]), np.uint16).reshape(len(rows), HASHES)
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for a, b in _pairs(rows):
            matches = np.zeros(len(a), int)
            for k, fewest in enumerate(least):
                part = slice(k * STEP, (k + 1) * STEP)
                matches += (values[a, part] == values[b, part]).sum(axis=1)
                keep = matches >= fewest
                a, b, matches = a[keep], b[keep], matches[keep]
            left.append(a), right.append(b)
        root = _roots(len(rows), np.concatenate(left), np.concatenate(right))
        joined = root != np.arange(len(rows))
        names = rows["set"].to_numpy()
        return pd.DataFrame({"a": names[joined], "b": names[root[joined]]})

    banded = sets.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = in_blocks(banded.join(shared, "band"), "band", F.col("size"), "set").select("set", "cell", "block", "alone")
    rows = rows.join(sets.select("set", "minhash"), "set").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(by_cell(compare), "a binary, b binary")


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per set and cell: documents linked by exact similarity, and one set of the same class."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
        cells = rows["cell"].to_numpy()
        ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(rows))
        copies, block, alone = (rows[c].to_numpy() for c in ("copies", "block", "alone"))
        start = 0
        for end in ends:
            found = [np.frombuffer(x, np.uint32) for x in rows["shingles"].iloc[start:end]]
            sizes = np.array([len(x) for x in found])
            codes = np.unique(np.concatenate(found), return_inverse=True)[1]
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(codes.max() + 1, np.int32)
            left, right = [np.zeros(0, int)], [np.zeros(0, int)]
            for i in range(end - start - 1):
                own = codes[offsets[i] : offsets[i + 1]]
                marked[own] = 1
                common = np.add.reduceat(marked[codes[offsets[i + 1] :]], offsets[i + 1 : -1] - offsets[i + 1])
                marked[own] = 0
                near = common >= threshold * (sizes[i] + sizes[i + 1 :] - common) - 1e-9
                near &= alone[start + i] | (block[start + i] != block[start + i + 1 : end])
                at = np.flatnonzero(near) + i + 1
                left.append(np.full(len(at), i)), right.append(at)
            a, b = np.concatenate(left) + start, np.concatenate(right) + start
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots[start:end] = _roots(end - start, a - start, b - start) + start
            start = end
        names = rows["set"].to_numpy()
        return pd.DataFrame({"set": names, "links": links, "root": names[roots]})

    return members.mapInPandas(by_cell(verify, 1000), "set binary, links bigint, root binary")


def join_similar(documents: DataFrame, *, key: str = "doc_id", words: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """One row per document: its key, the class it belongs to and its number of links.

    A link is another document whose set of ``words``-word shingles has a
    Jaccard index of at least ``threshold``; equal texts are linked too.
    ``class_id`` is the least key among all documents that links connect,
    ``n_links`` counts the linked documents.  Null and blank texts have no
    links and are classes of their own.  Repeated rows are documents of their
    own; null keys are kept, and take no part in choosing ``class_id``.
    """
    sketched = written(sketches(documents, key, words), "sketches")
    present = sketched.where("set is not null")
    near = connected_components(candidate_edges(present.drop("key").dropDuplicates(["set"]), threshold, tolerance))
    near = near.join(near.groupBy("root").agg(F.count(F.lit(1)).alias("size")), "root")

    kind = documents.schema[key].dataType.simpleString()

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            found = [shingles.of(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"set": [xxhash.xxh3_128_digest(x) for x in found], "shingles": found})

    totals = present.groupBy("set").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"))
    grouped = near.join(totals, F.col("node") == F.col("set")).select("set", "root", "size", "copies", "first")
    wanted = grouped.select(F.col("first").alias("wanted")).distinct()
    texts = documents.select(F.col(key).alias("key"), "text").join(wanted, F.col("key").eqNullSafe(F.col("wanted")), "left_semi")
    shingled = texts.select("text").mapInPandas(shingle, "set binary, shingles binary").dropDuplicates(["set"])
    members = in_blocks(grouped.join(shingled, "set"), "root", F.col("size"), "set").select("set", "shingles", "copies", "cell", "block", "alone")
    checked = written(verified_links(members.repartition("cell").sortWithinPartitions("cell"), threshold), "links")

    links = checked.groupBy("set").agg(F.sum("links").alias("links"))
    classes = connected_components(checked.select(F.col("set").alias("a"), F.col("root").alias("b")))
    described = totals.join(links, "set", "left").join(classes, F.col("set") == F.col("node"), "left").select(
        "set", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "set").alias("class")
    )
    firsts = described.groupBy("class").agg(F.min("first").alias("class_id"))
    described = described.join(firsts, "class").select("set", "class_id", "n_links")
    return sketched.select("key", "set").join(described, "set", "left").select(
        F.col("key").cast(kind).alias(key),
        F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_class(documents: DataFrame, joined: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Drop every document whose class is named after another one, and repeats of a row that stays.

    Documents without a key are kept.
    """
    dropped = joined.where(F.col("class_id") != F.col(key)).select(key).distinct()
    kept = documents.join(dropped, key, "left_anti").select(documents.columns)
    repeated = joined.groupBy(key).count().where(F.col("count") > 1).select(key)
    once = kept.join(repeated, key, "left_anti").select(documents.columns)
    return once.unionByName(kept.join(repeated, key, "left_semi").select(documents.columns).dropDuplicates([key, "text"]))


def similar_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document at a similarity of 0.8 on five-word shingles."""
    return join_similar(read_table(spark, root, "documents"))
