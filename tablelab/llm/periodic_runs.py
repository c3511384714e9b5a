"""Find stretches of text that repeat themselves, and keep one period of each.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are identical) that holds at least ``periods`` periods and that no
neighbouring word extends.  Its last two periods are a square: two equal
neighbouring halves whose next words differ.  In the suffix array of the
text, the starts of such halves lie in one LCP interval whose depth is the
length of a half, on different sides of a split.  So for every split the
suffixes of the smaller side look up, in the inverse array, whether the
suffix ``depth`` words further or ``depth`` words back lies on the other
side.  Squares found this way are rotated to the left as far as they go,
which gives the runs.

Many texts share one suffix array: words are numbered anew for each text, so
nothing matches across texts.  All steps are NumPy operations on the whole
array, and work grows with n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 17
CHECKS_AT_ONCE = 1 << 21
FOUND = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse and the LCP of neighbours, by prefix doubling.

    ``words`` are numbers from 0.  Each pass sorts only the suffixes that
    still share their rank with another one.  ``lcp[k]`` belongs to the
    suffixes at ``k - 1`` and ``k``, ``lcp[0]`` is 0.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.empty(n, bool)
    fresh[:1] = True
    np.not_equal(words[order[1:]], words[order[:-1]], out=fresh[1:])
    starts = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = starts, -1
    levels, step = [rank.copy()], 1
    # A place is settled once its rank is unique.
    open_places = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(open_places):
        suffixes = order[open_places]
        next_rank = rank[np.minimum(suffixes + step, n)]
        group = starts[open_places]
        sorting = np.argsort(group * (n + 1) + next_rank + 1)
        suffixes, next_rank = suffixes[sorting], next_rank[sorting]
        order[open_places] = suffixes
        new = np.ones(len(open_places), bool)
        new[1:] = (group[1:] != group[:-1]) | (next_rank[1:] != next_rank[:-1])
        starts[open_places] = np.maximum.accumulate(np.where(new, open_places, 0))
        rank[suffixes] = starts[open_places]
        levels.append(rank.copy())
        step *= 2
        open_places = open_places[~(new & np.append(new[1:], True))]
    # Equal ranks at a level mean that so many words are equal.
    lcp = np.zeros(n, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right, shared = order[at - 1], order[at], np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(left + shared, n)] == levels[level][np.minimum(right + shared, n)]
        shared += same << level
    lcp[at] = shared
    return order, rank[:n], lcp


def _next_at_most(values: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """For each place, the next one whose value is at most (``strict``: below) its own; the end counts as -1."""
    size = 1 << int(len(values)).bit_length()
    tree = [np.full(size, -1, np.int64)]
    tree[0][: len(values)] = values
    while len(tree[-1]) > 1:
        tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
    limit = values[at] - strict
    node, height = at.copy(), np.zeros(len(at), np.int64)
    climbing = np.arange(len(at))
    for level, least in enumerate(tree[:-1]):
        here = node[climbing]
        found = (here % 2 == 0) & (least[here | 1] <= limit[climbing])
        node[climbing] = np.where(found, here | 1, here >> 1)
        height[climbing[found]] = level
        climbing = climbing[~found]
    for level in range(len(tree) - 2, 0, -1):
        down = np.flatnonzero(height == level)
        left = node[down] * 2
        node[down] = left + (tree[level - 1][left] > limit[down])
        height[down] = level - 1
    return node


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose halves are followed by different words."""
    order, place, lcp = suffix_array(words)
    n = len(words)
    split = np.flatnonzero(lcp)
    if not len(split):
        return split, split
    low = n - _next_at_most(np.append(lcp[::-1], -1), n - 1 - split, strict=True) - 1
    high = _next_at_most(lcp, split, strict=False)
    depth = lcp[split]
    left_smaller = split - low <= high - split
    begin, end = np.where(left_smaller, low, split), np.where(left_smaller, split, high)
    other_begin, other_end = np.where(left_smaller, split, low), np.where(left_smaller, high, split)
    starts, halves = [], []
    sizes = np.cumsum(end - begin)
    cuts = np.searchsorted(sizes, np.arange(CHECKS_AT_ONCE, sizes[-1] + CHECKS_AT_ONCE, CHECKS_AT_ONCE), side="left") + 1
    for a, b in zip(np.append(0, cuts[:-1]), cuts, strict=True):
        part = slice(a, min(b, len(split)))
        size = (end - begin)[part]
        if not len(size):
            continue
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        suffix = order[np.repeat(begin[part], size) + within]
        half = np.repeat(depth[part], size)
        lo, hi = np.repeat(other_begin[part], size), np.repeat(other_end[part], size)
        for partner, start in ((suffix + half, suffix), (suffix - half, suffix - half)):
            known = (partner >= 0) & (partner < n)
            where = place[np.where(known, partner, 0)]
            hit = known & (where >= lo) & (where < hi)
            starts.append(start[hit])
            halves.append(half[hit])
    return np.concatenate(starts), np.concatenate(halves)


def _leftmost(words: np.ndarray, start: int, half: int) -> int:
    """How far a square rotates to the left: compare ever longer blocks."""
    block = 64
    while start:
        begin = max(0, start - block)
        differ = np.flatnonzero(words[begin:start] != words[begin + half : start + half])
        if len(differ):
            return begin + int(differ[-1]) + 1
        start, block = begin, block * 4
    return 0


def find_runs(words: np.ndarray, min_length: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period; ``periods`` is 2 at least."""
    start, half = branching_squares(words)
    least = np.maximum(min_length, periods * half) - 2 * half
    for back in range(1, 5):  # most squares are no part of a run and end here
        before = np.maximum(start - back, 0)
        stays = (least < back) | ((start >= back) & (words[before] == words[before + half]))
        start, half, least = start[stays], half[stays], least[stays]
    runs: list[tuple[int, int, int]] = []
    known: list[tuple[int, int]] = []
    last = -1
    for end, q in sorted(zip((start + 2 * half).tolist(), half.tolist(), strict=True)):
        if end != last:
            last, known = end, []
        # Two or more periods of a known run are a square as well.
        if any(q % p == 0 and end - 2 * q >= first for first, p in known):
            continue
        first = _leftmost(words, end - 2 * q, q)
        known.append((first, q))
        if end - first >= max(min_length, periods * q):
            runs.append((first, end - first, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _of_texts(texts: list[list[bytes]], min_length: int, periods: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs of every text, and its words without the repeats."""
    numbers: list[int] = []
    offsets = [0]
    used = 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers += [seen.setdefault(word, used + len(seen)) for word in words]
        used += len(seen)
        offsets.append(len(numbers))
    runs = find_runs(np.array(numbers, np.int64), min_length, periods) if numbers else []
    at = 0
    for words, begin, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        own = []
        while at < len(runs) and runs[at][0] < end:
            own.append((runs[at][0] - begin, *runs[at][1:]))
            at += 1
        if own:
            keep = np.ones(len(words), bool)
            for start, length, period in own:
                keep[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        yield own, b" ".join(words).decode()


def periodic_runs(text: Column, min_length: int = 6, periods: int = 4) -> Column:
    """Runs of a text (word number from 0, length, period) and ``collapsed``, the text with one period of each.

    Words are separated by ASCII white space and joined by one space.  A null
    text has no words.
    """

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple[list[tuple[int, int, int]], str]] = []
            pending: list[list[bytes]] = []
            size = 0
            for value in batch:
                pending.append(value.encode().split() if value else [])
                size += len(pending[-1])
                if size >= WORDS_AT_ONCE:
                    rows += _of_texts(pending, min_length, periods)
                    pending, size = [], 0
            rows += _of_texts(pending, min_length, periods)
            yield pd.DataFrame({
                "runs": [[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs, _ in rows],
                "collapsed": [text for _, text in rows],
            })

    return found(text)


def run_report(documents: DataFrame, *, key: str = "doc_id", min_length: int = 6, periods: int = 4) -> DataFrame:
    """Per document: its number of runs, its longest run, and hashes of all runs and of the collapsed text.

    Ties for the longest run go to the least start, then period.  Documents
    without a run have nulls there; repeated rows are reported each.
    """
    found = documents.select(key, periodic_runs(F.col("text"), min_length, periods).alias("found")).select(key, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
