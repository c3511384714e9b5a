"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns may be kept, deleted, given
another role, or filled in with an empty text.  The edits form a lattice: a
node says how many turns are used up and what the last turn put out was.  Two
searches by Dijkstra's method, one from each end, meet in it.  They go on until
no crossing of the same cost can be left; among those crossings the least
audit (the edits' initials in order) wins.

Two different ways of equal cost to one node never have audits of which one
begins with the other, as that would take further edits at no cost.  The least
audit up to a node is therefore part of the least audit through it, and a long
conversation can be searched in stretches whose results are joined by the state
between them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
STRETCH = 256
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# The last turn put out: none yet, or one by system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NONE, ASSISTANT)
# The state after a user or assistant turn that may follow each state, and the states before it.
FOLLOWING = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
BEFORE = {USER: (NONE, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}

Label = tuple[int, str]
Node = tuple[int, int]
# Role initial and fault of a turn.
Turn = tuple[str, str]


def _edits(turn: Turn, state: int) -> list[tuple[int, str, int]]:
    """Edits that use up a turn after ``state``: cost, initial and new state."""
    initial, fault = turn
    edits = [(DELETE, "D", state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        edits.append((REROLE + extra, "R", FOLLOWING[state]))
        if initial == "s" and state == NONE:
            edits.append((extra, "K", SYSTEM))
        elif {"u": USER, "a": ASSISTANT}.get(initial) == FOLLOWING[state]:
            edits.append((extra, "K", FOLLOWING[state]))
    return edits


def cheapest_edits(turns: list[Turn], start: int = NONE, ends: tuple[int, ...] = ENDS) -> Label | None:
    """Least cost, and least audit of that cost, from ``start`` to one of the states ``ends``."""
    n = len(turns)

    def onward(node: Node) -> Iterator[tuple[int, str, Node]]:
        at, state = node
        yield INSERT, "I", (at, FOLLOWING[state])
        if at < n:
            for cost, letter, after in _edits(turns[at], state):
                yield cost, letter, (at + 1, after)

    def backward(node: Node) -> Iterator[tuple[int, str, Node]]:
        at, state = node
        for before in BEFORE.get(state, ()):
            yield INSERT, "I", (at, before)
        if at:
            for before in range(4):
                for cost, letter, after in _edits(turns[at - 1], before):
                    if after == state:
                        yield cost, letter, (at - 1, before)

    # Of nodes of equal cost the one nearer to its own end comes first, so that all ways to a node are known when it is settled.
    heaps = [[(0, 0, "", (0, start))], [(0, 0, "", (n, end)) for end in ends]]
    settled: list[dict[Node, Label]] = [{}, {}]
    best: Label | None = (0, "") if not n and start in ends else None
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][:2] <= heaps[1][0][:2] else 1
        cost, steps, audit, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = (cost, audit)
        for more, letter, other in (backward if side else onward)(node):
            longer = letter + audit if side else audit + letter
            if other not in settled[side]:
                heapq.heappush(heaps[side], (cost + more, steps + (other[0] != node[0]), longer, other))
            met = settled[1 - side].get(other)
            if met:
                crossing = (cost + more + met[0], met[1] + longer if side else longer + met[1])
                best = crossing if best is None else min(best, crossing)
    return best


def repair_audit(turns: list[Turn]) -> Label:
    """Least cost and audit for a whole conversation; a long one is searched in stretches."""
    ways: dict[int, Label] = {NONE: (0, "")}
    for at in range(0, max(len(turns), 1), STRETCH):
        stretch = turns[at : at + STRETCH]
        last = at + STRETCH >= len(turns)
        joined: dict[int, Label] = {}
        for start, (cost, audit) in ways.items():
            for ends in [ENDS] if last else [(state,) for state in range(4)]:
                found = cheapest_edits(stretch, start, ends)
                if found:
                    label = (cost + found[0], audit + found[1])
                    joined[ends[0]] = min(joined.get(ends[0], label), label)
        ways = joined
    return ways[NONE]


@dataclass
class _Conversation:
    """The turns of one conversation as they come in, and what is wrong with them."""

    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    turns: list[Turn] = field(default_factory=list)
    seen: set[tuple[str, str]] = field(default_factory=set)
    numbers: set[int] = field(default_factory=set)

    def add(self, number: float | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        said = text.strip(SPACE)
        if not said:
            fault = "blank"
        elif (role, text) in self.seen:
            fault = "duplicate"
        else:
            fault = "" if said[-1] in ".!?" else "truncated"
        self.seen.add((role, text))
        self.roles.append(role)
        self.texts.append(text)
        self.turns.append((role[:1] or " ", fault))
        if number is not None:
            self.numbers.add(number)

    def repaired(self, audit: str) -> list[dict[str, str]]:
        """The turns after the edits of an audit."""
        out: list[dict[str, str]] = []
        at = 0
        for edit in audit:
            role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
            if edit == "I":
                out.append({"role": role, "text": ""})
                continue
            if edit != "D":
                out.append({"role": self.roles[at] if edit == "K" else role, "text": self.texts[at]})
            at += 1
        return out

    def report(self) -> tuple:
        faults = [fault for _, fault in self.turns]
        initials = [initial for initial, _ in self.turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        cost, audit = repair_audit(self.turns)
        return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, self.repaired(audit)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, keys: DataFrame | None = None, *, key: str = "conv_id") -> DataFrame:
    """Per conversation: what is wrong, the cost and audit of the repair, and the ``repaired`` turns.

    Turns are taken in order of ``turn``, nulls first, ties by role and text.
    The first that holds is a turn's fault: ``blank``, ``duplicate`` of an
    earlier role and text, ``truncated`` if no ``.``, ``!`` or ``?`` ends it.
    Blank and repeated turns have to go.  ``gaps`` counts turn numbers missing
    between the first and the last, ``illegal`` neighbours whose roles may not
    follow each other.  A null role or text counts as one space; turns with a
    null key form one conversation.

    ``keys`` lists conversations to report even if they have no turn left.
    Turns of a conversation are sorted by Spark and read as a stream; one
    conversation at a time is held in memory, as it becomes one row.
    """
    # As text, a key keeps all its digits in pandas even beside nulls.
    name = F.col(key).cast("string").alias("key")
    columns = [name, F.lit(True).alias("given"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    rows = turns.select(*columns)
    if keys is not None:
        rows = rows.unionByName(keys.select(name).distinct().withColumn("given", F.lit(False)), allowMissingColumns=True)
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, open_one = None, None
        for batch in batches:
            done = []
            numbers = [None if pd.isna(x) else int(x) for x in batch["turn"]]
            for name, given, number, role, text in zip(batch["key"], batch["given"], numbers, batch["role"], batch["text"], strict=True):
                if open_one is None or name != current:
                    if open_one is not None:
                        done.append((current, *open_one.report()))
                    current, open_one = name, _Conversation()
                if given:
                    open_one.add(number, role, text)
            yield pd.DataFrame(done, columns=["key", *COUNTS, "audit", "repaired"])
        if open_one is not None:
            yield pd.DataFrame([(current, *open_one.report())], columns=["key", *COUNTS, "audit", "repaired"])

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    schema = f"key string, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    repaired = rows.mapInPandas(repair, schema)
    return repaired.select(F.col("key").cast(turns.schema[key].dataType).alias(key), *COUNTS, "audit", "repaired")


def repair_report(turns: DataFrame, keys: DataFrame | None = None, *, key: str = "conv_id") -> DataFrame:
    """The repair of every conversation with a hash of its repaired turns, written ``role:text`` a line."""
    repaired = repair_conversations(turns, keys, key=key)
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.select(key, *COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
