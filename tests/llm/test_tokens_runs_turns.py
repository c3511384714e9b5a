"""Token ids, repeated stretches and conversation repair, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import byte_bpe, conversation_repair, periodic_runs

SCHEMA = "doc_id bigint, text string, ids string, bytes string, found string, runs string"
TEXTS = ["it's 2 o'clock,  now\n\n", None, "", " ", "straße 中文  x", "a1b2" * 60_000, "word " * 50_000, "it's 2 o'clock,  now\n\n"]
TURNS = "conv_id bigint, turn bigint, role string, text string, `key` string, cost string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts beside columns whose names clash with those used inside, in more partitions than rows."""
    return spark.createDataFrame([(i, text, "", "", "", "") for i, text in enumerate(TEXTS)], SCHEMA).repartition(20)


def test_tokens_are_those_of_the_whole_text_and_decode_to_it(documents, ranks):
    tokens = byte_bpe.encoding(ranks)
    got = {r.doc_id: r for r in byte_bpe.token_round_trip(documents, ranks).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokens.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_cutting_a_text_at_safe_places_changes_no_token(ranks):
    tokens, random = byte_bpe.encoding(ranks), Random(3)
    for _ in range(500):
        text = "".join(random.choice(["a", "B", "é", "'s", "'", " ", "  ", "\n", "\x1c", "1", "!", "　", "中"]) for _ in range(40))
        cut = list(byte_bpe.pieces(text, 3))
        assert "".join(cut) == text and [i for piece in cut for i in tokens.encode_ordinary(piece)] == tokens.encode_ordinary(text)


def runs_by_trying_all_periods(words, min_length, periods):
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, periods * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_those_found_by_trying_all_periods(limits):
    random = Random(4)
    for _ in range(600):
        words = [random.randrange(random.choice([1, 2, 3])) for _ in range(random.randint(1, 60))]
        period = random.randint(1, 9)
        words += [words[-1 - period % len(words) :][i % period % len(words[-1 - period % len(words) :])] for i in range(random.choice([0, 30]))]
        assert periodic_runs.find_runs(np.array(words), *limits) == runs_by_trying_all_periods(words, *limits)


def test_a_repeated_stretch_is_cut_to_one_period(spark, documents):
    got = {r.doc_id: r for r in periodic_runs.run_report(documents).collect()}
    assert (got[6].n_runs, got[6].start, got[6].length, got[6].period, got[6].exponent_milli) == (1, 0, 50_000, 1, 50_000_000)
    assert got[6].collapsed_sha256 == hashlib.sha256(b"word").hexdigest()
    assert tuple(got[1])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[1].runs_sha256 == got[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    # Two runs of equal length: the first is reported as the longest.
    rows = spark.createDataFrame([("so it is " + "a b " * 4 + "then\t" + "c d " * 4,)], "text string")
    found = rows.select(periodic_runs.periodic_runs(F.col("text")).alias("f")).first().f
    assert [tuple(r) for r in found.runs] == [(3, 8, 2), (12, 8, 2)] and found.collapsed == "so it is a b then c d"


def cheapest_by_trying_all(turns):
    """Try every edit of every turn, with up to two turns filled in at every place."""
    best = []
    letters = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "R"] for _, fault in turns]
    for edits in product(*letters):
        for filled in product(["", "I", "II"], repeat=len(turns) + 1):
            audit = filled[0] + "".join(e + f for e, f in zip(edits, filled[1:], strict=True))
            cost, out, at = 0, "", 0
            for edit in audit:
                wanted = "a" if out[-1:] == "u" else "u"
                if edit == "I":
                    out, cost = out + wanted, cost + 3
                    continue
                initial, fault = turns[at]
                at += 1
                cost += {"D": 4, "K": 0, "R": 3}[edit] + (3 if edit != "D" and fault == "truncated" else 0)
                out += {"D": "", "K": initial, "R": wanted}[edit]
            pairs = out.removeprefix("s")
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not out):
                best.append((cost, audit))
    return min(best)


def test_repairs_are_the_cheapest_with_the_least_audit(monkeypatch):
    random = Random(6)
    cases = [[(random.choice("suuaax"), random.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(random.randint(0, 4))] for _ in range(150)]
    expected = [cheapest_by_trying_all(turns) for turns in cases]
    for stretch in (256, 1, 2):
        monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
        assert [conversation_repair.repair_audit(turns) for turns in cases] == expected


def test_conversations_are_repaired(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes"), (1, None, "user", "  "), (1, 5, "user", "Hello?"),
        (2, 0, None, None), (2, 0, None, None),
        (None, 7, "assistant", "Fine."),
        *((3, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 1001)),
    ]
    turns = spark.createDataFrame([(*row, "", "") for row in rows], TURNS)
    keys = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "conv_id bigint")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, keys).collect()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 1, 1, 11, "DKKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes")]
    assert tuple(got[2])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert got[None].audit == "IK" and [tuple(t) for t in got[None].repaired] == [("user", ""), ("assistant", "Fine.")]
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 0, "K" * 1000)
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    report = {r.conv_id: r.repaired_sha256 for r in conversation_repair.repair_report(turns, keys).collect()}
    assert report[4] == hashlib.sha256(b"").hexdigest()
    assert report[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Yes").hexdigest()


def test_empty_tables_give_no_rows(spark, documents, ranks):
    none = documents.limit(0)
    assert byte_bpe.token_round_trip(none, ranks).count() == 0 and periodic_runs.run_report(none).count() == 0
    turns = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_report(turns).count() == 0
