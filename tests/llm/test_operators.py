"""Training-text operators on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path
from time import perf_counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablelab.llm import decontamination, fingerprints, html_text, language_id, license_scan, mixing, ngram_join, quality, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy int, `row` string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards boldly judge my vow of quartz"


def table(spark, texts, source="a"):
    """Documents with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, None, source, None, 9, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    other = " ".join(f"word{i}" for i in range(60))
    return table(spark, [(1, PASSAGE), (2, PASSAGE), (3, PASSAGE + " again"), (4, None), (5, ""), (6, other), (7, "short"), (7, "short"), (8, "x " * 30_000)])


def test_similarity_join_matches_brute_force(spark, odd):
    rows = [(r.doc_id, r.text) for r in odd.collect()]

    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    expected = []
    for i, (key, _) in enumerate(rows):
        near = [j for j, s in enumerate(sets) if j != i and s and sets[i] and len(s & sets[i]) >= 0.8 * len(s | sets[i])]
        expected.append((key, min([key] + [rows[j][0] for j in near]), len(near)))
    joined = ngram_join.join_similar(odd)
    assert sorted(map(tuple, joined.collect())) == sorted(expected)
    kept = ngram_join.keep_one_per_class(odd, joined)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8]


def test_every_near_pair_in_a_group_larger_than_a_block_is_counted(spark):
    base = [f"w{i}" for i in range(200)]
    docs = table(spark, [(i, " ".join([*base, f"end{i}"])) for i in range(ngram_join.BLOCK + 50)])
    got = ngram_join.join_similar(docs).agg(F.min("n_links"), F.max("n_links"), F.max("class_id")).first()
    assert tuple(got) == (ngram_join.BLOCK + 49, ngram_join.BLOCK + 49, 0)


def test_fingerprints_ignore_order_and_follow_edits(spark, odd):
    texts = table(spark, [(1, "one two.\nthree four.\nfive six."), (2, "five six.\none two.\nthree four."), (3, "one two.\nthree four.")])
    rows = fingerprints.add_fingerprint(texts, "text", "p")
    prints = {r.doc_id: r.p for r in rows.collect()}
    assert prints[1] != prints[3]
    whole = fingerprints.add_fingerprint(table(spark, [(1, "one two\nthree four\nfive six")]), "text", "p")
    part = fingerprints.add_fingerprint(table(spark, [(1, "five six")]), "text", "q").select("doc_id", "q")
    rest = fingerprints.add_fingerprint(table(spark, [(1, "three four\none two")]), "text", "r").select("doc_id", "r")
    check = whole.join(part, "doc_id").join(rest, "doc_id").select(
        fingerprints.delete(F.col("p"), F.col("q")) == F.col("r"), fingerprints.insert(F.col("r"), F.col("q")) == F.col("p")
    )
    assert tuple(check.first()) == (True, True)
    data = sorted(((r.doc_id, r.text or "") for r in odd.collect()))
    expected = []
    for i, (key, text) in enumerate(data):
        half, following = len(text) // 2, data[(i + 1) % len(data)][1]
        edited = text[: len(text) - half] + following[:half]
        expected.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.edited_fingerprints(odd)
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted(expected)


def _word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_licenses_are_found_whatever_their_case(spark, odd):
    docs = odd.union(table(spark, [(20, f"{PASSAGE}\nRELEASED under the MIT license"), (21, "x y. Licensed under the Apache License, Version 2.0.")]))
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(20, "MIT"), (21, "Apache-2.0")}


def test_leaks_need_question_and_answer(spark, odd):
    item = "What colour is the old lighthouse on the northern cliff today? It is painted white with two red bands."
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    docs = odd.union(table(spark, [(30, f"{PASSAGE} {item} {PASSAGE}"), (31, item.split("?")[0])]))
    assert [tuple(r) for r in decontamination.find_leaks(docs, bench).collect()] == [(30, [1])]
    assert 30 not in {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()}


def test_sources_reach_their_target_shares(spark):
    docs = table(spark, [(i, f"t{i}") for i in range(3000)]).union(table(spark, [(i, f"u{i}") for i in range(3000, 4000)], None))
    mixed = mixing.mix_sources(docs, {"a": 1.0, None: 3.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 1000) < 150 and abs(counts[None] - 3000) < 250
    assert mixed.where("copy < 1").count() == 0 and sorted(mixed.columns) == sorted(docs.columns)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_page_text_keeps_the_article_only():
    page = (
        "<body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>First  <b>block</b>"
        "<p>Second &lt;one&gt;</article><div id=comments><p>Nice post</p></div><script>var a='<p>no</p>'</script><footer>end</footer>"
    )
    assert html_text.main_text(page) == "A & B\nFirst block\nSecond <one>"
    assert [html_text.main_text(x) for x in (None, "", "<nav>a</nav>", "<p")] == ["", "", "", "<p"]


def test_text_outside_body_belongs_to_the_page():
    assert html_text.main_text(f"<html><body><div><p>{PASSAGE}</p></div></body><p>{PASSAGE} late</p></html>") == f"{PASSAGE}\n{PASSAGE} late"
    assert PASSAGE in html_text.main_text(f"<html><p>early</p><body><div><p>{PASSAGE}</p></div></body></html>")


def test_only_line_breaks_separate_words_of_a_block():
    assert html_text.main_text(f"<p>{PASSAGE} super<wbr>cali Pre<img src=x>fix one<br>two</p>") == f"{PASSAGE} supercali Prefix one two"


@pytest.mark.parametrize("part", ["<font>x ", "<a ", "</b><p>x<font>", "<li><b>x ", "<!-- x ", '<a "', "<table><font><p>y "])
def test_broken_pages_take_time_in_proportion(part):
    page = f"<body><p>{PASSAGE}</p>" + part * (1_000_000 // len(part))
    start = perf_counter()
    assert PASSAGE in html_text.main_text(page)
    assert perf_counter() - start < 60


def test_texts_without_a_letter_have_no_language(spark):
    assert [len(language_id.slots(x)) for x in ("½ ²³ Ⅷ 12 _ !", None, "")] == [0, 0, 0] and len(language_id.slots("é 1")) > 0


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "page-widget", "widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_named_like_a_sidebar_keeps_its_article(name, tag):
    page = f"<body><div class='sidebar-left'><p>Beside</p></div><div class='{name}'><{tag}><p>{PASSAGE}</p><p>{PASSAGE} again</p></{tag}></div></body>"
    assert html_text.main_text(page) == f"{PASSAGE}\n{PASSAGE} again"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_dense_text_beside_an_article_stays(tag):
    parts = "".join(f"<{tag}><p>{PASSAGE} {i}</p><p>{PASSAGE} more</p></{tag}>" for i in range(3))
    assert html_text.main_text(f"<body>{parts}</body>").count(PASSAGE) == 6
    assert html_text.main_text(f"<body><main><h1>News</h1><{tag}><p>{PASSAGE}</p></{tag}></main></body>") == f"News\n{PASSAGE}"


@pytest.mark.parametrize(
    ("query", "right", "least"),
    [
        (toxicity.toxicity_query, "toxic = predicted", 0.85),
        (quality.quality_query, "quality = predicted", 0.95),
        (language_id.language_query, "lang = lang_pred", 0.97),
    ],
)
def test_held_out_accuracy(spark, sf001, query, right, least):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id", "left")
    scored = query(spark, sf001)
    assert scored.count() == truth.count()
    got = scored.join(truth, "doc_id").where("held_out").agg(F.avg(F.expr(right).cast("int")), F.min("score"), F.max("score")).first()
    assert got[0] >= least and 0 <= got[1] <= got[2] <= 1


def test_classifiers_take_odd_texts(spark, odd):
    model = language_id.train([("the and of", "en"), ("der die das", "de")] * 5, language_id.np.ones(language_id.SIZE))
    got = {r.doc_id: r.found for r in odd.select("doc_id", language_id.detect_language(model, F.col("text")).alias("found")).collect()}
    assert got[4] == ("und", 0.0) and got[5] == ("und", 0.0)
    toxic = toxicity.fit_toxicity([("you idiot", 1), ("fine day", 0)] * 9)
    assert odd.select(toxicity.toxicity_score(toxic, F.col("text")).alias("s")).where("s between 0 and 1").count() == odd.count()
