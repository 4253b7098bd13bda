"""Winnowed fingerprints against plain Python; all texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spanscore.llm.fingerprints import fingerprinted, likeness, written

GRAM, WINDOW = 3, 4
WORDS = "amber basin cedar Delta ember FJORD grove heron ínlet jetty".split()


def fingerprints(spark, texts, **how):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("old"))
    return {r["doc_id"]: r["fingerprint"] for r in fingerprinted(docs, **how).collect()}


def test_least_run_of_each_window_is_kept(spark):
    draw = random.Random(1)
    # Few different words, so that equal runs compete within a window.
    texts = [" ".join(draw.choices(WORDS[:2], k=draw.randint(1, 40))) for _ in range(60)] + [" ".join(draw.choices(WORDS, k=3000))]
    # The hash of a run is that of a text with no other run.
    runs = sorted({tuple(t.lower().split()[i:i + GRAM]) for t in texts for i in range(max(1, len(t.split()) - GRAM + 1))})
    alone = fingerprints(spark, [" ".join(r) for r in runs], gram=GRAM, window=WINDOW)
    value = {r: alone[i][0]["hash"] for i, r in enumerate(runs)}
    got = fingerprints(spark, texts, gram=GRAM, window=WINDOW)
    for i, text in enumerate(texts):
        words = text.lower().split()
        hashes = [value[tuple(words[j:j + GRAM])] for j in range(max(1, len(words) - GRAM + 1))]
        want = set()
        for start in range(max(1, len(hashes) - WINDOW + 1)):
            least, place = min((h, -j) for j, h in enumerate(hashes) if start <= j < start + WINDOW)
            want.add((-place, least))
        assert [(p["position"], p["hash"]) for p in got[i]] == sorted(want)


def test_shared_passages_share_a_hash(spark):
    draw = random.Random(2)
    shared = draw.choices(WORDS, k=GRAM + WINDOW - 1)
    texts = [" ".join([*draw.choices(WORDS, k=n), *shared, *draw.choices(WORDS, k=50 - n)]) for n in range(0, 50, 3)]
    got = fingerprints(spark, texts, gram=GRAM, window=WINDOW)
    inside = [{p["hash"] for p in got[i] if n <= p["position"] < n + WINDOW} for i, n in enumerate(range(0, 50, 3))]
    assert set.intersection(*inside)


def test_odd_texts(spark):
    texts = [None, "", " \n?!", "one", "ONE.", "one two", "the same, words", "The same words", "東京都に住む人", "x" * 100_000]
    got = fingerprints(spark, texts)
    assert got[0] == got[1] == got[2] == []
    assert got[3] == got[4] and len(got[3]) == len(got[5]) == len(got[9]) == 1
    assert got[6] == got[7] and len(got[8]) == 1 and got[8][0]["position"] < 5
    assert fingerprinted(spark.createDataFrame([], "text string")).count() == 0


def test_likeness_and_text_form(spark):
    rows = spark.createDataFrame([([], []), ([1], []), ([1, 2, 2], [2, 3]), ([-1, 5], [5, -1])], "a array<bigint>, b array<bigint>")
    a, b = (F.transform(c, lambda h: F.struct(h.alias("hash"), F.lit(0).alias("position"))) for c in "ab")
    got = rows.select(likeness(a, b).alias("share"), written(a).alias("text")).collect()
    assert [r["share"] for r in got] == [1.0, 0.0, 1 / 3, 1.0]
    assert got[0]["text"] == "" and got[3]["text"] == "ffffffffffffffff 0000000000000005"
