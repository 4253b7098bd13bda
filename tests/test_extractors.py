"""Spark-fitted extractors: held-out quality of the word classifier."""

from __future__ import annotations

import json
import os
import random
import re

import numpy as np
import pytest

import brute
from spanscore.plans import extractors


def endings(word):
    return [word[-n:] for n in (2, 3, 4) if len(word) >= n]


def exact_chances(cases, words):
    """Newton's method on the classifier's objective; ``cases`` are (word, is gold)."""
    place = {e: i for i, e in enumerate(sorted({e for w, _ in cases for e in endings(w)}))}

    def row(word):
        x = np.zeros(len(place) + 1)
        for e in endings(word):
            if e in place:
                x[place[e]] = 1
        x[-1] = 1
        return x

    x, y = np.array([row(w) for w, _ in cases]), np.array([float(g) for _, g in cases])
    penalty = np.append(np.full(len(place), 1e-4), 0)
    weights = np.zeros(len(penalty))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * weights)
        weights -= step / max(1, abs(step).max())
    return {w: 1 / (1 + np.exp(-row(w) @ weights)) for w in words}


def test_word_chances_minimise_the_objective(spark):
    draw = random.Random(3)
    vocabulary = ["a", "of", "ion", "motion", "lotion", "nation", "statin", "satin", "pravastatin", "ibuprofen", "often", "pen"]
    rows, cases = [], []
    for i in range(200):  # sentences and entities made up for the test
        words = draw.sample(vocabulary, 5)
        gold = [w for w in words if w.endswith(("statin", "fen")) != (draw.random() < 0.1)]
        rows.append((i, "train", " ".join(words), [(w,) for w in gold]))
        cases += [(w, w in gold) for w in words]
    schema = "record_id long, split string, sentence string, spans array<struct<text:string>>"
    records = spark.createDataFrame([*rows, (900, "train", None, None), (901, "test", "pen pen", [("pen",)])], schema)
    asked = [*vocabulary, "rosuvastatin", "zzz", "x"]
    words = spark.createDataFrame([(w,) for w in asked], "token string")
    got = dict(map(tuple, extractors.word_chances(records, words).collect()))
    assert got == pytest.approx(exact_chances(cases, asked), abs=1e-3)
    assert {r["chance"] for r in extractors.word_chances(records.limit(0), words).collect()} == {0.0}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_classifier_and_lexicon_by_threshold(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    test = brute.table(folder, "annotated_records").query("split == 'test'")
    texts = [set() if r.sentence is None else {w.lower() for w in re.findall("[A-Za-z]+", r.sentence)} for r in test.itertuples()]
    gold = [brute.entity_set([s["text"] for s in brute.as_list(r.spans) or []]) for r in test.itertuples()]
    words = spark.createDataFrame([(w,) for w in sorted(set().union(*texts))], "token string")
    records = spark.read.parquet(f"{folder}/annotated_records.parquet")
    chance = dict(map(tuple, extractors.word_chances(records, words).collect()))
    rows = sorted(extractors.logistic_vs_lexicon_threshold(spark, folder).collect())
    lexicon = {r["threshold"]: (r["precision"], r["recall"]) for r in extractors.lexicon_threshold_sweep(spark, folder).collect()}
    assert [r["threshold"] for r in rows] == [k / 10 for k in range(1, 10)]
    for r in rows:
        scores = [brute.score([w for w in t if chance[w] >= r["threshold"]], g) for t, g in zip(texts, gold)]
        assert tuple(r)[1:4] == (len(test), pytest.approx(np.mean([s[0] for s in scores])), pytest.approx(np.mean([s[1] for s in scores])))
        assert tuple(r)[4:] == pytest.approx(lexicon[r["threshold"]])
    half = {r["model"]: tuple(r)[1:] for r in extractors.extractor_fit_logistic_scores(spark, folder).collect()}
    assert half == {"logistic": pytest.approx(tuple(rows[4])[1:4]), "lexicon": pytest.approx((len(test), *lexicon[0.5]))}


def test_logistic_extractor_beats_chance_on_held_out_split(spark, sf_mid):
    rows = extractors.extractor_fit_logistic(spark, sf_mid).collect()
    recs = brute.table(sf_mid, "annotated_records")
    test = recs[recs.split == "test"]
    assert len(rows) == len(test)
    precision = sum(r["precision"] for r in rows) / len(rows)
    recall = sum(r["recall"] for r in rows) / len(rows)
    # Predicting every word of a sentence is the trivial extractor; the
    # classifier must be far more precise than that on records it never saw.
    import re
    trivial = []
    for r in test.itertuples():
        words = set() if r.sentence is None else {w.lower() for w in re.findall(r"[A-Za-z]+", r.sentence)}
        spans = brute.as_list(r.spans) or []
        gold = {s["text"].lower() for s in spans if s is not None and s["text"] is not None}
        trivial.append(len(words & gold) / len(words) if words else 0.0)
    assert precision > 3 * (sum(trivial) / len(trivial))
    assert recall > 0.3
    for r in rows:
        assert isinstance(json.loads(r["response"]), list)
