"""Comparing runs: resampled gains, reliability without gold, unbeaten runs and near misses."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spanscore.operators import near_misses as nm
from spanscore.operators import run_comparison as rc
from spanscore.plans import evaluation
from spanscore.plans.common import default_run_pair, live_inference_runs
from spanscore.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def sets(spark, root):
    return evaluation.entity_sets(spark, root).collect()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j - 1] + (x != y), old[j] + 1, row[-1] + 1))
    return row[-1]


def test_pairing_equals_all_permutations():
    draw = random.Random(1)
    for _ in range(400):
        n, m = draw.randint(0, 4), draw.randint(0, 4)
        cost = {(p, g): draw.randint(0, 3) for p in range(n) for g in range(m) if draw.random() < 0.6}
        best = (0, 0)
        for order in itertools.permutations([*range(m), *[None] * n], n):
            pairs = [cost[p, g] for p, g in enumerate(order) if (p, g) in cost]
            best = max(best, (len(pairs), -sum(pairs)))
        assert nm.best_pairing([(p, g, d) for (p, g), d in cost.items()]) == (best[0], -best[1])


def test_near_miss_scores(spark, root, sets):
    want = defaultdict(lambda: np.zeros(6))
    for r in sets:
        fits = [(i, j, d) for i, p in enumerate(r["pred_set"]) for j, g in enumerate(r["gold_set"])
                if 5 * abs(len(p) - len(g)) <= max(len(p), len(g)) and 5 * (d := distance(p, g)) <= max(len(p), len(g))]
        pairs, edits = nm.best_pairing(fits)
        want[r["run_id"]] += [1, len(set(r["pred_set"]) & set(r["gold_set"])), pairs, edits,
                              pairs / max(1, len(r["pred_set"])), pairs / max(1, len(r["gold_set"]))]
    got = {r["run_id"]: tuple(r)[1:] for r in evaluation.near_miss_scores(spark, root).collect()}
    assert got.keys() == want.keys() and sum(w[3] for w in want.values()) > 0
    for run, w in want.items():
        assert got[run] == pytest.approx((*w[:4], w[4] / w[0], w[5] / w[0]))


def test_misspelled_predictions(spark, root, sets):
    known = Counter()
    for r in read_table(spark, root, "annotated_records").select("spans").collect():
        known.update({s["text"].lower() for s in r["spans"] or [] if s["text"] is not None})
    items = Counter(p for r in sets for p in r["pred_set"] if p not in known)
    want = {}
    for item in items:
        near = [(-known[e], e) for e in known if abs(len(e) - len(item)) < 2 and distance(e, item) == 1]
        if near:
            want[item] = (min(near)[1], items[item])
    got = {r["misspelling"]: (r["entity"], r["n_predicted"]) for r in evaluation.misspelled_predictions(spark, root).collect()}
    assert got == want and got


def test_one_edit_apart_share_a_shorter_text(spark):
    words = spark.createDataFrame([("",), ("a",), ("é\U0001f600b",)], "w string")
    assert [set(r[0]) for r in words.select(nm.one_shorter("w")).collect()] == [
        {""}, {"a", ""}, {"é\U0001f600b", "\U0001f600b", "éb", "é\U0001f600"}]


def test_gain_over_baseline_by_file(spark, root):
    base = default_run_pair(spark, root)[0]
    files = {r["record_id"]: r["source_file"] for r in read_table(spark, root, "annotated_records").select("record_id", "source_file").collect()}
    live = {r["run_id"] for r in live_inference_runs(read_table(spark, root, "tracker_runs")).collect()}
    scores = defaultdict(dict)
    for r in evaluation.row_precision_recall(spark, root).collect():
        if r["record_id"] in files:
            scores[r["run_id"]][r["record_id"]] = np.array([r["precision"], r["recall"]])
    got = {r["run_id"]: r for r in evaluation.gain_over_baseline_by_file(spark, root).collect()}
    assert got.keys() == {run for run in live - {base} if scores[run].keys() & scores[base].keys()}
    draw = np.random.default_rng(7)
    for run, r in got.items():
        per_file = defaultdict(lambda: np.zeros(3))
        for record in scores[run].keys() & scores[base].keys():
            per_file[files[record]] += [1, *(scores[run][record] - scores[base][record])]
        sums = np.array(list(per_file.values()))
        assert (r["n_records"], r["n_files"]) == (sums[:, 0].sum(), len(sums))
        assert (r["precision_gain"], r["recall_gain"]) == pytest.approx(tuple(sums[:, 1:].sum(axis=0) / sums[:, 0].sum()))
        drawn = sums[draw.integers(0, len(sums), (20_000, len(sums)))].sum(axis=1)
        for i, name in enumerate(("precision", "recall"), 1):
            a, b, c, d = np.percentile(drawn[:, i] / drawn[:, 0], [1, 4, 96, 99])
            assert a <= r[f"{name}_low"] <= b and c <= r[f"{name}_high"] <= d


def test_reliability_without_gold(spark, root, sets):
    live = {r["run_id"] for r in live_inference_runs(read_table(spark, root, "tracker_runs")).collect()}
    rows = defaultdict(dict)
    for r in sets:
        if r["run_id"] in live:
            rows[r["record_id"]][r["run_id"]] = set(r["pred_set"])
    votes = [{run: e in own for run, own in by_run.items()} for by_run in rows.values() for e in set().union(*by_run.values())]
    runs = sorted({run for v in votes for run in v})
    cast = np.array([[run in v for run in runs] for v in votes], float)
    yes = np.array([[v.get(run, False) for run in runs] for v in votes], float)
    q, moved = yes.sum(axis=1) / cast.sum(axis=1), 1
    while moved > 1e-6:
        c = (q.sum() + 1) / (len(q) + 2)
        h = (q @ yes + 1) / (q @ cast + 2)
        f = ((1 - q) @ yes + 1) / ((1 - q) @ cast + 2)
        right = math.log(c) + yes @ np.log(h) + (cast - yes) @ np.log(1 - h)
        wrong = math.log(1 - c) + yes @ np.log(f) + (cast - yes) @ np.log(1 - f)
        new = 1 / (1 + np.exp(wrong - right))
        q, moved = new, np.abs(new - q).max()
    got = {r["run_id"]: tuple(r)[1:] for r in evaluation.run_reliability_without_gold(spark, root).collect()}
    assert got.keys() == set(runs)
    for i, run in enumerate(runs):
        agreed = q @ yes[:, i]
        assert got[run] == pytest.approx((cast[:, i].sum(), agreed / yes[:, i].sum(), agreed / (q @ cast[:, i])), abs=1e-5)


def test_reliability_finds_the_better_runs(spark):
    """Made-up runs whose quality is known: the estimates come near it."""
    draw = random.Random(3)
    quality, rows = [0.95, 0.9, 0.8, 0.6, 0.5], []
    for record in range(600):
        truth = {f"t{record % 7}{i}" for i in range(3)}
        rows += [(run, record, [e for e in truth if draw.random() < share] + [f"w{i}" for i in range(3) if draw.random() > share])
                 for run, share in enumerate(quality)]
    got = {r["run_id"]: r["est_recall"] for r in rc.reliability(spark.createDataFrame(rows, "run_id long, record_id long, pred_set array<string>")).collect()}
    assert all(abs(got[run] - share) < 0.07 for run, share in enumerate(quality))
    assert rc.reliability(spark.createDataFrame([(1, 1, [])], "run_id long, record_id long, pred_set array<string>")).count() == 0


def test_undominated_rows(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(0, 4) / 3, float(draw.randint(0, 4)), float(draw.randint(0, 4)) + draw.choice([0, 1e-9])) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(7)
    want = {i for i, a, b, c in rows if not any(
        x >= a and y <= b and round(z) <= round(c) and (x, y, round(z)) != (a, b, round(c)) for _, x, y, z in rows)}
    assert {r["id"] for r in rc.undominated(table, ["a"], ["b", "c"]).collect()} == want
    assert rc.undominated(table.limit(0), ["a"], ["b"]).count() == 0
