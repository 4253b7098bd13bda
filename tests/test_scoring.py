"""Entity sets and set-overlap scores: truth table, macro mean and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanscore.functions.entities import entity_set
from spanscore.operators import evaluation as ev

# predicted, gold, precision, recall
CASES = [
    (["A", "b"], ["B", "a"], 1.0, 1.0),
    (["a", "A", "x"], ["a"], 0.5, 1.0),
    (["a"], ["a", "b", "c", "d"], 1.0, 0.25),
    (["a ", '"a"'], ["a"], 0.0, 0.0),
    ([], ["a"], 0.0, 0.0),
    (None, ["a"], 0.0, 0.0),
    (["a"], [], 0.0, 0.0),
    ([], [], 0.0, 0.0),
    ([None], ["None"], 1.0, 1.0),
]


def _score(spark, rows):
    df = spark.createDataFrame([(0, i, p, g) for i, (p, g) in enumerate(rows)],
                               "run_id long, record_id long, p array<string>, g array<string>")
    sets = df.select("run_id", "record_id", entity_set("p").alias("pred_set"), entity_set("g").alias("gold_set"))
    return ev.row_scores(sets)


def test_truth_table_and_macro(spark):
    scored = _score(spark, [(p, g) for p, g, *_ in CASES])
    got = {r["record_id"]: (r["precision"], r["recall"]) for r in scored.collect()}
    for i, (_, _, p, r) in enumerate(CASES):
        assert got[i] == pytest.approx((p, r)), CASES[i]
    macro = ev.macro_scores(scored, "run_id").first()
    assert macro["n_rows"] == len(CASES)
    assert macro["precision"] == pytest.approx(3.5 / 9)
    assert macro["recall"] == pytest.approx(3.25 / 9)


def test_entity_set_rules(spark):
    df = spark.createDataFrame([(["b", "B", None, "İx", " a"],)], "x array<string>")
    assert df.select(entity_set("x")).first()[0] == [" a", "b", "i̇x", "none"]


def _py_score(p, g):
    ps = {x.lower() for x in p}
    gs = {x.lower() for x in g}
    n = len(ps & gs)
    return (n / len(ps) if ps else 0.0, n / len(gs) if gs else 0.0)


items = st.lists(st.sampled_from(["a", "A", "b", "B", "c", "d ", "é", "É"]), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(items, items), min_size=1, max_size=8))
def test_scores_match_brute_force_and_laws(spark, rows):
    scored = {r["record_id"]: r for r in _score(spark, rows).collect()}
    swapped = {r["record_id"]: r for r in _score(spark, [(g, p) for p, g in rows]).collect()}
    for i, (p, g) in enumerate(rows):
        want = _py_score(p, g)
        got = (scored[i]["precision"], scored[i]["recall"])
        assert got == pytest.approx(want)
        assert 0.0 <= got[0] <= 1.0 and 0.0 <= got[1] <= 1.0
        assert (swapped[i]["precision"], swapped[i]["recall"]) == pytest.approx((got[1], got[0]))
        shuffled = list(reversed(p)) + [x.upper() for x in p]
        assert _py_score(shuffled, g) == pytest.approx(want)
