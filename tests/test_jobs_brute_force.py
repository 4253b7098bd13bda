"""Jobs without an SQL statement, checked against plain Python on whole tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from spanscore.plans import cleaning, evaluation, extractors, records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def sets_pd(folder):
    return brute.sets_frame(folder)


@pytest.mark.parametrize("name", ["strict_list", "loose_list", "literal_list", "embedded_json"])
def test_cleaners_on_call_log(spark, folder, name):
    job = getattr(cleaning, f"clean_{name}")
    got = {r["response_id"]: r["predictions"] for r in job(spark, folder).collect()}
    calls = brute.table(folder, "model_responses").drop_duplicates("response_id")
    assert len(got) == len(calls)
    for r in calls.itertuples():
        resp = None if pd.isna(r.response) else r.response
        want = brute.CLEANERS[name](resp)
        if name == "embedded_json" and want is None:
            continue  # nested values inside a valid array: text form not fixed
        assert got[r.response_id] == want, resp


def test_entity_sets_and_scores(spark, folder, sets_pd):
    got = {(r["run_id"], r["record_id"]): r for r in evaluation.entity_sets(spark, folder).collect()}
    assert len(got) == len(sets_pd)
    for r in sets_pd.itertuples():
        row = got[(r.run_id, r.record_id)]
        assert row["pred_set"] == r.pred_set and row["gold_set"] == r.gold_set
    macro = {r["run_id"]: r for r in evaluation.macro_precision_recall(spark, folder).collect()}
    for run_id, grp in sets_pd.groupby("run_id"):
        scores = [brute.score(p, g) for p, g in zip(grp.pred_set, grp.gold_set)]
        assert macro[run_id]["n_rows"] == len(grp)
        assert macro[run_id]["precision"] == pytest.approx(sum(s[0] for s in scores) / len(scores))
        assert macro[run_id]["recall"] == pytest.approx(sum(s[1] for s in scores) / len(scores))


def test_error_analysis(spark, folder, sets_pd):
    miss, fp, absent, empty = Counter(), Counter(), defaultdict(lambda: [0, 0]), Counter()
    gold_n, pred_n = Counter(), Counter()
    for r in sets_pd.itertuples():
        for e in r.gold_set:
            gold_n[(r.run_id, e)] += 1
            if e not in r.pred_set:
                miss[(r.run_id, e)] += 1
        for e in r.pred_set:
            pred_n[(r.run_id, e)] += 1
            if e not in r.gold_set:
                fp[(r.run_id, e)] += 1
            absent[r.run_id][0] += 1
            if r.sentence is None or e not in r.sentence.lower():
                absent[r.run_id][1] += 1
        empty[r.run_id] += 0 if r.pred_set else 1
    got_miss = {(r[0], r[1]): (r[2], r[3]) for r in evaluation.entity_miss_counts(spark, folder).collect()}
    assert got_miss == {k: (v, gold_n[k]) for k, v in miss.items()}
    got_fp = {(r[0], r[1]): (r[2], r[3]) for r in evaluation.entity_false_positive_counts(spark, folder).collect()}
    assert got_fp == {k: (v, pred_n[k]) for k, v in fp.items()}
    got_abs = {r[0]: (r[1], r[2]) for r in evaluation.hallucinated_predictions(spark, folder).collect()}
    assert got_abs == {k: tuple(v) for k, v in absent.items()} | {
        k: (0, 0) for k in set(sets_pd.run_id) - set(absent)}
    got_empty = {r[0]: (r[1], r[2]) for r in evaluation.empty_prediction_rate(spark, folder).collect()}
    sizes = sets_pd.groupby("run_id").size()
    assert got_empty == {k: (int(sizes[k]), empty[k]) for k in sizes.index}


def test_approximate_jobs_within_bounds(spark, folder, sets_pd):
    n = len(sets_pd)
    counts = Counter(e for s in sets_pd.pred_set for e in s)
    top = evaluation.approx_top_predicted_entities(spark, folder).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r["est_count"] - counts[r["entity"]]) <= 0.001 * n
    if len(counts) >= 20:
        twentieth = sorted(counts.values(), reverse=True)[19]
        must = {e for e, c in counts.items() if c > twentieth + 0.002 * n}
        assert must <= {r["entity"] for r in top}
    distinct = {r["run_id"]: r for r in evaluation.approx_distinct_entities_by_run(spark, folder).collect()}
    for run_id, grp in sets_pd.groupby("run_id"):
        exact = len({e for s in grp.pred_set for e in s})
        assert distinct[run_id]["n_rows"] == len(grp)
        assert abs(distinct[run_id]["n_distinct"] - exact) <= 0.05 * exact


def test_latency_percentiles_rank_error(spark, folder):
    calls = brute.table(folder, "model_responses").drop_duplicates("response_id")
    calls = calls[(calls.status == "ok") & calls.latency_ms.notna()]
    got = {r["endpoint"]: r for r in cleaning.approx_latency_percentiles(spark, folder).collect()}
    for endpoint, grp in calls.groupby("endpoint"):
        values = sorted(int(v) for v in grp.latency_ms)
        n = len(values)
        assert got[endpoint]["n_calls"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            v = got[endpoint][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_validations(spark, folder):
    recs = brute.table(folder, "annotated_records")
    got = {r["record_id"]: r["reasons"] for r in records.annotated_record_validation(spark, folder).collect()}
    for r in recs.itertuples():
        reasons = []
        spans = brute.as_list(r.spans)
        sentence = None if pd.isna(r.sentence) else r.sentence
        if r.split not in ("train", "test"):
            reasons.append("bad_split")
        if sentence is None:
            reasons.append("null_sentence")
        if spans is None:
            reasons.append("null_spans")
        if spans and any(s is None or s["text"] is None for s in spans):
            reasons.append("null_span_text")
        if sentence is not None and spans:
            def bad(s):
                if s is None or s["text"] is None:
                    return False
                a, b = s["char_start"], s["char_end"]
                if a is None or b is None or a < 0 or b < a or b > len(sentence):
                    return True
                return sentence[a:b] != s["text"]
            if any(bad(s) for s in spans):
                reasons.append("span_offset_mismatch")
        assert got[r.record_id] == reasons, r.record_id

    chats = brute.table(folder, "chat_examples").drop_duplicates("example_id")
    got = {r["example_id"]: r["reasons"] for r in records.chat_table_validation(spark, folder).collect()}
    assert len(got) == len(chats)
    for r in chats.itertuples():
        msgs = brute.as_list(r.messages)
        if msgs is None:
            assert got[r.example_id] == ["null_messages"]
            continue
        reasons = []
        roles = [None if m is None else m["role"] for m in msgs]
        bad_roles = roles != ["system", "user", "assistant"]
        null_content = any(m is None or m["content"] is None for m in msgs)
        if bad_roles:
            reasons.append("bad_roles")
        if null_content:
            reasons.append("null_content")
        if not bad_roles and not null_content:
            try:
                target = json.loads(msgs[2]["content"])
                ok = isinstance(target, list) and all(isinstance(x, str) for x in target)
            except ValueError:
                ok = False
            if not ok:
                reasons.append("bad_target")
        assert got[r.example_id] == reasons, r.example_id


def test_lexicon_apply_and_sweep(spark, folder):
    recs = brute.table(folder, "annotated_records")
    lexicon = {r["token"] for r in extractors.extractor_fit_lexicon(spark, folder).collect()}
    got = {r["record_id"]: r["response"] for r in extractors.extractor_apply_lexicon(spark, folder).collect()}
    test = recs[recs.split == "test"]
    assert len(got) == len(test)
    import re
    for r in test.itertuples():
        words = [] if pd.isna(r.sentence) else [w.lower() for w in re.findall(r"[A-Za-z]+", r.sentence)]
        hits = list(dict.fromkeys(w for w in words if w in lexicon))
        assert json.loads(got[r.record_id]) == hits
    sweep = {round(r["threshold"], 2): r for r in extractors.lexicon_threshold_sweep(spark, folder).collect()}
    assert sweep[0.5]["lexicon_size"] == len(lexicon)
    assert sweep[0.5]["n_rows"] == len(test)
    sizes = [sweep[round(k / 10, 2)]["lexicon_size"] for k in range(1, 10)]
    assert sizes == sorted(sizes, reverse=True)


def test_scores_by_corpus_skip_unknown_records(spark):
    from spanscore.operators import evaluation as ev
    # Made-up rows: run 1 answered records 10 (known, corpus "c") and 99 (not in the records table).
    preds = spark.createDataFrame([(1, 10, ["a"]), (1, 99, ["a"])], "run_id long, record_id long, predictions array<string>")
    recs = spark.createDataFrame([(10, "c", [("a",)])], "record_id long, corpus string, spans array<struct<text:string>>")
    sets = ev.entity_sets(preds, recs, "corpus", ev.IN_RECORDS)
    rows = {r["record_id"]: r for r in sets.collect()}
    assert rows[10]["in_records"] and not rows[99]["in_records"]
    scored = ev.row_scores(sets).where("in_records")
    out = ev.macro_scores(scored, "run_id", "corpus").collect()
    assert [(r["corpus"], r["n_rows"], r["precision"]) for r in out] == [("c", 1, 1.0)]
