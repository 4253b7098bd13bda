"""Tables written by the jobs: round trips, reruns, resets and merges."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from spanscore.operators import runs as rn
from spanscore.plans import inference, records, runs
from spanscore.plans.inference import merge_latest_calls
from spanscore.sources.delimited import import_results
from spanscore.sources.tables import Workspace


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_ingest_rerun_is_a_noop(spark, sf_small):
    ws = Workspace(spark)
    first = records.ingest_if_absent(spark, sf_small, ws)
    assert first == {"train": True, "test": True}
    before = _sorted(ws.read("examples_train").unionByName(ws.read("examples_test")).collect())
    assert records.ingest_if_absent(spark, sf_small, ws) == {"train": False, "test": False}
    after = _sorted(ws.read("examples_train").unionByName(ws.read("examples_test")).collect())
    assert before == after
    spark.sql(f"DROP TABLE {ws.table('examples_test')}")
    assert records.ingest_if_absent(spark, sf_small, ws) == {"train": False, "test": True}
    recs = brute.table(sf_small, "annotated_records")
    assert len(after) == int(recs.split.isin(["train", "test"]).sum())


def test_split_ingest_keeps_entities(spark, odd):
    got = {r["example_id"]: r for r in records.annotated_split_ingest(spark, odd).collect()}
    recs = brute.table(odd, "annotated_records")
    recs = recs[recs.split.isin(["train", "test"])]
    assert len(got) == len(recs)
    for r in recs.itertuples():
        spans = brute.as_list(r.spans)
        want = None if spans is None else [s["text"] for s in spans]
        assert got[r.record_id]["entities"] == want


def test_entities_to_json_round_trip(spark, odd):
    got = {r["record_id"]: r["target"] for r in records.entities_to_json(spark, odd).collect()}
    for r in brute.table(odd, "annotated_records").itertuples():
        spans = brute.as_list(r.spans)
        if spans is None:
            assert got[r.record_id] is None
        else:
            assert json.loads(got[r.record_id]) == [s["text"] for s in spans]


def test_literal_cleaner_reads_the_training_target(spark, odd):
    from spanscore.functions.cleaners import literal_list
    from spanscore.functions.entities import span_texts, to_json_list
    recs = spark.read.parquet(f"{odd}/annotated_records.parquet")
    texts = span_texts("spans")
    rows = (recs.where(F.col("spans").isNotNull() & ~F.exists("spans", lambda s: s["text"].isNull()))
            .select(texts.alias("t"), literal_list(to_json_list(texts)).alias("back")).collect())
    assert rows and all(r["t"] == r["back"] for r in rows)


def test_experiment_reset_laws(spark, sf_small):
    ws = Workspace(spark)
    logged = runs.record_run(spark, sf_small, ws)
    table = _sorted(logged.collect())
    experiments = sorted({r[0] for r in table})
    target = experiments[0]
    after = _sorted(rn.reset_experiment(ws, target).collect())
    assert after == [r for r in table if r[0] != target]
    assert _sorted(rn.reset_experiment(ws, target).collect()) == after
    assert _sorted(rn.reset_experiment(ws, "no such experiment").collect()) == after


def test_merge_upsert_matches_full_latest(spark, sf_small):
    responses = spark.read.parquet(f"{sf_small}/model_responses.parquet")
    from spanscore.plans.cleaning import response_latest_attempt
    full = _sorted(response_latest_attempt(spark, sf_small).collect())
    for cutoff in ("2026-03-01", "2026-07-01", "2027-06-01"):
        ws = Workspace(spark)
        ts = F.to_timestamp(F.lit(cutoff))
        merge_latest_calls(ws, "results", responses.where(F.col("logged_at") < ts))
        batch = responses.where(F.col("logged_at") >= ts)
        once = _sorted(merge_latest_calls(ws, "results", batch)
                       .select("run_id", "record_id", "response_id", "attempt", "status", "response").collect())
        assert once == full
        twice = _sorted(merge_latest_calls(ws, "results", batch)
                        .select("run_id", "record_id", "response_id", "attempt", "status", "response").collect())
        assert twice == once


def test_stored_results_seed_replaces_contents(spark, sf_small):
    ws = Workspace(spark)
    first = inference.stored_results_seed(spark, sf_small, ws=ws)
    assert [f.dataType.simpleString() for f in first.schema.fields] == \
        ["bigint", "string", "array<string>", "array<string>"]
    n = first.count()
    again = inference.stored_results_seed(spark, sf_small, ws=ws)
    assert again.count() == n
    assert again.where(F.col("predictions").isNotNull() & (F.size("predictions") == 0)).count() > 0


def test_delimited_import_round_trip(spark, tmp_path):
    # Rows made up for the test: pipes, quotes, line breaks and empty text in fields.
    rows = [(1, "plain sentence", "[a, b]", "[a]"),
            (2, 'with "quotes" | and pipe', "[x]", None),
            (3, "two\nlines", "[]", "['p' 'q']"),
            (4, None, "[a b]", "")]
    df = spark.createDataFrame(rows, "record_id long, sentence string, gold_text string, predicted_text string")
    path = str(tmp_path / "results")
    (df.coalesce(1).write.option("header", "true").option("sep", "|").option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    got = {r["record_id"]: r for r in import_results(spark, path).collect()}
    assert got[1]["sentence"] == "plain sentence" and got[1]["gold"] == ["a", "b"]
    assert got[2]["sentence"] == 'with "quotes" | and pipe' and got[2]["predictions"] is None
    assert got[3]["sentence"] == "two\nlines" and got[3]["gold"] == [] and got[3]["predictions"] == ["p", "q"]
    assert got[4]["sentence"] is None and got[4]["gold"] == ["a", "b"] and got[4]["predictions"] is None


def test_chat_export_round_trip(spark, odd):
    lines = records.chat_dataset_jsonl_export(spark, odd).collect()
    examples = {r["example_id"]: r for r in records.chat_to_examples(spark, odd).collect()}
    assert len(lines) == len(examples)
    splits = pd.Series([r["split"] for r in lines]).value_counts().to_dict()
    chats = brute.table(odd, "chat_examples").drop_duplicates("example_id")
    valid = chats[chats.example_id.isin(examples)]
    assert splits == valid.split.value_counts().to_dict()
    for r in lines:
        obj = json.loads(r["line"])
        assert list(obj) == ["messages"] and [list(m) for m in obj["messages"]] == [["role", "content"]] * 3
        assert r["line"] == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def test_chat_dataset_tables(spark, sf_small):
    got = records.chat_dataset_build(spark, sf_small).collect()
    recs = brute.table(sf_small, "annotated_records")
    assert _split_counts(got) == {"train": int((recs.split == "train").sum()), "eval": int((recs.split == "test").sum())}
    for r in got:
        assert [m["role"] for m in r["messages"]] == ["system", "user", "assistant"]


def _split_counts(rows):
    out = {}
    for r in rows:
        out[r["split"]] = out.get(r["split"], 0) + 1
    return out


@pytest.mark.parametrize("name", ["baseline_eval_run", "finetuned_side_by_side_eval"])
def test_runs_are_logged(spark, sf_small, name):
    ws = Workspace(spark)
    out = getattr(inference, name)(spark, sf_small, ws=ws).collect()
    logged = ws.read("runs").collect()
    assert len(logged) == 2 * len(out)
    assert {r["metric"] for r in logged} == {"precision", "recall"}
    assert all(r["params"]["model"] for r in logged)
    n_test = int((brute.table(sf_small, "annotated_records").split == "test").sum())
    assert all(r["n_rows"] == n_test for r in out)


@pytest.mark.parametrize("job, valid, quarantine, key", [
    ("annotated_record_validation", "records_clean", "records_quarantine", "record_id"),
    ("chat_table_validation", "chat_valid", "chat_quarantine", "example_id"),
])
def test_validation_splits_rows_once(spark, odd, job, valid, quarantine, key):
    ws = Workspace(spark)
    checked = getattr(records, job)(spark, odd, ws=ws).collect()
    good = {r[key] for r in checked if r["is_valid"]}
    bad = {r[key]: r["reasons"] for r in checked if not r["is_valid"]}
    assert bad and good
    assert {r[key] for r in ws.read(valid).collect()} == good
    assert "reasons" not in ws.read(valid).columns
    assert {r[key]: r["reasons"] for r in ws.read(quarantine).collect()} == bad


def test_call_validation_splits_rows_once(spark, odd):
    from spanscore.plans.cleaning import response_log_validation
    ws = Workspace(spark)
    checked = response_log_validation(spark, odd, ws=ws).collect()
    bad = {r["response_id"] for r in checked if not r["is_valid"]}
    assert {r["response_id"] for r in ws.read("calls_quarantine").collect()} == bad
    assert ws.read("calls_valid").count() == len(checked) - len(bad)


def test_metrics_can_be_added_to_a_run(spark):
    ws = Workspace(spark)
    first = spark.createDataFrame([("exp", 7, "base", {"cleaner": "strict_list"}, 0.5, 0.25)],
                                  "experiment string, run_id long, run_name string, params map<string,string>, "
                                  "precision double, recall double")
    rn.log_runs(ws, first)
    more = first.select("experiment", "run_id", "run_name", "params", F.lit(0.1).alias("eval_loss"))
    table = rn.log_runs(ws, more, metrics=("eval_loss",)).collect()
    assert sorted((r["run_id"], r["metric"], r["value"]) for r in table) == \
        [(7, "eval_loss", 0.1), (7, "precision", 0.5), (7, "recall", 0.25)]
    seqs = {r["metric"]: r["seq"] for r in table}
    assert seqs["eval_loss"] > seqs["precision"]
