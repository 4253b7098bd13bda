"""Streaming jobs over files that land in two steps, and model call accounting.

The landing folder is filled by the test: the input table is split into
two parquet files by record parity, the first lands, the job runs and stops,
the second lands and the job restarts from its checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from spanscore.models import RuleListModel, RuleListModelFactory
from spanscore.operators import inference as inf
from spanscore.plans import cleaning, evaluation, inference, runs
from spanscore.plans.inference import retry_until_complete
from spanscore.sources.tables import Workspace, prompt_text
from spanscore.streaming import jobs as sj


def _land(spark, src_folder, name, landing, part, key):
    df = spark.read.parquet(f"{src_folder}/{name}.parquet").where((F.col(key) % 2) == part)
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/_stage_{name}_{part}")
    staged = [f for f in os.listdir(f"{landing}/_stage_{name}_{part}") if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    os.rename(f"{landing}/_stage_{name}_{part}/{staged[0]}", f"{landing}/{name}-part{part}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def test_stream_cleaning_restart(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "model_responses", landing, 0, "response_id")
    first = sj.response_cleaning(spark, landing, ws).count()
    _land(spark, odd, "model_responses", landing, 1, "response_id")
    out = sj.response_cleaning(spark, landing, ws)
    assert sj.response_cleaning(spark, landing, ws).count() == out.count()
    total = len(brute.table(odd, "model_responses"))
    assert first < total and out.count() == total
    got = Counter(r["response_id"] for r in out.collect())
    want = Counter(brute.table(odd, "model_responses").response_id)
    assert got == want


def test_stream_run_scores_equal_batch(spark, odd, landing):
    ws = Workspace(spark)
    runs_df = spark.read.parquet(f"{odd}/tracker_runs.parquet")
    recs = spark.read.parquet(f"{odd}/annotated_records.parquet")
    _land(spark, odd, "model_responses", landing, 1, "response_id")
    sj.run_scores(spark, landing, ws, runs_df, recs)
    _land(spark, odd, "model_responses", landing, 0, "response_id")
    streamed = {r["run_id"]: r for r in sj.run_scores(spark, landing, ws, runs_df, recs).collect()}
    batch = {r["run_id"]: r for r in evaluation.macro_precision_recall(spark, odd).collect()}
    assert set(streamed) == set(batch)
    for k, b in batch.items():
        assert streamed[k]["n_rows"] == b["n_rows"]
        assert streamed[k]["precision"] == pytest.approx(b["precision"])
        assert streamed[k]["recall"] == pytest.approx(b["recall"])


def test_stream_run_status_equal_batch(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "training_events", landing, 1, "seq")
    sj.run_status(spark, landing, ws)
    _land(spark, odd, "training_events", landing, 0, "seq")
    streamed = _rows(sj.run_status(spark, landing, ws))
    assert streamed == _rows(runs.training_run_status(spark, odd))


def test_stream_silent_runs_are_corrected_by_late_events(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "training_events", landing, 1, "seq")
    early = _rows(sj.silent_runs(spark, landing, ws))
    _land(spark, odd, "training_events", landing, 0, "seq")
    late = _rows(sj.silent_runs(spark, landing, ws))
    whole = _rows(sj.silent_runs(spark, odd, Workspace(spark), max_files_per_trigger=1))
    assert late == whole == _rows(sj.silent_runs(spark, landing, ws)) and early != late


def test_stream_split_ingest_exactly_once(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "annotated_records", landing, 0, "record_id")
    sj.split_ingest(spark, landing, ws)
    _land(spark, odd, "annotated_records", landing, 1, "record_id")
    sj.split_ingest(spark, landing, ws)
    got = _rows(sj.split_ingest(spark, landing, ws))
    from spanscore.plans.records import annotated_split_ingest
    assert got == _rows(annotated_split_ingest(spark, odd))


def test_stream_throughput_equal_batch(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "model_responses", landing, 0, "response_id")
    _land(spark, odd, "model_responses", landing, 1, "response_id")
    streamed = _rows(sj.endpoint_throughput(spark, landing, ws, lateness="3650 days"))
    assert streamed == _rows(cleaning.endpoint_hourly_throughput(spark, odd))


def test_stream_inference_restart(spark, sf_small, landing):
    ws = Workspace(spark)
    instruction = prompt_text(spark, sf_small, 101)
    _land(spark, sf_small, "annotated_records", landing, 0, "record_id")
    sj.batch_inference(spark, landing, ws, instruction, RuleListModelFactory(instruction))
    _land(spark, sf_small, "annotated_records", landing, 1, "record_id")
    got = _rows(sj.batch_inference(spark, landing, ws, instruction, RuleListModelFactory(instruction)))
    recs = brute.table(sf_small, "annotated_records")
    test = recs[recs.split == "test"]
    model = RuleListModel(instruction)
    want = sorted(((r.record_id, None if r.sentence is None else model.answer(instruction + r.sentence))
                   for r in test.itertuples()), key=repr)
    assert got == want


def test_model_called_once_per_prompt(spark, sf_small):
    calls = spark.sparkContext.accumulator(0)
    out = inference.batch_infer_stub(spark, sf_small, calls=calls)
    rows = out.collect()
    out.count()
    non_null = sum(1 for r in rows if r["response"] is not None)
    assert calls.value == non_null
    recs = brute.table(sf_small, "annotated_records")
    assert len(rows) == int((recs.split == "test").sum())


def test_resume_calls_only_unsaved_prompts(spark, sf_small):
    ws = Workspace(spark)
    instruction = prompt_text(spark, sf_small, 101)
    prompts = (spark.read.parquet(f"{sf_small}/annotated_records.parquet").where(F.col("split") == "test")
               .select("record_id", F.concat(F.lit(instruction), "sentence").alias("prompt")))
    factory = RuleListModelFactory(instruction)
    saved = inf.batch_infer(prompts.where(F.col("record_id") % 3 == 0), factory)
    ws.overwrite(saved.select("record_id", "response"), "ck")
    before = _rows(ws.read("ck"))
    calls = spark.sparkContext.accumulator(0)
    after = inf.resume_inference(ws, prompts, "ck", factory, ["record_id"], calls=calls)
    rows = _rows(after)
    n_test = prompts.count()
    assert len(rows) == n_test and len({r[0] for r in rows}) == n_test
    assert set(before) <= set(rows)
    todo = prompts.where((F.col("record_id") % 3 != 0) & F.col("prompt").isNotNull()).count()
    assert calls.value == todo
    again = spark.sparkContext.accumulator(0)
    assert _rows(inf.resume_inference(ws, prompts, "ck", factory, ["record_id"], calls=again)) == rows
    assert again.value == 0


def test_only_inference_leaves_the_jvm(spark, sf_small, capsys):
    evaluation.macro_precision_recall(spark, sf_small).explain()
    assert "ArrowEval" not in capsys.readouterr().out
    instruction = prompt_text(spark, sf_small, 101)
    df = spark.createDataFrame([("x",)], "prompt string")
    inf.batch_infer(df, RuleListModelFactory(instruction)).explain()
    assert "ArrowEval" in capsys.readouterr().out


def test_batch_size_and_parallelism_keep_answers(spark, sf_small):
    instruction = prompt_text(spark, sf_small, 101)
    prompts = (spark.read.parquet(f"{sf_small}/annotated_records.parquet").where(F.col("split") == "test")
               .select("record_id", F.concat(F.lit(instruction), "sentence").alias("prompt")))
    factory = RuleListModelFactory(instruction)
    plain = _rows(inf.batch_infer(prompts, factory).select("record_id", "response"))
    chunked = _rows(inf.batch_infer(prompts, factory, batch_size=3, num_partitions=5).select("record_id", "response"))
    assert plain == chunked


class _FlakyFactory:
    """Model whose calls fail at random half of the time, to exercise the resend passes."""

    def __init__(self, instruction):
        self.instruction = instruction

    def __call__(self):
        import random
        model = RuleListModel(self.instruction)

        def call(prompts):
            if random.random() < 0.5:
                raise RuntimeError("endpoint unavailable")
            return model(prompts)
        return call


def test_retry_until_complete(spark, sf_mid):
    import sys

    from pyspark import cloudpickle

    from spanscore.plans.common import default_run_pair, latest_of_run
    # The flaky model lives in this test module, which workers cannot import.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ws = Workspace(spark)
    instruction = prompt_text(spark, sf_mid, 101)
    out = inference.inference_retry_until_complete(spark, sf_mid, max_passes=30,
                                                   model_factory=_FlakyFactory(instruction), ws=ws).collect()
    recs = brute.table(sf_mid, "annotated_records")
    test = recs[recs.split == "test"]
    assert len(out) == len(test)
    by_id = {r["record_id"]: r for r in out}
    run_id = default_run_pair(spark, sf_mid)[0]
    before = {r["record_id"]: r for r in latest_of_run(spark, sf_mid, run_id).collect()}
    model = RuleListModel(instruction)
    resent = 0
    for r in test.itertuples():
        row, b = by_id[r.record_id], before.get(r.record_id)
        if b is not None and b["status"] == "ok" and b["response"] is not None:
            assert (row["pass"], row["response"], row["attempt"]) == (0, b["response"], b["attempt"])
        elif r.sentence is None:
            assert row["pass"] == 0 and row["response"] is None
        else:
            resent += 1
            assert row["status"] == "ok" and row["pass"] > 0
            assert row["response"] == model.answer(instruction + r.sentence)
    assert resent > 0


def test_backlog_in_bounded_batches(spark, odd, landing):
    ws = Workspace(spark)
    _land(spark, odd, "training_events", landing, 0, "seq")
    _land(spark, odd, "training_events", landing, 1, "seq")
    streamed = _rows(sj.run_status(spark, landing, ws, max_files_per_trigger=1))
    assert streamed == _rows(runs.training_run_status(spark, odd))
    assert ws.read("run_status").agg(F.max("applied_batch")).first()[0] == 1


@pytest.mark.parametrize("files_per_batch", [1, 128])
def test_throughput_does_not_depend_on_batches(spark, odd, landing, files_per_batch):
    ws = Workspace(spark)
    calls = spark.read.parquet(f"{odd}/model_responses.parquet")
    calls.repartitionByRange(3, F.desc("requested_at")).write.parquet(f"{landing}/model_responses.parquet")
    got = sj.endpoint_throughput(spark, landing, ws, lateness="6 hours", max_files_per_trigger=files_per_batch)
    late = calls.where("logged_at > requested_at + interval 6 hours")
    counted = calls.exceptAll(late).select("response_id").distinct().count()
    assert late.count() and got.agg(F.sum("n_calls")).first()[0] == counted
    assert spark.read.parquet(ws.path("late_calls")).count() == late.count()


def test_streams_read_folders_of_part_files(spark, odd, landing):
    ws = Workspace(spark)
    for name in ("training_events", "annotated_records", "model_responses"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    assert _rows(sj.run_status(spark, landing, ws)) == _rows(runs.training_run_status(spark, odd))
    assert sj.split_ingest(spark, landing, ws).count() == spark.read.parquet(f"{odd}/annotated_records.parquet").count()
    cleaned = sj.response_cleaning(spark, landing, ws)
    assert cleaned.count() == spark.read.parquet(f"{odd}/model_responses.parquet").count()


def test_one_bad_prompt_leaves_the_others_answered(spark):
    class Failing:
        def __call__(self):
            def answer(prompts):
                if any("bad" in p for p in prompts):
                    raise ValueError("made up for the test")
                return ["[a]"] * len(prompts)
            return answer

    prompts = spark.createDataFrame([(i, "bad" if i == 4 else f"p{i}") for i in range(13)], "record_id long, prompt string")
    state = spark.createDataFrame([], "record_id long, attempt int, status string, response string")
    rows = retry_until_complete(Workspace(spark), state, prompts, Failing()).collect()
    assert len(rows) == 13 and [r.record_id for r in rows if r.response is None] == [4]


def test_snapshot_tables_keep_one_complete_version(spark):
    ws = Workspace(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    sj.replace_rows(ws, "small", first, ["k"], 0)
    sj.replace_rows(ws, "small", spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), ["k"], 1)
    # A replayed batch changes nothing.
    sj.replace_rows(ws, "small", spark.createDataFrame([(1, "x")], "k long, v string"), ["k"], 1)
    assert _rows(sj.latest_snapshot(ws, "small")) == [(1, "a"), (2, "B"), (3, "c")]
    assert [r[0] for r in ws.read("small").select("applied_batch").distinct().collect()] == [1]


def test_streams_before_any_file_lands(spark, sf_small, landing):
    os.makedirs(landing, exist_ok=True)
    ws = Workspace(spark)
    instruction = prompt_text(spark, sf_small, 101)
    runs_df = spark.read.parquet(f"{sf_small}/tracker_runs.parquet")
    recs = spark.read.parquet(f"{sf_small}/annotated_records.parquet")
    results = [
        sj.response_cleaning(spark, landing, ws),
        sj.batch_inference(spark, landing, ws, instruction, RuleListModelFactory(instruction)),
        sj.split_ingest(spark, landing, ws),
        sj.endpoint_throughput(spark, landing, ws),
        sj.run_status(spark, landing, ws),
        sj.run_scores(spark, landing, ws, runs_df, recs),
    ]
    assert [df.count() for df in results] == [0] * 6
    assert results[4].columns == ["run_id", "status", "last_event_type", "n_events"]


def test_snapshot_table_after_an_empty_first_batch(spark):
    ws = Workspace(spark)
    sj.replace_rows(ws, "small", spark.createDataFrame([], "k long, v string"), ["k"], 0)
    assert sj.latest_snapshot(ws, "small").count() == 0
    sj.replace_rows(ws, "small", spark.createDataFrame([(1, "a")], "k long, v string"), ["k"], 1)
    assert _rows(sj.latest_snapshot(ws, "small")) == [(1, "a")]
