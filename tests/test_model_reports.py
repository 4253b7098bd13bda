"""Reports over models and extractors, and inference saved in parts, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

import brute
from spanscore.operators import inference as inf
from spanscore.plans import evaluation, extractors, inference, records, runs
from spanscore.sources.tables import Workspace
from spanscore.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def run_scores(folder):
    found = {}
    for r in brute.sets_frame(folder).itertuples():
        found.setdefault(r.run_id, []).append(brute.score(r.pred_set, r.gold_set))
    return found


def live_runs(folder):
    tracked = brute.table(folder, "tracker_runs")
    return tracked[(tracked.run_kind == "inference") & ~tracked.deleted]


def mean(values):
    return pytest.approx(sum(values) / len(values)) if values else None


def version(text):
    text = None if pd.isna(text) else text.strip()
    return int(text) if text and re.fullmatch(r"[+-]?\d+", text) else None


def words(text):
    return [] if pd.isna(text) else list(dict.fromkeys(w.lower() for w in re.findall("[A-Za-z]+", text)))


def test_model_quality_speed_cost(spark, folder, run_scores):
    calls = brute.table(folder, "model_responses").drop_duplicates("response_id")
    got = {r["model_name"]: r for r in evaluation.model_quality_speed_cost(spark, folder).collect()}
    groups = dict(list(live_runs(folder).groupby("model_name")))
    assert got.keys() == groups.keys()
    for name, group in groups.items():
        rows = [s for run in group.run_id for s in run_scores.get(run, [])]
        own = calls[calls.run_id.isin(group.run_id)]
        tokens = int(own.input_tokens.fillna(0).sum() + own.output_tokens.fillna(0).sum())
        timed = own[(own.status == "ok") & own.latency_ms.notna()].latency_ms.tolist()
        assert tuple(got[name])[1:] == (len(group), len(rows), mean([s[0] for s in rows]), mean([s[1] for s in rows]),
                                        mean(timed), tokens, pytest.approx(tokens / len(rows)) if rows else None)


def test_trained_version_scores(spark, folder, run_scores):
    ws = Workspace(spark)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in runs.trained_version_scores(spark, folder, ws).collect()}
    want = {}
    live = [(r.run_id, r.model_name, version(r.model_version)) for r in live_runs(folder).itertuples()]
    for v in brute.table(folder, "model_versions").itertuples():
        used = [run for run, name, number in live if name == v.model_name and number is not None and number == version(v.version)]
        if used and not pd.isna(v.source_run_id):
            rows = [s for run in used for s in run_scores.get(run, [])]
            want[(int(v.source_run_id), v.model_name, version(v.version))] = (
                len(used), len(rows), mean([s[0] for s in rows]), mean([s[1] for s in rows]))
    assert got == want
    logged = {(r["run_id"], r["params"]["model"], int(r["params"]["version"]), r["metric"]) for r in ws.read("runs").collect()}
    assert logged == {(*k, m) for k in want for m in ("precision", "recall")} if want else not logged


def test_entity_combinations(spark, folder):
    lexicon = {r["token"] for r in extractors.extractor_fit_lexicon(spark, folder).collect()}
    single, together = Counter(), Counter()
    for text in brute.table(folder, "annotated_records").paragraph:
        found = sorted(lexicon.intersection(words(text)))
        single.update(found)
        together.update(combinations(found, 2))
    got = extractors.entity_combinations(spark, folder).collect()
    assert len(got) == len(together)
    assert {tuple(r) for r in got} == {(a, b, n, single[a], single[b]) for (a, b), n in together.items()}


def test_chat_extractor(spark, folder):
    examples = [r.asDict() for r in records.chat_to_examples(spark, folder).collect()]
    seen, gold = Counter(), Counter()
    for e in examples:
        if e["split"] == "train":
            entities = {x.lower() for x in e["entities"]}
            seen.update(words(e["sentence"]))
            gold.update(w for w in words(e["sentence"]) if w in entities)
    lexicon = {w for w in gold if 2 * gold[w] >= seen[w]}
    test = brute.table(folder, "annotated_records").query("split == 'test'")
    sets = {"chat_eval": [(e["sentence"], e["entities"]) for e in examples if e["split"] == "eval"],
            "annotated_test": [(r.sentence, [s["text"] for s in brute.as_list(r.spans) or []]) for r in test.itertuples()]}
    ws = Workspace(spark)
    got = {r["eval_set"]: tuple(r)[1:] for r in extractors.chat_extractor_fit_eval(spark, folder, ws=ws).collect()}
    for name, rows in sets.items():
        scores = [brute.score([w for w in words(s) if w in lexicon], brute.entity_set(g)) for s, g in rows]
        assert got[name] == (len(lexicon), len(rows), mean([s[0] for s in scores]), mean([s[1] for s in scores]))
    assert {r["params"]["model"] for r in ws.read("runs").collect()} == {"token-lexicon"}


def stumbling(bad=None):
    """Made-up model that answers with the prompt's length and fails on one prompt."""
    def factory():
        def model(prompts):
            if bad in prompts:
                raise RuntimeError("model stopped")
            return [str(len(p)) for p in prompts]
        return model
    return factory


def test_parts_survive_a_stop(spark):
    ws = Workspace(spark)
    prompts = spark.createDataFrame([(i, None if i == 7 else "x" * i) for i in range(1, 34)], "record_id long, prompt string")
    with pytest.raises(Exception, match="model stopped"):
        inf.infer_in_parts(ws, prompts, "answers", stumbling("x" * 20), ["record_id"])
    before = {tuple(r) for r in ws.read("answers").collect()} if ws.exists("answers") else set()
    bad_part = ws.read("answers_plan").where("record_id = 20").first()["part"]
    assert {b[2] for b in before} == set(range(bad_part))
    calls = spark.sparkContext.accumulator(0)
    done = [tuple(r) for r in inf.infer_in_parts(ws, prompts, "answers", stumbling(), ["record_id"], calls=calls).collect()]
    assert before <= set(done)
    assert sorted(d[:2] for d in done) == [(i, None if i == 7 else str(i)) for i in range(1, 34)]
    assert max(Counter(d[2] for d in done).values()) <= 4
    assert calls.value == 32 - sum(1 for b in before if b[1] is not None)
    again = spark.sparkContext.accumulator(0)
    assert inf.infer_in_parts(ws, prompts, "answers", stumbling(), ["record_id"], calls=again).count() == 33
    assert again.value == 0


def test_parts_without_prompts(spark):
    nothing = spark.createDataFrame([], "record_id long, prompt string")
    assert inf.infer_in_parts(Workspace(spark), nothing, "answers", stumbling(), ["record_id"]).count() == 0


def test_incremental_save_answers_as_one_batch(spark, folder):
    parts = inference.inference_incremental_save(spark, folder)
    whole = inference.batch_infer_stub(spark, folder)
    assert sorted(map(tuple, parts.drop("part").collect())) == sorted(map(tuple, whole.collect()))


@pytest.mark.parametrize("files_per_batch", [1, 128])
def test_closed_hours_do_not_depend_on_batches(spark, folder, tmp_path, files_per_batch):
    calls = brute.table(folder, "model_responses")
    spark.read.parquet(f"{folder}/model_responses.parquet").repartition(3).write.parquet(f"{tmp_path}/model_responses.parquet")
    ws = Workspace(spark)
    jobs.closed_hours(spark, str(tmp_path), ws, max_files_per_trigger=files_per_batch)
    got = jobs.closed_hours(spark, str(tmp_path), ws).collect()  # a restart changes nothing
    newest = calls.logged_at.max()
    calls = calls.drop_duplicates("response_id").assign(hour=lambda c: c.requested_at.dt.floor("h"))
    closing = calls.hour + pd.Timedelta(hours=2)
    kept = calls[(calls.logged_at < closing) & (closing <= newest)]
    want = {(e, h.timestamp()): (len(g), int((g.status == "ok").sum()), int(g.output_tokens.fillna(0).sum()))
            for (e, h), g in kept.assign(hour=kept.hour.dt.tz_localize(None).dt.tz_localize("UTC")).groupby(["endpoint", "hour"])}
    assert {(r["endpoint"], r["hour"].timestamp()): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    late = spark.read.parquet(ws.path("calls_after_closing")).count() if (calls.logged_at >= closing).any() else 0
    assert late == (calls.logged_at >= closing).sum()
