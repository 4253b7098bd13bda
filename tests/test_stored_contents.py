"""Contents of saved tables and chat messages against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from brute import latest_calls, strict, table
from spanscore.models import RuleListModel
from spanscore.plans import evaluation, inference, records, runs
from spanscore.sources.tables import Workspace


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain(value):
    """NaN and NULL as None, nested values as tuples."""
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return None if value is None or value != value else value


def annotated(folder):
    """``(record_id, split, sentence, gold texts)`` of every record."""
    return [(plain(r.record_id), plain(r.split), plain(r.sentence), None if r.spans is None else [s["text"] for s in r.spans])
            for r in table(folder, "annotated_records").itertuples()]


def prompt(folder, prompt_id=101):
    return {r.prompt_id: r.text for r in table(folder, "prompt_templates").itertuples()}.get(prompt_id)


def messages(instruction, sentence, gold):
    target = None if gold is None else json.dumps(gold, separators=(",", ":"), ensure_ascii=False)
    return (("system", instruction), ("user", sentence), ("assistant", target))


def test_chat_messages_and_tables(spark, folder):
    instruction, rows = prompt(folder), annotated(folder)
    got = Counter((r["record_id"], plain(r["messages"])) for r in records.chat_messages(spark, folder).collect())
    assert got == Counter((i, messages(instruction, s, g)) for i, _, s, g in rows)
    built = Counter((r["split"], plain(r["messages"])) for r in records.chat_dataset_build(spark, folder).collect())
    names = {"train": "train", "test": "eval"}
    assert built == Counter((names[split], messages(instruction, s, g)) for _, split, s, g in rows if split in names)


def test_second_model_beside_stored_answers(spark, folder):
    run = int(table(folder, "model_responses")["run_id"].min())
    first = {r.record_id: strict(plain(r.response)) for r in latest_calls(table(folder, "model_responses")).itertuples() if r.run_id == run}
    instruction = prompt(folder)
    model = RuleListModel(instruction)
    tests = [(i, s, g) for i, split, s, g in annotated(folder) if split == "test"]
    got = Counter(plain(tuple(r)) for r in inference.side_by_side_infer(spark, folder, run_id=run).select(
        "record_id", "gold", "first_predictions", "second_response").collect())
    assert got == Counter(plain((i, g, first.get(i), None if s is None else model.answer(instruction + s))) for i, s, g in tests)
    seeded = Counter(plain(tuple(r)) for r in inference.stored_results_seed(spark, folder, run_id=run).select(
        "record_id", "sentence", "gold", "predictions").collect())
    assert seeded == Counter(plain((i, s, g, first.get(i))) for i, s, g in tests)


def test_recorded_runs_keep_parameters_and_prompt(spark, sf_small):
    tracked = {r.run_id: r for r in table(sf_small, "tracker_runs").itertuples()}
    want = {}
    for r in evaluation.run_scoreboard(spark, sf_small).where("n_rows > 0").collect():
        run = tracked[r["run_id"]]
        params, text = dict(run.params or {}), prompt(sf_small, run.prompt_id)
        params |= {"prompt": text} if text is not None else {}
        for metric in ("precision", "recall"):
            want[r["run_id"], metric] = run.experiment, run.run_name, params, r[metric]
    got = {(r["run_id"], r["metric"]): (r["experiment"], r["run_name"], r["params"], r["value"]) for r in runs.record_run(spark, sf_small).collect()}
    assert got.keys() == want.keys() and got
    for key, (experiment, name, params, value) in want.items():
        assert got[key][:3] == (experiment, name, params) and got[key][3] == pytest.approx(value)


def test_second_write_replaces_the_first(spark):
    ws = Workspace(spark)
    ws.overwrite(spark.range(5), "numbers")
    assert [r["id"] for r in ws.overwrite(spark.range(7, 9), "numbers").orderBy("id").collect()] == [7, 8]


def test_case_variants(spark, folder):
    spellings = defaultdict(Counter)
    for _, _, _, gold in annotated(folder):
        for text in gold or ():
            if text is not None:
                spellings[text.lower()][text] += 1
    want = {e: (sorted(c), sum(c.values())) for e, c in spellings.items() if len(c) > 1}
    assert {r["entity"]: (r["variants"], r["n_mentions"]) for r in records.gold_case_variants(spark, folder).collect()} == want
