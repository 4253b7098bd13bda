"""Budgeted model calls, covering chat tables and the gain of bought examples, against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from spanscore.operators import inference as inf
from spanscore.operators import records as rec
from spanscore.plans import extractors, inference, records
from spanscore.sources.tables import Workspace, read_table


@pytest.mark.parametrize("n", [0, 3, 4000])
def test_calls_are_filled_up_to_the_budget(spark, n):
    draw = random.Random(n)

    def answer(prompts):
        """A model that refuses calls over the budget, made up for the test."""
        assert len(prompts) == 1 or sum(-(-len(p) // 4) for p in prompts) <= 1000
        return [f"{len(prompts)} {p[:3]}" for p in prompts]

    texts = [None, "", "x" * 9000, *[draw.choice("abc") * draw.randint(1, 400) for _ in range(n)]][:n + 3 if n else 0]
    prompts = spark.createDataFrame(list(enumerate(texts)), "id long, prompt string")
    rows = inf.infer_by_budget(Workspace(spark), prompts, "answers", lambda: answer, "id", 1000).collect()
    assert len(rows) == len(texts)
    calls = defaultdict(list)
    for r in rows:
        text = texts[r["id"]]
        if text is None:
            assert r["n_tokens"] is r["response"] is r["call"] is None
        else:
            assert r["n_tokens"] == -(-len(text) // 4)
            calls[r["call"]].append(r)
    for own in calls.values():
        assert len(own) == 1 or sum(r["n_tokens"] for r in own) <= 1000
        assert all(r["response"] == f"{len(own)} {texts[r['id']][:3]}" for r in own)  # answered together
    total = sum(r["n_tokens"] for own in calls.values() for r in own if r["n_tokens"] <= 1000)
    assert len(calls) <= 1.2 * total / 1000 + 2


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_token_budget_infer(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = inference.token_budget_infer(spark, root).collect()
    assert {r["record_id"]: r["response"] for r in rows} == dict(inference.batch_infer_stub(spark, root).collect())
    used = Counter()
    for r in rows:
        if r["call"] is not None:
            used[r["call"]] += r["n_tokens"]
    assert max(used.values()) <= 22_000 and len(used) <= 1.2 * sum(used.values()) / 22_000 + 1


def one_after_another(holdings):
    left, held, chosen = dict(holdings), set(), []
    while left:
        best = min(left, key=lambda r: (-len(left[r] - held), r))
        if not left[best] - held:
            break
        chosen.append((len(chosen) + 1, best, len(left[best] - held)))
        held |= left.pop(best)
    return chosen


def test_cover_equals_choosing_one_after_another(spark):
    draw = random.Random(5)
    for size in (1, 30, 120):
        holdings = {i: {f"e{min(int(draw.expovariate(0.1)), 60)}" for _ in range(draw.randint(0, 6))} for i in range(size)}
        table = spark.createDataFrame([(i, sorted(e)) for i, e in holdings.items()], "record_id long, entities array<string>")
        assert [tuple(r) for r in rec.cover(table).orderBy("position").collect()] == one_after_another(holdings)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_chat_cover_dataset(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ws = Workspace(spark)
    got = [tuple(r) for r in records.chat_cover_dataset(spark, root, ws=ws).orderBy("position").collect()]
    held = {r["record_id"]: {s["text"].lower() for s in r["spans"] or [] if s["text"] is not None}
            for r in read_table(spark, root, "annotated_records").collect() if r["split"] == "train" and r["sentence"] is not None}
    assert got == one_after_another(held)
    messages = {r["record_id"]: r["messages"] for r in records.chat_messages(spark, root).collect()}
    assert sorted(map(str, (r["messages"] for r in ws.read("chat_train_cover").collect()))) == sorted(str(messages[r]) for _, r, _ in got)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_vendor_batch_gain(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    def words(text):
        return {w.lower() for w in re.findall("[A-Za-z]+", text)}

    rows = read_table(spark, root, "annotated_records").collect()
    train = [(r["sentence"], [s["text"] for s in r["spans"] or []]) for r in rows if r["split"] == "train" and r["sentence"] is not None]
    test = [(words(r["sentence"] or ""), {(s["text"] or "none").lower() for s in r["spans"] or []}) for r in rows if r["split"] == "test"]
    batch = {r["example_id"]: r["vendor_batch"] for r in read_table(spark, root, "chat_examples").collect()}
    bought = defaultdict(list, {b: [] for b in batch.values()})
    for r in records.chat_to_examples(spark, root).collect():
        if r["split"] == "train":
            bought[batch[r["example_id"]]].append((r["sentence"], r["entities"]))

    def counts(examples):
        seen, gold = Counter(), Counter()
        for sentence, entities in examples:
            own = words(sentence)
            seen.update(own)
            gold.update(own & {re.sub("[A-Z]", lambda m: m[0].lower(), e) for e in entities if e is not None})
        return seen, gold

    def scores(*parts):
        seen, gold = (sum(c, Counter()) for c in zip(*parts))
        lexicon = {w for w in gold if 2 * gold[w] >= seen[w]}
        found = [(own & lexicon, labels) for own, labels in test]
        return [sum(len(p & g) / max(1, len((p, g)[side])) for p, g in found) / len(found) for side in (0, 1)]

    base = counts(train)
    got = {r["vendor_batch"]: tuple(r)[1:] for r in extractors.vendor_batch_gain(spark, root).collect()}
    assert got.keys() == bought.keys()
    for name, examples in list(bought.items())[:12]:
        assert got[name] == pytest.approx((len(examples), *scores(base, counts(examples)), *scores(base)))
