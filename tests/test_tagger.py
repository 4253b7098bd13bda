"""The sequence tagger: decoding against all labellings, and names found in held-out sentences."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.entities import entity_set
from spanscore.operators import evaluation as ev
from spanscore.operators import tagger as tg
from spanscore.plans import extractors
from spanscore.plans.common import test_records as held_out
from spanscore.sources.tables import Workspace, read_table

SENTENCES = "record_id long, split string, sentence string, spans array<struct<text:string>>"


def test_decoding_finds_the_best_of_all_labellings(spark):
    draw = random.Random(1)
    steps = {f"{gap} {before}": {c: tg.IMPOSSIBLE if before + c == "OI" else draw.uniform(-3, 0) for c in "BIO"}
             for gap in ("space", "hyphen", "other") for before in "BIO"}
    rows = [[(draw.choice(["space", "hyphen", "other"]), *(draw.choice([draw.uniform(-4, 0), tg.IMPOSSIBLE]) for _ in "BI"), draw.uniform(-4, 0))
             for _ in range(draw.randint(0, 6))] for _ in range(150)]
    table = spark.createDataFrame([(r,) for r in rows], "words array<struct<gap:string,B:double,I:double,O:double>>")
    for row, (got,) in zip(rows, table.select(tg.best_labels(F.col("words"), steps)).collect()):
        def score(labels):
            return sum(steps[f"{w[0]} {before}"][c] + w["BIO".index(c) + 1] for w, before, c in zip(row, ["O", *labels], labels))
        assert score(got) == max(map(score, itertools.product("BIO", repeat=len(row))))


def test_words_are_labelled_by_the_longest_span(spark):
    rows = [(1, "train", "Take alpha acetate-7b, then ALPHA or beta.", [("alpha acetate-7b",), ("alpha",), (None,), ("gone",)]), (2, "train", "", None)]
    got = tg.labelled_words(spark.createDataFrame(rows, SENTENCES)).collect()
    assert [tuple(r) for r in got] == [
        ("take", "other", "O", "O"), ("alpha", "space", "O", "B"), ("acetate", "space", "B", "I"), ("7b", "hyphen", "I", "I"),
        ("then", "other", "I", "O"), ("alpha", "space", "O", "B"), ("or", "space", "B", "O"), ("beta", "space", "O", "O")]


def test_sentences_are_labelled_where_they_are_read(spark, sf_small, capsys):
    tg.labelled_words(read_table(spark, sf_small, "annotated_records")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_odd_sentences(spark):
    train = [(i, "train", f"We gave {name} acetate to them", [(f"{name} acetate",)]) for i, name in enumerate(["xarolol", "benolol", "vimolol"] * 5)]
    test = [(100, "test", None, None), (101, "test", "", []), (102, "test", "Nolol acetate, nolol acetate? ", None), (103, "test", "We gave them", None)]
    records = spark.createDataFrame(train + test, SENTENCES)
    model = tg.fit_tagger(records)
    got = {r["record_id"]: r["entities"] for r in tg.tag(records.where("split = 'test'"), model).collect()}
    assert got == {100: [], 101: [], 102: ["Nolol acetate", "nolol acetate"], 103: []}
    untrained = tg.tag(records, tg.fit_tagger(records.limit(0)))
    assert {tuple(r["entities"]) for r in untrained.collect()} == {()}


def test_held_out_names(spark, sf_mid):
    ws = Workspace(spark)
    found = extractors.phrase_tagger_extract(spark, sf_mid, ws=ws)
    test = held_out(spark, sf_mid)
    sentences = {r["record_id"]: r["sentence"] for r in test.select("record_id", "sentence").collect()}
    for record, entities in found.collect():
        at = 0
        for e in entities:
            at = sentences[record].index(e, at) + len(e)
    sets = ev.gold_sets(test).join(found, "record_id").withColumn("pred_set", entity_set("entities")).persist()
    assert sets.count() == len(sentences)
    precision, recall = ev.macro_scores(ev.row_scores(sets)).select("precision", "recall").first()
    lexicon = ev.gold_sets(test).join(extractors.extractor_apply_lexicon(spark, sf_mid), "record_id")
    base = ev.macro_scores(ev.row_scores(lexicon.withColumn("pred_set", entity_set(C.literal_list("response"))))).first()["recall"]
    assert precision > 0.9 and recall > 0.9 > base
    long = sets.select(F.explode("gold_set").alias("e"), "pred_set").where("e like '% %'")
    assert long.where("array_contains(pred_set, e)").count() > 0.7 * long.count() > 0
    logged = {r["metric"]: r["value"] for r in ws.read("runs").collect()}
    assert logged == {"precision": precision, "recall": recall} and ws.read("phrase_tagger").count() > 100
    sets.unpersist()
