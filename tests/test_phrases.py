"""Lexicon of whole names against plain Python, on whole tables and on made-up rows."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest

from spanscore.operators import phrases as ph
from spanscore.plans import extractors
from spanscore.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def cuts(text):
    """Places where a name may start or end."""
    letter = [unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" for c in text]
    return [i for i in range(len(text) + 1) if i in (0, len(text)) or not (letter[i - 1] and letter[i])]


def stretches(text, phrases, longest):
    """All ``(start, end, phrase)`` in ``text``; ``longest`` is the greatest length of a phrase."""
    places = cuts(text)
    return [(a, b, text[a:b].lower()) for i, a in enumerate(places) for b in places[i + 1:]
            if b - a <= longest and text[a:b].lower() in phrases]


def fitted(records):
    own = {r["record_id"]: {p for s in r["spans"] or [] if s["text"] is not None and (p := s["text"].strip(SPACE).lower())}
           for r in records if r["split"] == "train" and r["sentence"] is not None}
    every = set().union(*own.values())
    longest = max(map(len, every), default=0)
    n, gold = Counter(), Counter()
    for r in records:
        if r["record_id"] in own:
            for phrase in {p for _, _, p in stretches(r["sentence"], every, longest)}:
                n[phrase] += 1
                gold[phrase] += phrase in own[r["record_id"]]
    return {p for p in n if gold[p] and 2 * gold[p] >= n[p]}


def read_longest(text, lexicon):
    found, end = [], 0
    for a, b, phrase in sorted(stretches(text or "", lexicon, max(map(len, lexicon), default=0)), key=lambda s: (s[0], -s[1])):
        if a >= end:
            found.append((a, b, text[a:b], phrase))
            end = b
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_phrases_match_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = read_table(spark, root, "annotated_records").collect()
    lexicon = fitted(records)
    assert any(" " in p for p in lexicon)
    got = {r["record_id"]: r["entities"] for r in extractors.phrase_lexicon_extract(spark, root).collect()}
    assert got == {r["record_id"]: [m[3] for m in read_longest(r["sentence"], lexicon)] for r in records if r["split"] == "test"}
    marked = {tuple(r) for r in extractors.paragraph_entity_mentions(spark, root).collect()}
    assert marked == {(r["record_id"], *m) for r in records for m in read_longest(r["paragraph"], lexicon)}


def test_odd_names(spark):
    spans = "record_id long, split string, sentence string, spans array<struct<text:string>>"
    sentence = "The big Apple pie, an apple-7b (ΟΔΟΣ) and pineapple; İlk apple pies a.b."
    rows = [(1, "train", sentence, [("big apple",), (" Apple pie\n",), ("apple",), ("apple-7b",), ("(οδος)",), ("İLK",), (None,), ("",), ("a.b.",)]),
            (2, "train", None, [("ghost",)]), (3, "train", "apple ghost apple", None), (4, "test", "", []), (5, "train", "ghost", [("ghost",)])]
    records = spark.createDataFrame(rows, spans)
    lexicon = ph.fit_phrases(records)
    assert {r["phrase"] for r in lexicon.collect()} == fitted(records.collect()) == {
        "big apple", "apple pie", "apple", "apple-7b", "(οδος)", "i̇lk", "a.b.", "ghost"}
    found = ph.mentions(records.where("sentence is not null"), lexicon, "sentence").where("record_id = 1").orderBy("char_start").collect()
    assert [r["text"] for r in found] == ["big Apple", "apple-7b", "(ΟΔΟΣ)", "İlk", "apple", "a.b."]
    assert all(sentence[r["char_start"]:r["char_end"]] == r["text"] for r in found)
    assert ph.mentions(records, lexicon.limit(0), "sentence").count() == 0


def test_paragraphs_are_read_once_and_stay_out_of_joins(spark, sf_small, capsys):
    records = read_table(spark, sf_small, "annotated_records")
    lexicon = spark.createDataFrame([("aspirin", "Aspirin")], "phrase string, written string")
    ph.mentions(records, lexicon, "paragraph").explain()
    plan = capsys.readouterr().out
    assert plan.count("paragraph:string") == 1
    # The exchange above that scan carries the phrases found, not the paragraphs.
    assert "Exchange" not in plan[plan.index("posexplode"):plan.index("paragraph:string")]


def test_first_words_may_share_a_bucket(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "Beta blocker or alpha, beta")], "record_id long, sentence string")
    lexicon = spark.createDataFrame([("alpha", "alpha"), ("beta blocker", "beta blocker")], "phrase string, written string")
    monkeypatch.setattr(ph, "BUCKETS", 1)
    assert {tuple(r) for r in ph.mentions(texts, lexicon, "sentence").collect()} == {
        (1, 0, 12, "Beta blocker", "beta blocker"), (1, 16, 21, "alpha", "alpha")}
