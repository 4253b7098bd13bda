"""Rearranged texts against plain Python and back; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from spanscore.llm import fill_in_middle as fim

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def rearranged(key, text, rate, spm_rate):
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(TOKEN, text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("group_bytes", [1, 300, 1 << 22])
@pytest.mark.parametrize("rate, spm_rate", [(50, 80), (100, 50)])
def test_texts_are_rearranged_and_restored(spark, monkeypatch, group_bytes, rate, spm_rate):
    draw = random.Random(3)
    bits = ["a", "é", "\U0001f600", " ", "\n", "\x0b", "\x85", " ", "<", "P>", "S", "M>", "word", "  "]
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "<P>", "a<M>b", "P>x y", "a b <", *["".join(draw.choices(bits, k=draw.randint(1, 60))) for _ in range(300)],
             "long words " * 30_000]
    keys = [*range(len(texts) - 2), None, 7]
    docs = spark.createDataFrame(list(zip(keys, texts, range(len(texts)))), "doc_id long, text string, form long").withColumnRenamed("form", "place")
    docs = docs.withColumns({"form": docs.place, "output": docs.place})  # clashing names

    def small_groups(rows, run, schema):
        def sized(batch):
            fim.GROUP_BYTES = group_bytes  # in the task
            return run(batch)
        return original(rows, sized, schema)

    original = fim.map_rows
    monkeypatch.setattr(fim, "map_rows", small_groups)
    rows = fim.restored(fim.fill_in_middle(docs, rate=rate, spm_rate=spm_rate)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["place"]]
        assert tuple(r[c] for c in ("n_tokens", "form", "prefix_chars", "middle_chars", "output")) == rearranged(
            r["doc_id"], text or "", rate, spm_rate)
        assert r["text"] == text and r["restored"] == (text or "")


def test_empty_table(spark):
    made = fim.restored(fim.fill_in_middle(spark.createDataFrame([], "doc_id string, text string")))
    assert made.columns == ["doc_id", "text", "n_tokens", "form", "prefix_chars", "middle_chars", "output", "restored"]
    assert made.count() == 0
