"""Truth tables of the four response cleaners.

The raw responses below are made up for the test; they cover the formats
models produce: plain and quoted lists, prose around a list, trailing
commas, line breaks, tuples, NULL items and empty text.
"""

from __future__ import annotations

import pytest
from spanscore.functions import cleaners as C
from spanscore.functions.text import normalized_sentence

E = []  # empty array

# raw, strict_list, loose_list, literal_list, embedded_json
CASES = [
    ("[a, b]", ["a", "b"], ["a", "b"], E, E),
    ('["a", "b"]', ['"a"', '"b"'], ['"a"', '"b"'], ["a", "b"], ["a", "b"]),
    ("['a', 'b']", ["'a'", "'b'"], ["a", "b"], ["a", "b"], E),
    ("['a' 'b']", ["'a' 'b'"], ["a", "b"], E, E),
    ("[a b]", ["a b"], ["a", "b"], E, E),
    ("[a , b]", ["a ", "b"], ["a ", "b"], E, E),
    ('["a",]', ['"a"', ""], ['"a"', ""], ["a"], E),
    ('["a, b"]', ['"a', 'b"'], ['"a', 'b"'], ["a, b"], ["a, b"]),
    ('["a]b"]', E, E, ["a]b"], E),
    ("[a, b]\n", ["a", "b"], ["a", "b"], E, E),
    ('["a",\n"b"]', ['"a"', '"b"'], ['"a"', '"b"'], ["a", "b"], E),
    ('Found: ["a"]', E, E, E, ["a"]),
    ('["a"] done', E, E, E, ["a"]),
    ('see [1] then ["a"]', E, E, E, ["1"]),
    ('["a", null]', ['"a"', "null"], ['"a"', "null"], E, ["a", None]),
    ('("a", "b")', E, E, E, E),
    ("[]", E, E, E, E),
    ("", E, E, E, E),
    (" [a, b]", E, E, E, E),
    ("[a, b]\r\n", ["a", "b"], ["a", "b"], E, E),
    ("[a, b]\n\n", E, E, E, E),
    ("[A, B]", ["A", "B"], ["A", "B"], E, E),
    ("[,]", ["", ""], ["", ""], E, E),
    ("[ a b ]", [" a b "], ["", "a", "b", ""], E, E),
    ("['it\\'s', \"x\"]", ["'it\\'s'", '"x"'], ["it\\s", '"x"'], ["it's", "x"], E),
    ('[\n  "a" ,\n  "b"\n]', ['\n  "a" ', '"b"\n'], ['\n  "a" ', '"b"\n'], ["a", "b"], E),
    ('[["a"]]', E, E, E, E),
    ('["a"]\n["b"]', E, E, E, ["a"]),
    ("[1, 2]", ["1", "2"], ["1", "2"], E, ["1", "2"]),
    ('["é", "β-x"]', ['"é"', '"β-x"'], ['"é"', '"β-x"'], ["é", "β-x"], ["é", "β-x"]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(i, raw) for i, (raw, *_) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "i int, raw string")
    out = df.select("i", *[C.by_name(n, "raw").alias(n) for n in C.CLEANERS]).collect()
    return {r["i"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_truth_table(cleaned, i):
    raw, strict, loose, literal, embedded = CASES[i]
    row = cleaned[i]
    assert row["strict_list"] == strict, raw
    assert row["loose_list"] == loose, raw
    assert row["literal_list"] == literal, raw
    assert row["embedded_json"] == embedded, raw


def test_null_response(cleaned):
    row = cleaned[len(CASES)]
    assert row["strict_list"] is None
    assert row["loose_list"] is None
    assert row["literal_list"] == []
    assert row["embedded_json"] == []


def test_named_cleaner_falls_back_to_strict(spark):
    df = spark.createDataFrame([("x", "['a']"), ("literal_list", "['a']"), (None, "['a']")], "c string, r string")
    got = [r[0] for r in df.select(C.named_cleaner(C.valid_cleaner("c"), "r")).collect()]
    assert got == [["'a'"], ["a"], ["'a'"]]


def test_cleaners_stay_in_the_jvm(spark, capsys):
    df = spark.createDataFrame([("[a]",)], "raw string")
    df.select(*[C.by_name(n, "raw") for n in C.CLEANERS]).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan


def test_white_space_numbers_and_line_ends(spark):
    """Made-up responses with rare white space and unusual numbers."""
    def one(column, text):
        return spark.createDataFrame([(text,)], "r string").select(column("r").alias("x")).first()["x"]

    assert one(C.literal_list, "['a b',\f\"c\",\x0b'd\te' ]") == ["a b", "c", "d\te"]
    assert one(C.embedded_json, "x [1.50, 1e3, \"2.50, 3\", true, null, 12345678901234567890.10]") == [
        "1.50", "1e3", "2.50, 3", "true", None, "12345678901234567890.10"]
    assert one(C.embedded_json, '[{"a":1},{}]') == ['{"a":1}', "{}"] and one(C.embedded_json, '[{}, 1.50, "-2.0"]') == ["{}", "1.50", "-2.0"]
    assert one(C.embedded_json, "[NaN]") == [] and one(C.embedded_json, "[+INF]") == []
    assert one(normalized_sentence, " Abc \r") == "abc \r"

