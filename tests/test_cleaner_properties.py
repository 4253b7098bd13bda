"""Property tests: the Spark cleaners against plain Python on random text.

The random responses are made up for the test from an alphabet of list
punctuation, quotes and white space, so that most of them are near misses
of a valid list.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from spanscore.functions import cleaners as C
from spanscore.functions.entities import to_json_list

LIST_TEXT = st.text(alphabet="ab ,'\"[]\n\t", max_size=14)


def _clean_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    rows = df.select("i", "raw", *[C.by_name(n, "raw").alias(n) for n in C.CLEANERS]).collect()
    return sorted(rows, key=lambda r: r["i"])


@settings(max_examples=6, deadline=None)
@given(st.lists(LIST_TEXT, min_size=60, max_size=60))
def test_cleaners_match_python(spark, texts):
    for row in _clean_all(spark, texts):
        raw = row["raw"]
        assert row["strict_list"] == brute.strict(raw), repr(raw)
        assert row["loose_list"] == brute.loose(raw), repr(raw)
        assert row["literal_list"] == brute.literal(raw), repr(raw)
        want = brute.embedded(raw)
        if want is not None:
            assert row["embedded_json"] == want, repr(raw)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.text(max_size=8), max_size=5), min_size=30, max_size=30))
def test_literal_list_reads_json_targets(spark, lists):
    df = spark.createDataFrame([(i, items) for i, items in enumerate(lists)], "i int, items array<string>")
    rows = df.select("i", "items", C.literal_list(to_json_list("items")).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["items"]
