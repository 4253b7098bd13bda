"""Find license notices: exact phrases, and text blocks that contain a template.

The blocks of a text are all windows of twice the template's length over its
words, so a notice may be wrapped over lines, while words scattered over a
longer passage make none.  A block matches if it contains at least a given
share of the template's distinct words.  Words are ordered by how many texts of
the whole corpus hold them, rarest first.  A matching block must hold one of
the first few words of the template (prefix filter), enough of its words
(length filter), and enough that are not rarer than the rarest one it holds
(positional filter).  What passes is counted exactly, so every matching block
is found.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, table, words_of

#: Phrases whose words stand one after another, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Standard notices of common licenses, by label.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
)


@dataclass
class LicenseIndex:
    """Templates with their distinct words in global order, rarest first."""

    #: Label, distinct words, how many of them a block must hold, words in a block.
    templates: list[tuple[str, list[bytes], int, int]]

    def __post_init__(self) -> None:
        self.words = frozenset(w for _, template, _, _ in self.templates for w in template)
        self.prefixes = frozenset(w for _, template, needed, _ in self.templates for w in template[:len(template) - needed + 1])

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """``(number of the first word, label, contained share)`` of the notices in a text.

        Of matching blocks that overlap, the first with the largest share counts.
        """
        if self.prefixes.isdisjoint(words):
            return []
        places: dict[bytes, list[int]] = {}
        for place, word in enumerate(words):
            if word in self.words:
                places.setdefault(word, []).append(place)
        found = []
        for label, template, needed, length in self.templates:
            if sum(w in places for w in template) >= needed:
                hits = candidates([places.get(w, []) for w in template], needed, length)
                found += [(start, label, held / len(template)) for start, held in fullest_blocks(hits, needed, length)]
        return sorted(found)


def candidates(places: list[list[int]], needed: int, length: int) -> list[tuple[int, int]]:
    """``(place, word)`` of the template words in all blocks that pass the filters.

    ``places`` lists where each word of the template stands, rarest word first.
    """
    hits = sorted((place, word) for word, own in enumerate(places) for place in own)
    kept, done = [], 0
    for place, word in (h for h in hits if h[1] <= len(places) - needed):
        low, high = bisect_left(hits, (place - length + 1,)), bisect_left(hits, (place + length,))
        if high - low >= needed and high > done and len({w for _, w in hits[low:high] if w >= word}) >= needed:
            kept += hits[max(low, done):high]
            done = high
    return kept


def fullest_blocks(hits: list[tuple[int, int]], needed: int, length: int) -> list[tuple[int, int]]:
    """``(start, distinct words held)`` of the fullest of each run of overlapping blocks."""
    found, held, first = [], Counter(), 0
    best: tuple[int, int, int] | None = None  # words held, first and last place
    for place, word in hits:
        held[word] += 1
        while hits[first][0] <= place - length or held[hits[first][1]] > 1:
            held[hits[first][1]] -= 1
            if not held[hits[first][1]]:
                del held[hits[first][1]]
            first += 1
        if len(held) < needed:
            continue
        start = hits[first][0]
        if best and start > best[2]:
            found.append((best[1], best[0]))
            best = None
        if best is None or len(held) > best[0]:
            best = len(held), start, place
    return found + ([(best[1], best[0])] if best else [])


def index_licenses(docs: DataFrame, text_col: str, templates: tuple[tuple[str, str], ...], threshold: float) -> LicenseIndex:
    """Order the templates' words by the number of texts in ``docs`` that hold them."""
    wanted = frozenset(w for _, t in templates for w in words_of(t))

    def count(batch):
        seen: Counter[bytes] = Counter()
        for text in batch.column(0):
            seen.update(wanted.intersection(words_of(text.as_py())))
        yield {"word": list(seen), "n": list(seen.values())}

    counts = map_rows(docs.select(text_col), count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    held = {bytes(w): n for w, n in counts.collect()}  # at most one row for each template word
    made = []
    for label, text in templates:
        words = sorted(set(words_of(text)), key=lambda w: (held.get(w, 0), w))
        if words:
            made.append((label, words, max(1, math.ceil(threshold * len(words) - 1e-9)), 2 * len(words_of(text))))
    return LicenseIndex(made)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """``(number of the first word, label)`` of every phrase in the text."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        wanted = b" " + b" ".join(words_of(phrase)) + b" "
        at, counted, number = line.find(wanted), 0, 0
        while at >= 0:
            number, counted = number + line.count(b" ", counted, at), at
            found.append((number, label))
            at = line.find(wanted, at + 1)
    return found


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """``(id, n_words, phrases, notices)`` for every row of ``docs``.

    ``phrases`` holds ``(word, label)`` of each exact phrase and ``notices``
    ``(word, label, contained)`` of each template found, by the number of its
    first word.  Empty and NULL texts have none.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_licenses(docs, text_col, templates, threshold))

    def run(batch):
        out = {"id": batch.column(0), "n_words": [], "phrases": [], "notices": []}
        for text in batch.column(1):
            words = words_of(text.as_py())
            out["n_words"].append(len(words))
            out["phrases"].append([{"word": w, "label": x} for w, x in sorted(phrase_places(words, PHRASES))])
            out["notices"].append([{"word": at, "label": label, "contained": share}
                                   for at, label, share in index.value.matches(words)])
        yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                    f"id {id_type}, n_words bigint, phrases array<struct<word:bigint,label:string>>, "
                    "notices array<struct<word:bigint,label:string,contained:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, by phrase and by template."""
    found = license_notices(table(spark, folder, "documents"))
    base, more = F.col("phrases.label"), F.col("notices.label")
    best = F.coalesce(F.array_max("notices.contained"), F.lit(0.0))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"))
