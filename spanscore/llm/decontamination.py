"""Find benchmark passages inside documents, small edits included.

A benchmark item matches by any stretch of a given length, wherever it starts.
A stretch of ``n`` characters that occurs in a document with at most ``k``
edits shares at least ``n - q + 1 - k * q`` of its character q-grams with it,
all of them on neighbouring diagonals (place in the document less place in the
item).  Shared q-grams are put in overlapping diagonal bands and ordered by
their place in the item; where enough of them lie within one stretch, the
stretches around them are verified by banded alignment.  The filter loses no
occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, table, words_of

GRAM = 8
TABLE_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Benchmark text is sent to the tasks in parts of at most this many characters.
PART_CHARS = 4_000_000
#: Long texts are searched in overlapping slices of this many bytes.
SLICE_BYTES = 1 << 20


def normal_text(text: str | None) -> bytes:
    """Lower-cased words with one space between them, as UTF-8 bytes."""
    return b" ".join(words_of(text))


def grams(text: bytes) -> np.ndarray:
    """All runs of eight bytes, each read as one integer."""
    if len(text) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray(len(text) - GRAM + 1, dtype="<u8", buffer=text, strides=(1,))


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes * MIX) >> np.uint64(64 - TABLE_BITS)


@dataclass
class Passages:
    """Benchmark items, the length of stretch that matches, and an index of q-grams."""

    items: list[int]
    texts: list[bytes]
    lengths: list[int]
    edits: list[int]

    def __post_init__(self) -> None:
        codes = [grams(t) for t in self.texts]
        of = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, int)])
        codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.of, self.at = codes[order], of[order], at[order]
        self.present = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.present[slots(self.codes)] = True
        self.spans = np.array(self.lengths, dtype=np.int64) - GRAM
        self.needed = np.array([max(1, n - GRAM + 1 - k * GRAM) for n, k in zip(self.lengths, self.edits)], dtype=np.int64)
        self.band = np.array(self.edits, dtype=np.int64) + 1
        self.longest = max(map(len, self.texts), default=0)
        self.reach = max((n + k for n, k in zip(self.lengths, self.edits)), default=0)

    def found_in(self, text: bytes) -> dict[int, int]:
        """``{item: edits}`` for the items with a stretch in the text."""
        best: dict[int, int] = {}
        for start in range(0, len(text), SLICE_BYTES):
            for item, edits in self._found_in_slice(text[start:start + SLICE_BYTES + 2 * self.reach]).items():
                best[item] = min(edits, best.get(item, edits))
        return best

    def _found_in_slice(self, text: bytes) -> dict[int, int]:
        codes = grams(text)
        if not len(codes) or not len(self.codes):
            return {}
        places = self._crowded(self.present[slots(codes)])
        left = np.searchsorted(self.codes, codes[places], "left")
        counts = np.searchsorted(self.codes, codes[places], "right") - left
        if not counts.any():
            return {}
        rows = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        number, at = self.of[rows], self.at[rows]
        # Each band joins two neighbouring strips of diagonals, each wider than the edit budget.
        strip = (np.repeat(places, counts) - at + self.longest) // self.band[number] + 1
        most = len(text) + self.longest + 2
        keys = number * most + strip
        keys, at = np.divmod(np.sort(np.concatenate([keys, keys - 1]) * self.longest + np.concatenate([at, at])), self.longest)
        # A stretch may match where the last of the shared q-grams it needs is near enough to the first.
        number = keys // most
        last = np.arange(len(keys)) + self.needed[number] - 1
        inside = np.minimum(last, len(keys) - 1)
        first = np.flatnonzero((last < len(keys)) & (keys[inside] == keys) & (at[inside] - at <= self.spans[number]))
        best: dict[int, int] = {}
        for group in np.split(first, np.flatnonzero(np.diff(keys[first])) + 1) if len(first) else ():
            n, b = divmod(int(keys[group[0]]), most)
            item, part, length, k, width = self.items[n], self.texts[n], self.lengths[n], self.edits[n], int(self.band[n])
            if best.get(item) == 0:
                continue
            starts = joined_ranges(at[inside[group]] - self.spans[n], at[group], len(part) - length)
            diagonal, middle = (b - 1) * width - self.longest, int(starts[len(starts) // 2])
            # The part of the text beside the stretches; zero bytes, which no text holds, stand before its start.
            begin = diagonal + int(starts[0])
            region = bytes(max(0, -begin)) + text[max(0, begin):max(0, diagonal + int(starts[-1]) + length + 2 * width)]
            edits = (0 if part[middle:middle + length] in region else
                     best_alignment(part[starts[0]:starts[-1] + length], region, k, starts - starts[0], length, 2 * width))
            if edits <= min(k, best.get(item, k)):
                best[item] = edits
        return best

    def _crowded(self, hit: np.ndarray) -> np.ndarray:
        """Places of hits in a stretch with enough hits for some item."""
        total = np.concatenate(([0], np.cumsum(hit, dtype=np.int32)))
        reach = min(self.reach, len(hit))
        full = total[reach:] - total[:-reach] >= self.needed.min()
        if not full.any():
            return np.zeros(0, dtype=np.int64)
        edge = np.zeros(len(hit) + 1, dtype=np.int32)
        edge[:len(full)] += full
        edge[reach:] -= full[:len(edge) - reach]
        return np.flatnonzero(hit & (np.cumsum(edge)[:-1] > 0))


def joined_ranges(low: np.ndarray, high: np.ndarray, most: int) -> np.ndarray:
    """All numbers from 0 to ``most`` that lie in some range, both ends included."""
    edge = np.zeros(most + 2, dtype=np.int64)
    np.add.at(edge, low.clip(0, most), 1)
    np.add.at(edge, high.clip(0, most) + 1, -1)
    return np.flatnonzero(np.cumsum(edge)[:-1])


def best_alignment(segment: bytes, region: bytes, most: int, starts: np.ndarray | None = None,
                   length: int = 0, width: int = 0) -> int:
    """Fewest edits that turn ``segment`` into any part of ``region``.

    With ``starts``, fewest edits for any stretch of ``length`` characters of
    the segment that begins at one of them; each stretch is only compared on
    the ``width`` diagonals from its own start on.  Only exact up to ``most``.
    """
    if starts is None:
        starts, length, width = np.zeros(1, dtype=np.int64), len(segment), len(segment) + len(region) + 1
        region = bytes(len(segment)) + region
    source = np.frombuffer(segment, dtype=np.uint8)
    target = np.frombuffer(region.ljust(int(starts[-1]) + length + width, b"\0"), dtype=np.uint8)
    beside = np.lib.stride_tricks.sliding_window_view(target, width)
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(starts), width), dtype=np.int32)
    for i in range(length):
        down = row + (beside[starts + i] != source[starts + i, None])
        np.minimum(down[:, :-1], row[:, 1:] + 1, out=down[:, :-1])
        row = np.minimum.accumulate(down - steps, axis=1) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


@dataclass
class Benchmark:
    """All items: long ones are found with small edits, short ones word for word, the shortest as whole texts."""

    long: Passages
    short: Passages
    whole: dict[bytes, list[int]]

    def found_in(self, text: bytes) -> dict[int, int]:
        """``{item: edits}`` for the items found in a normal text."""
        best = self.long.found_in(text)
        if self.short.items:
            best |= self.short.found_in(b" " + text + b" ")
        return best | dict.fromkeys(self.whole.get(text, ()), 0)


def index_passages(items: list[tuple[int, str | None]], segment_chars: int, edit_share: float, least_chars: int,
                   least_words: int = 5) -> Benchmark:
    texts = [(item, whole) for item, text in items if (whole := normal_text(text))]
    long = [(i, t) for i, t in texts if len(t) >= least_chars]
    # The spaces around a short item make it match between words only.
    short = [(i, b" " + t + b" ") for i, t in texts if len(t) < least_chars and t.count(b" ") + 1 >= least_words]
    lengths = [min(len(t), segment_chars) for _, t in long]
    whole: dict[bytes, list[int]] = {}
    for i, t in texts:
        if len(t) < least_chars and t.count(b" ") + 1 < least_words:
            whole.setdefault(t, []).append(i)
    return Benchmark(Passages([i for i, _ in long], [t for _, t in long], lengths, [int(n * edit_share) for n in lengths]),
                     Passages([i for i, _ in short], [t for _, t in short], [len(t) for _, t in short], [0] * len(short)), whole)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      segment_chars: int = 120, edit_share: float = 0.06, least_chars: int = 40) -> DataFrame:
    """``(doc_id, item_id, edits)`` for every benchmark item found in a document.

    A document matches an item if it holds any ``segment_chars`` characters in
    a row of it (the whole item, if shorter) with at most ``edit_share`` edits
    per character.  Case, punctuation and white space don't count.
    An item under ``least_chars`` characters has to stand there word for word;
    one of fewer than five words is no evidence of a copy inside a longer text,
    so it only matches a document that holds nothing else.  Items and texts
    without a word, NULLs among them, match nothing.
    Rows that repeat a document each give their matches.
    """
    benchmark = benchmark.select("item_id", F.col("text").alias("text")).filter("text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // PART_CHARS) or 1
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    matches = None
    for part in range(parts):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast(index_passages([tuple(r) for r in rows], segment_chars, edit_share, least_chars))

        def run(batch, sent=sent):
            ids, items, edits = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for item, distance in sorted(sent.value.found_in(normal_text(text.as_py())).items()):
                    ids.append(doc)
                    items.append(item)
                    edits.append(distance)
            yield {"doc_id": ids, "item_id": items, "edits": edits}

        found = map_rows(source, run, f"doc_id {id_type}, item_id bigint, edits int")
        matches = found if matches is None else matches.unionByName(found)
    return matches


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage; rows without an id stay."""
    found = benchmark_matches(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
