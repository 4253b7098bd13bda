"""Fingerprint texts by winnowing, so that shared passages show in a few hashes.

Every run of ``gram`` consecutive words gets a hash, made from the hashes of
its words as the run rolls over the text.  From every ``window`` consecutive
runs the one with the smallest hash is kept, the rightmost of equal ones.  Two
texts that share ``gram + window - 1`` consecutive words therefore share at
least one hash, and its position says where.  All steps are Spark SQL
functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscore.llm.common import let

#: Letters of scripts without spaces count one by one, other letters and digits in runs.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
MARKS = r"\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F"
WORD = f"[^{MARKS}{UNSPACED}]+|[{UNSPACED}]"
PRINTS = "array<struct<hash:bigint,position:int>>"
#: Places in a text take this many bits of a sort key; no string has more words.
PLACE_BITS = 29
LAST_PLACE = (1 << PLACE_BITS) - 1


def winnowed(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The fingerprint of a text: ``(hash, position)`` structs in text order.

    ``position`` is the run's first word, counted from 0.  Letter case and
    everything but letters and digits play no part.  A text with fewer than
    ``gram`` words is one run; one with fewer than ``window`` runs is one
    window.  NULL texts and texts without words have an empty fingerprint.
    Hashes compare by their first 35 bits.
    """
    def runs(hashes: Column) -> Column:
        rolled = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, gram)]))
        return F.slice(rolled, 1, F.greatest(F.size(hashes) - gram + 1, F.lit(1)))

    def least(found: Column) -> Column:
        """The least sort key of each window: a hash's first bits, then the places from right to left."""
        def wider(keys: Column, step: int) -> Column:
            return let(keys, lambda k: F.transform(k, lambda x, i: F.least(x, F.get(k, i + step))))

        kept = F.transform(found, lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS) + (LAST_PLACE - i))
        width = 1
        while width < window:
            step = min(width, window - width)
            kept, width = wider(kept, step), width + step
        return F.array_distinct(F.slice(kept, 1, F.greatest(F.size(found) - window + 1, F.lit(1))))

    def chosen(found: Column) -> Column:
        places = F.transform(least(found), lambda k: (LAST_PLACE - k.bitwiseAND(LAST_PLACE)).cast("int"))
        return F.transform(places, lambda p: F.struct(F.get(found, p).alias("hash"), p.alias("position")))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(F.size(hashes) > 0, let(runs(hashes), chosen)))
    return F.coalesce(found, F.array().cast(PRINTS))


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; 1 for two empty ones."""
    def distinct(prints: Column) -> Column:
        return F.array_distinct(F.transform(prints, lambda p: p["hash"]))

    def compared(x: Column) -> Column:
        shared = F.size(F.array_intersect(x["a"], x["b"]))
        every = F.size(x["a"]) + F.size(x["b"]) - shared
        return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)

    return let(F.struct(distinct(left).alias("a"), distinct(right).alias("b")), compared)


def written(prints: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash, in text order."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.lower(F.hex(p["hash"])), 16, "0")), " ")


def fingerprinted(docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint", gram: int = 3,
                  window: int = 8) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col``; an existing column of that name is replaced."""
    return docs.withColumn(output_col, winnowed(F.col(text_col), gram, window))
