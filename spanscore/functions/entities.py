"""Entity lists, sets, tokens and JSON targets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanscore.functions.common import as_col, empty_strings

# Maximal runs of ASCII letters: the token definition of the lexicon
# extractor and of the rule-based stand-in model.
ASCII_WORD = r"[A-Za-z]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def span_texts(spans="spans") -> Column:
    """The ``text`` of every span struct, in array order, repeats and NULLs kept.

    NULL spans give NULL; an empty array gives an empty array.
    """
    return F.transform(as_col(spans), lambda s: s["text"])


def entity_set(items) -> Column:
    """Lower-cased set of an entity array, sorted by code point.

    A NULL array is empty, a NULL item becomes ``'none'``, items are
    lower-cased with Spark's full Unicode mapping, repeats are removed and
    nothing is trimmed.  UTF-8 byte order equals code point order, so
    ``sort_array`` gives code point order.
    """
    lowered = F.transform(F.coalesce(as_col(items), empty_strings()),
                          lambda x: F.lower(F.coalesce(x, F.lit("none"))))
    return F.sort_array(F.array_distinct(lowered))


def to_json_list(items) -> Column:
    """Compact JSON text of a string array (``null`` for NULL items, NULL for NULL)."""
    return F.to_json(as_col(items))


def ascii_lower(text) -> Column:
    """Lower-case only the ASCII letters A-Z."""
    return F.translate(as_col(text), _UPPER, _LOWER)


def ascii_words(text) -> Column:
    """All maximal runs of ASCII letters, in text order, repeats kept."""
    return F.regexp_extract_all(as_col(text), F.lit(ASCII_WORD), 0)


def distinct_lower_words(text) -> Column:
    """Distinct ASCII-lower-cased words in order of first occurrence; NULL text gives []."""
    words = F.transform(ascii_words(text), lambda w: ascii_lower(w))
    return F.coalesce(F.array_distinct(words), empty_strings())


def bracket_join(items) -> Column:
    """``'[' + items joined by ', ' + ']'``; NULL or empty gives ``'[]'``."""
    return F.concat(F.lit("["), F.coalesce(F.array_join(as_col(items), ", "), F.lit("")), F.lit("]"))
