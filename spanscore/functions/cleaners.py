"""Cleaners that turn a raw model response into an array of entity strings.

All four are plain Spark column expressions (regular expressions, ``split``
and ``from_json``), so they run inside whole-stage code generation with no
Python worker.  They disagree on the same input on purpose; a run names the
one that matches the format its prompt asked for.

* ``strict_list``   - wholly ``[a, b]``; items split at commas, quotes kept.
* ``loose_list``    - like strict, but without commas splits at white space,
                      and single quotes are removed from every item.
* ``literal_list``  - a list literal of quoted strings (either quote style,
                      optional trailing comma); anything else is empty.
* ``embedded_json`` - the first one-line ``[...]`` inside noisy text, read as
                      a JSON array; anything else is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanscore.functions.common import as_col, empty_strings

# Whole response is '[' body ']' with a body free of ']'; Java's '$' also
# allows one final line terminator after the closing bracket.
BRACKETED_BODY = r"^\[([^\]]+)\]$"

# A comma plus the ASCII white space right after it.
COMMA_SEPARATOR = r",\s*"

# A list literal of single- or double-quoted strings, nothing around it but
# white space; possessive quantifiers keep the match linear in the length.
QUOTED_LIST_LITERAL = (
    r"\A\s*\[\s*(?:(?:\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+')"
    r"\s*(?:,\s*|(?=\])))*+\]\s*\z"
)

# Quoted strings (group 1) and the white space between them.
STRING_OR_SPACE = r"(\"(?:[^\"\\]|\\.)*+\"|'(?:[^'\\]|\\.)*+')|\s+"

# A trailing comma before the closing bracket, which JSON does not allow.
TRAILING_COMMA = r",\s*\]\s*\z"

# Shortest bracketed text on one line; (?d) makes '.' stop only at '\n'.
FIRST_BRACKETED = r"(?d)\[.*?\]"

# A number outside strings (group 2) with all that stands before it and after the number before.
NEXT_NUMBER = r"\G((?:[^\"\-0-9]|\"(?:[^\"\\]|\\.)*+\")*+)(-?[0-9][-+.0-9eE]*)"

CLEANERS = ("strict_list", "loose_list", "literal_list", "embedded_json")


def _bracket_body(response: Column) -> Column:
    return F.regexp_extract(response, BRACKETED_BODY, 1)


def strict_list(response) -> Column:
    """Items of a response that is wholly ``[a, b]``; NULL stays NULL.

    The body is split at every comma together with the white space after
    it.  Quotes and any other spaces stay on the items; a trailing comma
    gives an empty last item.  Any other text gives an empty array.
    """
    response = as_col(response)
    body = _bracket_body(response)
    return (F.when(response.isNull(), F.lit(None).cast("array<string>"))
            .when(body == "", empty_strings())
            .otherwise(F.split(body, COMMA_SEPARATOR, -1)))


def loose_list(response) -> Column:
    """Like :func:`strict_list`, also accepting white-space separated items.

    A body with a comma is split at commas (with the white space after
    them); otherwise at runs of white space.  Every single quote is then
    removed from every item; double quotes stay.
    """
    response = as_col(response)
    body = _bracket_body(response)
    pieces = F.when(body.contains(","), F.split(body, COMMA_SEPARATOR, -1)) \
              .otherwise(F.split(body, r"\s+", -1))
    unquoted = F.transform(pieces, lambda item: F.regexp_replace(item, "'", ""))
    return (F.when(response.isNull(), F.lit(None).cast("array<string>"))
            .when(body == "", empty_strings())
            .otherwise(unquoted))


_LITERAL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def literal_list(response) -> Column:
    """Strings of a response written as a list literal of quoted strings.

    Accepted only when the whole text (white space aside) is ``[``, zero or
    more single- or double-quoted strings separated by commas, an optional
    trailing comma and ``]``.  Escapes are resolved.  Everything else,
    including NULL, gives an empty array.
    """
    response = as_col(response)
    # JSON allows fewer kinds of white space between items than the literal does.
    as_json = F.regexp_replace(F.regexp_replace(response, STRING_OR_SPACE, "$1"), TRAILING_COMMA, "]")
    parsed = F.from_json(as_json, "array<string>", _LITERAL_OPTIONS)
    return F.when(response.rlike(QUOTED_LIST_LITERAL), F.coalesce(parsed, empty_strings())) \
            .otherwise(empty_strings())


_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def embedded_json(response) -> Column:
    """Items of the first one-line bracketed JSON array inside the text.

    Only the leftmost ``[`` with a ``]`` later on the same line, up to the
    first such ``]``, is tried.  Strings give their decoded text, JSON null
    a NULL item, numbers and booleans their JSON text.  Invalid JSON, no
    candidate, or NULL give an empty array.
    """
    response = as_col(response)
    candidate = F.regexp_extract(response, FIRST_BRACKETED, 0)
    parsed = F.from_json(candidate, "array<string>", _JSON_OPTIONS)
    # The parser rewrites numbers; read as strings, they stay as written.  Objects keep their numbers.
    quoted = F.from_json(F.regexp_replace(candidate, NEXT_NUMBER, '$1"$2"'), "array<string>", _JSON_OPTIONS)
    items = F.zip_with(parsed, quoted, lambda item, text: F.when(text.startswith("{"), item).otherwise(text))
    return F.when((candidate == "") | parsed.isNull(), empty_strings()).otherwise(items)


def by_name(name: str, response) -> Column:
    """The cleaner called ``name`` applied to ``response``."""
    return {"strict_list": strict_list, "loose_list": loose_list,
            "literal_list": literal_list, "embedded_json": embedded_json}[name](response)


def named_cleaner(cleaner, response) -> Column:
    """Apply the cleaner whose name is in column ``cleaner`` (one of :data:`CLEANERS`).

    Only the matching branch is evaluated for a row.
    """
    cleaner = as_col(cleaner)
    return (F.when(cleaner == "loose_list", loose_list(response))
            .when(cleaner == "literal_list", literal_list(response))
            .when(cleaner == "embedded_json", embedded_json(response))
            .otherwise(strict_list(response)))


def valid_cleaner(name) -> Column:
    """``name`` when it is a known cleaner, otherwise ``'strict_list'``."""
    name = as_col(name)
    return F.when(name.isin(*CLEANERS), name).otherwise(F.lit("strict_list"))
