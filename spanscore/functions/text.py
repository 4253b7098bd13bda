"""Sentence normalisation and prompt/chat construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanscore.functions.common import as_col

# White space for sentence normalisation: space, tab and newline.
SENTENCE_SPACE = r"[ \t\n]+"


def normalized_sentence(sentence) -> Column:
    """Sentence with outer white space removed, inner runs made one space, lower-cased.

    Two records whose sentences differ only in case and white space get the
    same value; NULL stays NULL.
    """
    s = as_col(sentence)
    stripped = F.regexp_replace(s, r"\A[ \t\n]+|[ \t\n]+\z", "")
    return F.lower(F.regexp_replace(stripped, SENTENCE_SPACE, " "))


def prompt(instruction: str, sentence) -> Column:
    """Instruction text directly followed by the sentence; NULL sentence gives NULL."""
    return F.concat(F.lit(instruction), as_col(sentence))


def chat_messages(instruction: str, sentence, target) -> Column:
    """The system, user and assistant messages of one training example, in that order."""
    def message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.cast("string").alias("content"))
    return F.array(message("system", F.lit(instruction)),
                   message("user", as_col(sentence)),
                   message("assistant", as_col(target)))
