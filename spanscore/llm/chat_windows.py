"""Format conversations as training windows of limited length.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each
span becomes one window: the conversation's system turn, a limited stretch of
the turns before the span, and the span itself.  Only assistant texts of the
span itself carry loss, so every assistant text is a target once however often
it is repeated as history.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscore.llm.common import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that control chat formats; inside texts they are broken up by a backslash.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|endoftext|>")
#: A word piece or a punctuation mark counts as one token, and so does each control string.
TOKEN = r"\w{1,6}|[^\w\s]"


def escaped(text: Column) -> Column:
    """Double every backslash and put one after the first character of a control string."""
    heads = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
    rests = "|".join(re.escape(c[1:]) for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([{heads}])(?={rests})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = 2048, history_tokens: int = 512) -> DataFrame:
    """Windows ``(conv_id, window, text, repeated, loss)`` of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and
    texts are empty, and rows that repeat a turn are turns of their own, in
    the order of turn, role and text.  ``repeated`` counts the turns at the
    start of a window that are not new; ``loss`` holds ``(start, end)`` code
    point spans of the text, ends exclusive.

    New turns take half of ``budget`` after the history and the system turn;
    a window outgrows the budget only by a turn that is longer than the other
    half, since turns stay whole.  Spark sorts the turns of one conversation in one
    task, on disk if they are many.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + 4)
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stride = max(1, (budget - history_tokens) // 2)
    rows = (rows.withColumn("begin", F.sum("tokens").over(ordered) - F.col("tokens"))
            .withColumn("place", F.count("*").over(ordered))
            .withColumn("window", F.floor(F.col("begin") / stride)))
    later = Window.partitionBy("conv_id").orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.min(F.struct("window", "begin")).over(later))
    reach = min(history_tokens, stride)
    as_history = F.when(F.col("next.begin") - F.col("begin") <= reach, F.struct(F.col("next.window").alias("window"), F.lit(False).alias("new")))
    placed = rows.select("conv_id", "place", "role", "text", F.explode(F.array_compact(F.array(
        F.struct("window", F.lit(True).alias("new")), as_history))).alias("in")).select("conv_id", "place", "role", "text", "in.*")
    system = (rows.filter("role = 'system'").groupBy("conv_id")
              .agg(F.min_by(F.struct("place", "role", "text"), "place").alias("system")))
    spans = placed.groupBy("conv_id", "window").agg(F.min("place").alias("first")).join(system, "conv_id").filter("first > system.place")
    retained = spans.select("conv_id", "system.*", "window", F.lit(False).alias("new"))
    turn = F.struct("new", "place", "role", "text")
    return (placed.unionByName(retained).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "window", _formatted(F.col("turns")).alias("made")).select("conv_id", "window", "made.*"))


def _formatted(turns: Column) -> Column:
    def written(parts: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("loss"))

        def step(done: Column, p: Column) -> Column:
            begin = done["at"] + F.length(p["head"])
            end = begin + F.length(p["body"])
            span = F.when(p["target"], F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(F.array())
            return F.struct((end + len(END)).alias("at"), F.concat(done["loss"], span).alias("loss"))

        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
            F.size(F.filter(parts, lambda p: ~p["new"])).alias("repeated"),
            F.aggregate(parts, start, step)["loss"].alias("loss"))

    return let(F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), escaped(t["text"]).alias("body"),
        t["new"].alias("new"), (t["new"] & (t["role"] == "assistant")).alias("target"))), written)


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a window as ``(role, text)`` structs, read back from its text."""
    marked = F.split(text, re.escape(TURN), -1)
    return F.transform(F.slice(marked, repeated + 2, F.size(marked)), lambda part: let(
        F.split(part, re.escape(TEXT), 2), lambda p: F.struct(
            unescaped(p[0]).alias("role"),
            unescaped(F.substring(p[1], F.lit(1), F.length(p[1]) - len(END))).alias("text"))))


def loss_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, read back from a window's text."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns, target texts and characters.

    Joins the texts of one conversation, since a digest covers all of them.
    """
    read = windows.select(
        "conv_id", "window", F.length("text").cast("bigint").alias("chars"),
        read_turns(F.col("text"), F.col("repeated")).alias("turns"),
        F.array_join(loss_texts(F.col("text"), F.col("loss")), "").alias("loss"))
    read = read.select("conv_id", "chars", F.size("turns").cast("bigint").alias("n"), F.struct("window", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "loss").alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.array_sort(F.collect_list("part")).alias("parts"))
    joined = whole.select("*", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.loss", "").alias("loss"))
    return joined.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                         F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
