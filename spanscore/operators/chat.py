"""Chat-format training data: build, validate, recover examples, export.

A chat example is an array of ``(role, content)`` structs: the system
instruction, the user's sentence and the assistant's answer, which is the
compact JSON list of entities.  Everything here is a projection or a
de-duplication on the example key; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.functions.entities import span_texts, to_json_list
from spanscore.functions.text import chat_messages

EXPECTED_ROLES = ("system", "user", "assistant")

# A JSON text that is an array whose items are all strings (JSON white
# space, escapes and no raw control characters), matched as a whole.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
JSON_STRING_ARRAY = (r"\A[ \t\n\r]*\[[ \t\n\r]*(?:" + _JSON_STRING +
                     r"[ \t\n\r]*(?:,[ \t\n\r]*" + _JSON_STRING + r"[ \t\n\r]*)*+)?\][ \t\n\r]*\z")


def record_messages(records: DataFrame, instruction: str) -> DataFrame:
    """``record_id, messages`` for every annotated record.

    The assistant message is the record's entity list as compact JSON (NULL
    when the record has no span array); the sentence is kept unchanged.
    """
    target = to_json_list(span_texts("spans"))
    return records.select("record_id", chat_messages(instruction, "sentence", target).alias("messages"))


def validate_chats(chats: DataFrame) -> DataFrame:
    """One row per example_id with ``is_valid`` and the ordered reasons it fails.

    Codes: null_messages (alone), bad_roles (roles are not exactly system,
    user, assistant), null_content, and bad_target (checked only when no
    other code applies: the assistant content is not a JSON array of
    strings).  Rows sharing an example_id are copies and count once.
    """
    rows = chats.dropDuplicates(["example_id"])
    msgs = F.col("messages")
    roles = F.transform(msgs, lambda m: m["role"])
    null_messages = msgs.isNull()
    bad_roles = ~F.coalesce(roles == F.array(*[F.lit(r) for r in EXPECTED_ROLES]), F.lit(False))
    null_content = F.coalesce(F.exists(msgs, lambda m: m.isNull() | m["content"].isNull()), F.lit(False))
    target = F.get(msgs, F.lit(2))["content"]
    bad_target = ~F.coalesce(target.rlike(JSON_STRING_ARRAY), F.lit(False))
    reasons = (F.when(null_messages, F.array(F.lit("null_messages")))
               .otherwise(F.filter(F.array(
                   F.when(bad_roles, F.lit("bad_roles")),
                   F.when(null_content, F.lit("null_content")),
                   F.when(~bad_roles & ~null_content & bad_target, F.lit("bad_target"))),
                   lambda x: x.isNotNull())))
    return rows.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def chat_examples_to_records(valid: DataFrame) -> DataFrame:
    """``example_id, split, sentence, entities`` recovered from valid chat examples."""
    return valid.select("example_id", "split",
                        F.col("messages")[1]["content"].alias("sentence"),
                        F.from_json(F.col("messages")[2]["content"], "array<string>").alias("entities"))


def jsonl_lines(valid: DataFrame) -> DataFrame:
    """``split, line``: each example as one compact JSON object ``{"messages": [...]}``."""
    return valid.select("split", F.to_json(F.struct("messages")).alias("line"))
