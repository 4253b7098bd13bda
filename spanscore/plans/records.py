"""Jobs over annotated records: ingest, validation, de-duplication, vocabulary, chat data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions.entities import span_texts, to_json_list
from spanscore.functions.text import prompt
from spanscore.operators import chat as ch
from spanscore.operators import records as rec
from spanscore.plans.common import DEFAULT_PROMPT_ID, test_records
from spanscore.sources import jsonl
from spanscore.sources.tables import Workspace, prompt_text, read_table


def _records(spark, root):
    return read_table(spark, root, "annotated_records")


def table_scan(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Scan the annotated records as a catalog table, selecting the columns a job reads."""
    ws = ws or Workspace(spark)
    table, = ws.register_inputs(root, "annotated_records")
    return spark.table(table).select("record_id", "split", "sentence")


def table_overwrite(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Save the examples of both splits as one table, twice; the second write replaces the first."""
    ws = ws or Workspace(spark)
    ex = rec.examples(_records(spark, root))
    ws.overwrite(ex, "examples")
    return ws.overwrite(ex, "examples")


def span_entities(spark: SparkSession, root: str) -> DataFrame:
    """Ordered list of entity texts of each record."""
    return _records(spark, root).select("record_id", span_texts("spans").alias("entities"))


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of records per split."""
    return rec.split_counts(_records(spark, root))


def entities_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each record's entity list as compact JSON, the training target."""
    return _records(spark, root).select("record_id", to_json_list(span_texts("spans")).alias("target"))


def prompt_build(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID) -> DataFrame:
    """Model prompt of each test record: instruction text directly before the sentence."""
    instruction = prompt_text(spark, root, prompt_id)
    return test_records(spark, root).select("record_id", prompt(instruction, "sentence").alias("prompt"))


def chat_messages(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID) -> DataFrame:
    """System, user and assistant messages of each record."""
    return ch.record_messages(_records(spark, root), prompt_text(spark, root, prompt_id))


def chat_dataset_build(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID,
                       ws: Workspace | None = None) -> DataFrame:
    """Save the train and eval chat tables (one messages column each) and read them back."""
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    records = _records(spark, root)
    for split, table in (("train", "chat_train"), ("test", "chat_eval")):
        rows = records.where(F.col("split") == split)
        ws.overwrite(ch.record_messages(rows, instruction).select("messages"), table)
    return (ws.read("chat_train").select(F.lit("train").alias("split"), "messages")
            .unionByName(ws.read("chat_eval").select(F.lit("eval").alias("split"), "messages")))


def chat_cover_dataset(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID,
                       ws: Workspace | None = None) -> DataFrame:
    """Save a small chat training table that holds every entity of the train split; list its records."""
    ws = ws or Workspace(spark)
    train = _records(spark, root).where((F.col("split") == "train") & F.col("sentence").isNotNull())
    texts = F.filter(span_texts("spans"), lambda t: t.isNotNull())
    held = train.select("record_id", F.array_distinct(F.transform(texts, F.lower)).alias("entities"))
    chosen = ws.overwrite(rec.cover(held.where(F.size("entities") > 0)), "chat_cover")
    rows = ch.record_messages(train.join(chosen.select("record_id"), "record_id", "left_semi"), prompt_text(spark, root, prompt_id))
    ws.overwrite(rows.select("messages"), "chat_train_cover")
    return chosen


def annotated_split_ingest(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Save one example table per split from the raw records and read both back."""
    ws = ws or Workspace(spark)
    ex = rec.examples(_records(spark, root))
    for split in rec.SPLITS:
        ws.overwrite(ex.where(F.col("split") == split), f"examples_{split}")
    return ws.read("examples_train").unionByName(ws.read("examples_test"))


def ingest_if_absent(spark: SparkSession, root: str, ws: Workspace) -> dict[str, bool]:
    """Create each split's example table only if it does not exist; report what was written."""
    ws.ensure()
    ex = rec.examples(_records(spark, root))
    return {split: ws.create_if_absent(ex.where(F.col("split") == split), f"examples_{split}")
            for split in rec.SPLITS}


def ingest_rerun_noop(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Ingest into a namespace, then rerun: the second run finds both tables and writes nothing."""
    ws = ws or Workspace(spark)
    ingest_if_absent(spark, root, ws)
    ingest_if_absent(spark, root, ws)
    return ws.read("examples_train").unionByName(ws.read("examples_test"))


def annotated_record_validation(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Validate records; valid ones go on to the clean table, failures to quarantine."""
    ws = ws or Workspace(spark)
    checked = ws.write_checked(rec.validate_records(_records(spark, root)), "records_checked",
                               "records_clean", "records_quarantine")
    return checked.select("record_id", "is_valid", "reasons")


def annotated_record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records repeating a sentence up to case and white space."""
    return rec.dedup_sentences(_records(spark, root))


def train_eval_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Test records whose sentence also appears in the train split."""
    return rec.train_test_overlap(_records(spark, root))


def entity_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Gold entities per split with record and mention counts."""
    return rec.entity_vocabulary(_records(spark, root))


def frequent_gold_entities_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The gold entities held by the most train records."""
    return rec.top_entities(rec.entity_vocabulary(_records(spark, root)), "train", k)


def unseen_test_entities(spark: SparkSession, root: str) -> DataFrame:
    """Test gold entities never seen as gold in training."""
    return rec.unseen_entities(rec.entity_vocabulary(_records(spark, root)))


def gold_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Gold entities spelled with differing letter case."""
    return rec.case_variants(_records(spark, root))


def gold_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus, how many gold span texts occur verbatim in their sentence."""
    return rec.label_coverage(_records(spark, root))


def chat_table_validation(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Validate vendor chat examples; failures are written to a quarantine table."""
    ws = ws or Workspace(spark)
    checked = ws.write_checked(ch.validate_chats(read_table(spark, root, "chat_examples")), "chat_checked",
                               "chat_valid", "chat_quarantine")
    return checked.select("example_id", "is_valid", "reasons")


def chat_to_examples(spark: SparkSession, root: str) -> DataFrame:
    """Sentence and entity list recovered from the valid vendor chat examples."""
    checked = ch.validate_chats(read_table(spark, root, "chat_examples"))
    return ch.chat_examples_to_records(checked.where("is_valid"))


def chat_dataset_jsonl_export(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Export the valid vendor chat examples as JSON lines, one folder per split."""
    ws = ws or Workspace(spark)
    checked = ch.validate_chats(read_table(spark, root, "chat_examples"))
    valid = ws.overwrite(checked.where("is_valid").select("split", "messages"), "chat_exported")
    base = ws.path("chat_jsonl")
    jsonl.export_jsonl(ch.jsonl_lines(valid), base)
    return jsonl.read_jsonl(spark, base)
