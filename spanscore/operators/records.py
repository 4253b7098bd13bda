"""Jobs over annotated records: ingest projection, validation, de-duplication,
leakage, vocabulary and label quality.

Entity statistics explode the span arrays of each record and aggregate
with a partial step, so a very popular entity is pre-counted on every task
before the shuffle.  Per-record de-duplication of entities happens inside
the row (array functions), not with an extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscore.functions.common import safe_ratio
from spanscore.functions.entities import span_texts
from spanscore.functions.text import normalized_sentence
from spanscore.session import shared_dir

SPLITS = ("train", "test")


def examples(records: DataFrame) -> DataFrame:
    """``example_id, split, sentence, entities`` for records of split train or test.

    Split must match exactly; the sentence is unchanged and entities are the
    span texts in array order (NULL spans give NULL).
    """
    return (records.where(F.col("split").isin(*SPLITS))
            .select(F.col("record_id").alias("example_id"), "split", "sentence",
                    span_texts("spans").alias("entities")))


def split_counts(records: DataFrame) -> DataFrame:
    """Rows per split value, counting every record."""
    return records.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def validate_records(records: DataFrame) -> DataFrame:
    """Each record with ``is_valid`` and the ordered reasons it fails.

    Codes: bad_split, null_sentence, null_spans, null_span_text and
    span_offset_mismatch (a span with text whose offsets, counted in code
    points, fall outside the sentence or select different text).
    """
    sentence = F.col("sentence")
    n_chars = F.char_length(sentence)

    def offset_bad(s):
        start, end = s["char_start"], s["char_end"]
        outside = (start.isNull() | end.isNull() | (start < 0) | (end < start) | (end > n_chars))
        piece = F.substring(sentence, start + 1, end - start)
        return s["text"].isNotNull() & (outside | (piece != s["text"]))

    checks = [
        ("bad_split", ~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False))),
        ("null_sentence", sentence.isNull()),
        ("null_spans", F.col("spans").isNull()),
        ("null_span_text", F.exists("spans", lambda s: s["text"].isNull())),
        ("span_offset_mismatch", sentence.isNotNull() & F.exists("spans", offset_bad)),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for code, c in checks]),
                       lambda x: x.isNotNull())
    return records.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def _group_key() -> list:
    norm = normalized_sentence("sentence")
    # NULL sentences are each their own group: key them by their own id.
    return [norm.alias("norm_sentence"),
            F.when(norm.isNull(), F.col("record_id")).alias("_null_key")]


def dedup_sentences(records: DataFrame) -> DataFrame:
    """One row per group of records whose sentences match up to case and white space.

    Keeps the smallest record_id and the group size; a hot sentence is
    combined map-side before the shuffle.
    """
    return (records.groupBy(*_group_key())
            .agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("n_copies"))
            .select("record_id", "norm_sentence", "n_copies"))


def train_test_overlap(records: DataFrame) -> DataFrame:
    """Test records whose normalised sentence also occurs in the train split.

    The train side is first reduced to one row per sentence, so the join
    key is unique there even when a sentence repeats many times.
    """
    norm = normalized_sentence("sentence").alias("norm")
    train = (records.where(F.col("split") == "train").select(norm, "record_id")
             .where(F.col("norm").isNotNull())
             .groupBy("norm").agg(F.count(F.lit(1)).alias("n_train_matches"),
                                  F.min("record_id").alias("first_train_id")))
    test = records.where((F.col("split") == "test") & F.col("sentence").isNotNull()).select("record_id", norm)
    return test.join(train, "norm").select("record_id", "n_train_matches", "first_train_id")


def entity_vocabulary(records: DataFrame) -> DataFrame:
    """Per split and lower-cased gold entity: records holding it and mentions of it."""
    lowered = F.transform(F.filter(span_texts("spans"), lambda t: t.isNotNull()), lambda t: F.lower(t))
    per_record = records.select("split", lowered.alias("mentions"))
    counted = per_record.select(
        "split",
        F.explode(F.transform(F.array_distinct("mentions"),
                              lambda e: F.struct(e.alias("entity"),
                                                 F.size(F.filter("mentions", lambda m: m == e)).alias("n"))))
        .alias("e"))
    return (counted.groupBy("split", F.col("e.entity").alias("entity"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.sum("e.n").cast("bigint").alias("n_mentions")))


def top_entities(vocabulary: DataFrame, split: str = "train", k: int = 20) -> DataFrame:
    """The ``k`` entities of ``split`` held by the most records, ranked from 1."""
    order = [F.desc("n_records"), F.asc("entity")]
    top = vocabulary.where(F.col("split") == split).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "entity", "n_records")


def unseen_entities(vocabulary: DataFrame) -> DataFrame:
    """Entities of the test split that never occur as gold in the train split."""
    per_entity = vocabulary.where(F.col("split").isin(*SPLITS)).groupBy("entity").agg(
        F.max(F.when(F.col("split") == "test", F.col("n_records"))).alias("n_test_records"),
        F.bool_or(F.col("split") == "train").alias("trained"))
    return per_entity.where(~F.col("trained")).select("entity", "n_test_records")


def case_variants(records: DataFrame) -> DataFrame:
    """Gold entities spelled in more than one way that differ only in letter case."""
    texts = records.select(F.explode(span_texts("spans")).alias("text")).where(F.col("text").isNotNull())
    spellings = texts.groupBy(F.lower("text").alias("entity"), "text").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("entity")
            .agg(F.sort_array(F.collect_list("text")).alias("variants"),
                 F.sum("n").cast("bigint").alias("n_mentions"))
            .where(F.size("variants") >= 2))


def label_coverage(records: DataFrame) -> DataFrame:
    """Per corpus: span texts, those found verbatim in their sentence, and the share."""
    texts = F.filter("spans", lambda s: s["text"].isNotNull())
    found = F.filter(texts, lambda s: F.coalesce(F.contains(F.col("sentence"), s["text"]), F.lit(False)))
    per_record = records.select("corpus", F.coalesce(F.size(texts), F.lit(0)).alias("n_spans"),
                                F.coalesce(F.size(found), F.lit(0)).alias("n_found"))
    return (per_record.groupBy("corpus")
            .agg(F.sum("n_spans").cast("bigint").alias("n_spans"),
                 F.sum("n_found").cast("bigint").alias("n_found"))
            .withColumn("found_share", safe_ratio("n_found", "n_spans")))


def cover(holdings: DataFrame) -> DataFrame:
    """``position, record_id, n_new``: records that together hold every entity, the most useful first.

    ``holdings`` has ``record_id`` and ``entities``, an array without repeats.
    The result is that of choosing one record after another, each time the one
    with the most entities not held yet, ties going to the smallest id.  A
    record that comes before all others that share an open entity with it will
    be chosen whatever happens elsewhere, so all such records are taken at
    once, and a few passes do instead of one for each record.  Records with
    equal entities count once.  The chosen records, at most one for each
    entity, are numbered in one task.
    """
    shared_dir(holdings.sparkSession)
    first = holdings.groupBy(F.array_sort("entities").alias("entities")).agg(F.min("record_id").alias("record_id"))
    left = first.select("record_id", F.explode("entities").alias("entity")).checkpoint(eager=True)
    chosen = left.select("record_id", F.lit(0).cast("bigint").alias("n_new")).limit(0)
    while not left.isEmpty():
        size = left.groupBy("record_id").agg(F.count(F.lit(1)).alias("n_new"))
        ranked = left.join(size, "record_id")
        best = ranked.groupBy("entity").agg(F.max(F.struct("n_new", (-F.col("record_id")).alias("back"))).alias("b"))
        ahead = (best.groupBy((-F.col("b.back")).alias("record_id"), F.col("b.n_new").alias("n_new"))
                 .agg(F.count(F.lit(1)).alias("n_first")).where(F.col("n_first") == F.col("n_new"))
                 .select("record_id", "n_new").checkpoint(eager=True))
        held = left.join(ahead, "record_id").select("entity")
        left = left.join(held, "entity", "left_anti").checkpoint(eager=True)
        chosen = chosen.unionByName(ahead)
    return chosen.select(F.row_number().over(Window.orderBy(F.desc("n_new"), "record_id")).cast("bigint").alias("position"), "record_id", "n_new")
