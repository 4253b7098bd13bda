"""A token-lexicon extractor fitted and applied with Spark joins.

Fitting counts, for every lower-cased ASCII word, the train records that
contain it and those where it is also a gold entity; a word joins the
lexicon when its gold share reaches a threshold.  This is a word count:
one explode per record (distinct words only) and a partially aggregated
group-by, so very common words are pre-counted on every task.

Applying the lexicon joins each test record's words to it.  Adaptive
execution broadcasts the lexicon when it proves small at run time and
otherwise falls back to a shuffle join whose skewed word partitions are
split.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.functions.common import empty_strings
from spanscore.functions.entities import ascii_lower, distinct_lower_words, span_texts, to_json_list
from spanscore.session import shared_dir

THRESHOLDS = tuple(Decimal(k) / 10 for k in range(1, 10))


def word_stats(records: DataFrame, split: str = "train", by: tuple[str, ...] = ()) -> DataFrame:
    """``token, n_examples, n_gold`` over records of ``split`` with a sentence, for each value of the columns ``by``."""
    rows = records.where((F.col("split") == split) & F.col("sentence").isNotNull())
    gold = F.transform(F.filter(span_texts("spans"), lambda t: t.isNotNull()), lambda t: ascii_lower(t))
    per_record = rows.select(*by, distinct_lower_words("sentence").alias("words"),
                             F.coalesce(gold, empty_strings()).alias("gold"))
    words = per_record.select(*by, F.explode("words").alias("token"), "gold")
    return (words.groupBy(*by, "token")
            .agg(F.count(F.lit(1)).alias("n_examples"),
                 F.count(F.when(F.array_contains("gold", F.col("token")), 1)).alias("n_gold")))


def keeps(threshold, n_gold="n_gold", n_examples="n_examples") -> F.Column:
    """Lexicon membership at ``threshold``, compared as exact decimals."""
    t = F.lit(Decimal(str(threshold))).cast("decimal(10,4)")
    return (F.col(n_gold) > 0) & (F.col(n_gold).cast("decimal(20,0)") >= t * F.col(n_examples).cast("decimal(20,0)"))


def fit_lexicon(records: DataFrame, threshold=Decimal("0.5")) -> DataFrame:
    """Tokens that are gold in at least ``threshold`` of the train records containing them."""
    return word_stats(records).where(keeps(threshold))


def _record_words(records: DataFrame) -> DataFrame:
    return records.select("record_id", F.posexplode(distinct_lower_words("sentence")).alias("pos", "token"))


def lexicon_hits(records: DataFrame, lexicon: DataFrame, *carry: str) -> DataFrame:
    """``record_id, hits``: for each record with at least one hit, the lexicon rows it
    contains as an array of structs (pos, token, *carry) in order of first occurrence."""
    joined = _record_words(records).join(lexicon.select("token", *carry), "token")
    return (joined.groupBy("record_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "token", *carry))).alias("hits")))


def combinations(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Pairs of lexicon words found together in a text, with the texts holding both and each.

    ``texts`` has record_id and sentence.  Texts with the same words are
    counted first, so common sets of words are paired once; the pairs of one
    text are bounded by its own lexicon words.
    """
    shared_dir(texts.sparkSession)
    found = lexicon_hits(texts, lexicon).select(F.array_sort(F.transform("hits", lambda h: h["token"])).alias("words"))
    sets = found.groupBy("words").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    first = sets.select("words", "n", F.posexplode("words").alias("at", "entity_a"))
    pairs = (first.select("n", "entity_a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("entity_b"))
             .groupBy("entity_a", "entity_b").agg(F.sum("n").alias("n_together")))
    single = first.groupBy("entity_a").agg(F.sum("n").alias("n_a"))
    return (pairs.join(single, "entity_a").join(single.toDF("entity_b", "n_b"), "entity_b")
            .select("entity_a", "entity_b", "n_together", "n_a", "n_b"))


def apply_lexicon(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``record_id, response``: a compact JSON list of each record's lexicon words.

    Words are distinct, lower-cased and in order of first occurrence; a
    record without hits (or without a sentence) answers ``[]`` and is kept.
    """
    hits = lexicon_hits(records, lexicon)
    words = F.coalesce(F.transform("hits", lambda h: h["token"]), empty_strings())
    return (records.select("record_id").join(hits, "record_id", "left")
            .select("record_id", to_json_list(words).alias("response")))
