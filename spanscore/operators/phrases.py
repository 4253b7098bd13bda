"""A lexicon of whole names, also of several words, fitted and applied with Spark joins.

Texts and phrases are cut into units: runs of letters and digits, and single
other characters.  A phrase can only start and end between units, so a name
is never found inside a longer word.

Finding all phrases in all texts takes two steps, like walking down a trie.
The first unit of a phrase says where it may start and how long it may be;
only the stretches of these lengths are then looked up among the phrases.
For the first step, first units are put into a fixed number of buckets, so the
table of their lengths stays small however many phrases there are, and each
text is searched where it is read.  Only the stretches are joined with the
phrases, never the texts, so neither number is limited by one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscore.functions.common import as_col
from spanscore.functions.entities import span_texts

UNIT = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]"
OUTER_SPACE = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z"
#: Number of buckets for the first units of phrases; units that share one only cost a few more lookups.
BUCKETS = 1 << 17


def units(text) -> Column:
    """Runs of letters and digits, and every other character by itself, in text order."""
    return F.regexp_extract_all(as_col(text), F.lit(UNIT), F.lit(0))


def folded(text) -> Column:
    """Lower-cased text in which both forms of the small sigma are one, whatever follows them."""
    return F.translate(F.lower(as_col(text)), "ς", "σ")


def written_phrases(spans="spans") -> Column:
    """The span texts without outer white space; NULL and empty ones are left out."""
    texts = F.filter(span_texts(spans), lambda t: t.isNotNull())
    return F.filter(F.transform(texts, lambda t: F.regexp_replace(t, OUTER_SPACE, "")), lambda t: t != "")


def record_phrases(records: DataFrame) -> DataFrame:
    """``record_id, written, phrase``: every record's span texts without outer white space, as written and lower-cased."""
    return (records.select("record_id", F.explode(written_phrases()).alias("written"))
            .select("record_id", "written", F.lower("written").alias("phrase")).distinct())


def bucket(unit) -> Column:
    """The bucket of a phrase's first unit, the same for upper and lower case."""
    return F.pmod(F.hash(folded(unit)), F.lit(BUCKETS))


def phrase_shapes(phrases: DataFrame) -> DataFrame:
    """``bucket, sizes``: for each bucket of first units, the numbers of units that phrases starting with them have.

    Lower-casing can change the number of units, so both spellings count.
    """
    cut = phrases.select(F.explode(F.array("written", "phrase")).alias("text")).distinct().select(units("text").alias("u"))
    return (cut.select(bucket(F.col("u")[0]).alias("bucket"), F.size("u").alias("size"))
            .groupBy("bucket").agg(F.collect_set("size").alias("sizes")))


def occurrences(texts: DataFrame, phrases: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Every place where a phrase stands: ``record_id, place, size, char_start, text, phrase``.

    ``place`` and ``size`` count units, ``char_start`` counts code points;
    ``text`` is the phrase as it stands there.  ``phrases`` has ``written`` and
    ``phrase``.  Places may overlap.
    """
    cut = texts.select("record_id", units(text_col).alias("u"))
    # The outer form gets no filter for empty texts, which would cut every text again.
    starts = (cut.select("record_id", "u", F.posexplode_outer("u").alias("place", "first")).withColumn("bucket", bucket("first"))
              .join(F.broadcast(phrase_shapes(phrases)), "bucket")
              .select("record_id", "u", "place", F.explode("sizes").alias("size"))
              .where(F.col("place") + F.col("size") <= F.size("u")))

    def stretch(start, size):
        return F.array_join(F.slice("u", start, size), "")

    found = starts.select("record_id", "place", "size", F.length(stretch(F.lit(1), F.col("place"))).alias("char_start"),
                          stretch(F.col("place") + 1, F.col("size")).alias("text"))
    return (found.withColumn("phrase", F.lower("text")).join(phrases.select("phrase").distinct(), "phrase")
            .select("record_id", "place", "size", "char_start", "text", "phrase"))


def fit_phrases(records: DataFrame, split: str = "train") -> DataFrame:
    """``phrase, written, n_records, n_gold``: names that are gold in at least half of the records they occur in.

    ``n_records`` counts the records of ``split`` whose sentence holds the
    name, ``n_gold`` those of them that also have it as a span.  A name has
    one row for each way it is written.
    """
    train = records.where((F.col("split") == split) & F.col("sentence").isNotNull())
    gold = record_phrases(train)
    found = occurrences(train, gold.select("written", "phrase")).select("record_id", "phrase", F.lit(1).alias("found"), F.lit(0).alias("gold"))
    labelled = gold.select("record_id", "phrase", F.lit(0).alias("found"), F.lit(1).alias("gold"))
    counts = (found.unionAll(labelled).groupBy("record_id", "phrase").agg(F.max("found").alias("found"), F.max("gold").alias("gold"))
              .where(F.col("found") == 1).groupBy("phrase")
              .agg(F.count(F.lit(1)).alias("n_records"), F.sum("gold").alias("n_gold"))
              .where((F.col("n_gold") > 0) & (2 * F.col("n_gold") >= F.col("n_records"))))
    return gold.select("phrase", "written").distinct().join(counts, "phrase")


def first_and_longest(places: Column) -> Column:
    """Places read from left to right, the longest first where several start, so that none overlap.

    ``places`` holds structs with ``place`` and ``size``.
    """
    def order(a: Column, b: Column) -> Column:
        return F.when(a["place"] != b["place"], a["place"] - b["place"]).otherwise(b["size"] - a["size"])

    in_order = F.array_sort(places, order)
    start = F.struct(F.lit(0).alias("end"), F.slice(places, 1, 0).alias("found"))
    return F.aggregate(in_order, start, lambda done, p: F.when(p["place"] < done["end"], done).otherwise(F.struct(
        (p["place"] + p["size"]).alias("end"), F.concat(done["found"], F.array(p)).alias("found"))), lambda done: done["found"])


def longest_phrases(texts: DataFrame, lexicon: DataFrame, text_col: str = "sentence") -> DataFrame:
    """``record_id, found``: the phrases of each text as in :func:`first_and_longest`; texts without a phrase have no row."""
    places = occurrences(texts, lexicon, text_col).groupBy("record_id").agg(
        F.collect_list(F.struct("place", "size", "char_start", "text", "phrase")).alias("places"))
    return places.select("record_id", first_and_longest(F.col("places")).alias("found"))


def mentions(texts: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    """One row for each phrase found: where it stands in code points, as written, and the phrase."""
    return (longest_phrases(texts, lexicon, text_col).select("record_id", F.explode("found").alias("m"))
            .select("record_id", "m.char_start", (F.col("m.char_start") + F.length("m.text")).alias("char_end"), "m.text",
                    F.col("m.phrase").alias("entity")))
