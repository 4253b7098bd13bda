"""A sequence tagger for entities of one or more words, counted and applied in the JVM.

Each word of a sentence is labelled ``B`` (an entity begins), ``I`` (it goes
on) or ``O`` (outside).  The model is a first-order Markov chain: a label
depends on the word, on the label before it and on what stands between the two
words.  All of it rests on counts, so fitting takes a few aggregates, however
many sentences there are.  A word's own counts are mixed with those of its
endings, the longer ending weighing more, so that new names are judged by the
names they resemble.

A sentence gets the labelling with the highest score of all possible ones,
found by the Viterbi algorithm in one pass over its words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscore.functions.common import empty_strings
from spanscore.operators import phrases as ph
from spanscore.session import shared_dir

LABELS = "BIO"
#: What stands between two words: one space, one hyphen, anything else; the first word has no neighbour.
GAPS = {" ": "space", "-": "hyphen"}
ENDINGS = 6
#: How many observations the estimate from a shorter ending is worth.
TRUST = 0.5
#: Words that are less likely than this to belong to an entity are always outside.
LEAST_CHANCE = 0.01
IMPOSSIBLE = -1e6
MODEL = "kind string, key string, B double, I double, O double"


def words(unit_list: Column) -> Column:
    """``(place, word, gap)`` of every word among the units of a text; ``place`` counts units."""
    def one(unit: Column, i: Column) -> Column:
        before = F.get(unit_list, i - 1)
        near = F.coalesce(F.get(unit_list, i - 2).rlike(r"[\p{L}\p{Nd}]"), F.lit(False))
        gap = F.when(i < 2, "other")
        for mark, name in GAPS.items():
            gap = gap.when((before == mark) & near, name)
        return F.when(unit.rlike(r"[\p{L}\p{Nd}]"), F.struct(i.alias("place"), ph.folded(unit).alias("word"), gap.otherwise("other").alias("gap")))

    return F.filter(F.transform(unit_list, one), lambda w: w.isNotNull())


def own_places(unit_list: Column, written: Column) -> Column:
    """``(place, size)`` of every stretch of a text that equals one of the ``written`` names up to case.

    Both count units.  Lower-casing can change a name's number of units, so both spellings count.
    """
    phrases = F.transform(written, lambda t: F.lower(t))
    shapes = F.array_distinct(F.transform(F.concat(written, phrases), lambda t: F.struct(
        ph.folded(F.get(ph.units(t), F.lit(0))).alias("first"), F.size(ph.units(t)).alias("size"))))

    def places(shape: Column) -> Column:
        def place(unit: Column, i: Column) -> Column:
            stretch = F.lower(F.array_join(F.slice(unit_list, i + 1, shape["size"]), ""))
            fits = (ph.folded(unit) == shape["first"]) & (i + shape["size"] <= F.size(unit_list)) & F.array_contains(phrases, stretch)
            return F.when(fits, F.struct(i.alias("place"), shape["size"].alias("size")))
        return F.array_compact(F.transform(unit_list, place))

    return F.flatten(F.transform(shapes, places))


def labelled_words(records: DataFrame) -> DataFrame:
    """``word, gap, before, label`` of every word, labelled by the spans of its own record.

    Where spans overlap, the longest of those that start first counts.  All of
    it happens within the record, so no text is shuffled.
    """
    cut = records.select(ph.units("sentence").alias("u"), F.coalesce(ph.written_phrases(), empty_strings()).alias("written"))
    rows = cut.select(words(F.col("u")).alias("words"), own_places(F.col("u"), F.col("written")).alias("places"))
    rows = rows.select("words", ph.first_and_longest(F.col("places")).alias("found"))

    def label(w: Column) -> Column:
        own = F.filter("found", lambda f: (f["place"] <= w["place"]) & (w["place"] < f["place"] + f["size"]))
        return F.when(F.size(own) == 0, "O").when(own[0]["place"] == w["place"], "B").otherwise("I")

    rows = rows.select("words", F.transform("words", label).alias("labels"))
    pairs = F.transform("words", lambda w, i: F.struct(
        w["word"].alias("word"), w["gap"].alias("gap"), F.coalesce(F.get("labels", i - 1), F.lit("O")).alias("before"),
        F.get("labels", i).alias("label")))
    return rows.select(F.explode(pairs).alias("p")).select("p.*")


def word_keys(word: Column) -> Column:
    """The keys that a word is judged by: from no ending over longer ones to the whole word."""
    sizes = F.filter(F.sequence(F.lit(0), F.lit(ENDINGS)), lambda n: n <= F.length(word))
    return F.concat(F.transform(sizes, lambda n: F.struct(F.lit("ending").alias("kind"), F.right(word, n).alias("key"))),
                    F.array(F.struct(F.lit("word").alias("kind"), word.alias("key"))))


def fit_tagger(records: DataFrame, split: str = "train") -> DataFrame:
    """Counts of labels by word, by ending and by what comes before: ``kind, key, B, I, O``.

    Endings count every distinct word once, by the shares of its labels, since
    a new word resembles the many rare ones rather than the few common ones.
    The sentences are read once, for counts that all of these are summed from.
    """
    shared_dir(records.sparkSession)
    words_seen = labelled_words(records.where((F.col("split") == split) & F.col("sentence").isNotNull()))
    seen = words_seen.groupBy("word", "gap", "before").agg(
        *[F.count(F.when(F.col("label") == c, 1)).cast("double").alias(c) for c in LABELS]).checkpoint(eager=True)
    counts = [F.sum(c).alias(c) for c in LABELS]
    by_word = seen.groupBy("word").agg(*counts)
    total = F.col("B") + F.col("I") + F.col("O")
    shares = by_word.select(F.explode(F.filter(word_keys(F.col("word")), lambda k: k["kind"] == "ending")).alias("k"),
                            *[(F.col(c) / total).alias(c) for c in LABELS])
    endings = shares.groupBy("k.kind", "k.key").agg(*[F.sum(c).alias(c) for c in LABELS])
    steps = seen.groupBy(F.concat_ws(" ", "gap", "before").alias("key")).agg(*counts)
    return (by_word.select(F.lit("word").alias("kind"), F.col("word").alias("key"), *LABELS)
            .unionByName(endings).unionByName(steps.select(F.lit("step").alias("kind"), "key", *LABELS)))


def word_scores(vocabulary: DataFrame, model: DataFrame) -> DataFrame:
    """``word, B, I, O``: how likely each label is for each distinct word, as a logarithm.

    Words that are hardly ever part of an entity have no row.
    """
    keyed = vocabulary.select("word", F.posexplode(word_keys(F.col("word"))).alias("step", "k")).select("word", "step", "k.*")
    found = keyed.join(model, ["kind", "key"]).groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("step", *LABELS))).alias("steps"))
    even = F.struct(*[F.lit(1 / len(LABELS)).alias(c) for c in LABELS])

    def mixed(known: Column, own: Column) -> Column:
        n = own["B"] + own["I"] + own["O"]
        return F.struct(*[((own[c] + TRUST * known[c]) / (n + TRUST)).alias(c) for c in LABELS])

    chances = found.select("word", F.aggregate("steps", even, mixed).alias("p"))
    return chances.where(F.col("p.B") + F.col("p.I") >= LEAST_CHANCE).select("word", *[F.log(F.col(f"p.{c}")).alias(c) for c in LABELS])


def step_scores(model: DataFrame) -> dict[str, dict[str, float]]:
    """How much more likely each label is after a gap and a label than anywhere, as a logarithm.

    The model has at most nine rows for this, whatever its size.
    """
    counts = {r["key"]: [r[c] + 0.1 for c in LABELS] for r in model.where(F.col("kind") == "step").collect()}
    usual = [sum(c) for c in zip([1.0] * len(LABELS), *counts.values())]
    scores = {}
    for key in (f"{gap} {before}" for gap in (*GAPS.values(), "other") for before in LABELS):
        own = counts.get(key, usual)
        scores[key] = {c: math.log(n / sum(own)) - math.log(u / sum(usual)) for c, n, u in zip(LABELS, own, usual)}
        if key.endswith("O"):
            scores[key]["I"] = IMPOSSIBLE  # nothing to go on with
    return scores


def best_labels(scored: Column, steps: dict[str, dict[str, float]]) -> Column:
    """The labelling of ``(gap, B, I, O)`` structs with the highest score, as a string of labels.

    For every label that the present word may have, only the best labelling up
    to it is kept.  Labellings with equal scores are ordered by their text.
    """
    def path(score: Column, text: Column) -> Column:
        return F.struct(score.alias("score"), text.alias("path"))

    def step(best: Column, w: Column) -> Column:
        def reach(label: str) -> Column:
            ways = []
            for before in LABELS:
                move = F.lit(steps[f"other {before}"][label])
                for gap in ("space", "hyphen"):
                    move = F.when(w["gap"] == gap, F.lit(steps[f"{gap} {before}"][label])).otherwise(move)
                ways.append(path(best[before]["score"] + move + w[label], F.concat(best[before]["path"], F.lit(label))))
            return F.greatest(*ways).alias(label)
        return F.struct(*map(reach, LABELS))

    start = F.struct(*[path(F.lit(0.0 if c == "O" else IMPOSSIBLE), F.lit("")).alias(c) for c in LABELS])
    return F.aggregate(scored, start, step, lambda best: F.greatest(*[best[c] for c in LABELS])["path"])


def tag(records: DataFrame, model: DataFrame) -> DataFrame:
    """``record_id, entities``: the stretches that the model labels as entities, as written, in text order.

    Records without a sentence or without an entity have an empty array.
    """
    def cut(texts: DataFrame) -> DataFrame:
        return texts.withColumn("u", ph.units("sentence")).withColumn("words", words(F.col("u")))

    texts = records.select("record_id", "sentence")
    # The outer form gets no filter for empty arrays, which would cut a text anew for each of its words.
    rows = cut(texts).select("record_id", F.explode_outer("words").alias("w")).select("record_id", "w.place", "w.word")
    likely = word_scores(rows.select("word").distinct(), model)
    # All words are on the left of a left join and the sentences in a merge join, so neither is ever broadcast.
    hit = F.when(F.col("O").isNotNull(), F.struct("place", F.struct(*LABELS).alias("s")))
    hits = (rows.join(likely, "word", "left").groupBy("record_id").agg(F.map_from_entries(F.collect_list(hit)).alias("hits"))
            .where(F.size("hits") > 0))
    outside = F.struct(F.lit(IMPOSSIBLE).alias("B"), F.lit(IMPOSSIBLE).alias("I"), F.lit(0.0).alias("O"))

    def scored(w: Column) -> Column:
        s = F.coalesce(F.try_element_at("hits", w["place"]), outside)
        return F.struct(w["gap"].alias("gap"), *[s[c].alias(c) for c in LABELS])

    read = cut(texts.hint("merge").join(hits, "record_id")).select("record_id", "u", "words", best_labels(F.transform("words", scored), step_scores(model)).alias("path"))

    def entity(w: Column, i: Column) -> Column:
        more = F.length(F.regexp_extract(F.substring("path", i + 2, F.length("path")), "^I*", 0))
        last = F.get("words", i + more)["place"]
        return F.when(F.substring("path", i + 1, F.lit(1)) == "B", F.array_join(F.slice("u", w["place"] + 1, last - w["place"] + 1), ""))

    found = read.select("record_id", F.array_compact(F.transform("words", entity)).alias("entities"))
    return (records.select("record_id").join(found, "record_id", "left")
            .select("record_id", F.coalesce("entities", empty_strings()).alias("entities")))
