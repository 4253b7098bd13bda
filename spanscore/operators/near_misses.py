"""Predictions that are almost right: scored as found, or traced to the entity they mean."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions.common import as_col
from spanscore.session import ship_package

#: Two items fit if this many times their edit distance is at most the length of the longer one.
LENGTH_PER_EDIT = 5


def fitting_items(predicted: Column, gold: Column) -> Column:
    """``(p, g, edits)`` for every predicted and gold item that fit, by their places in the sets."""
    def pair(p: Column, i: Column, g: Column, j: Column) -> Column:
        longer, shorter = F.greatest(F.length(p), F.length(g)), F.least(F.length(p), F.length(g))
        # A difference in length needs as many edits, so most pairs are never aligned.
        edits = F.when((longer - shorter) * LENGTH_PER_EDIT <= longer, F.levenshtein(p, g))
        return F.when(edits * LENGTH_PER_EDIT <= longer, F.struct(i.alias("p"), j.alias("g"), edits.alias("edits")))

    return F.array_compact(F.flatten(F.transform(predicted, lambda p, i: F.transform(gold, lambda g, j: pair(p, i, g, j)))))


def best_pairing(fits: list[tuple[int, int, int]]) -> tuple[int, int]:
    """Pairs and edits of the largest one-to-one pairing, with the fewest edits among the largest.

    Pairs are added one at a time along the path that costs least, which may
    re-pair items on its way, so every step is the best of its size.
    """
    cost = {(p, g): d for p, g, d in fits}
    partner: dict[int, int] = {}  # gold item -> predicted item
    total = 0
    while True:
        taken = set(partner.values())
        reached = {p: (0, ()) for p, _ in cost if p not in taken}  # predicted item -> cost and pairs on the way to it
        best, changed = None, True
        while changed:
            changed = False
            for (p, g), d in cost.items():
                if p not in reached or partner.get(g) == p:
                    continue
                way = (reached[p][0] + d, (*reached[p][1], (p, g)))
                if g not in partner:
                    best = min(best or way, way, key=lambda w: w[0])
                elif (back := way[0] - cost[partner[g], g]) < reached.get(partner[g], (float("inf"),))[0]:
                    reached[partner[g]] = (back, way[1])
                    changed = True
        if best is None:
            return len(partner), total
        total += best[0]
        partner.update({g: p for p, g in best[1]})


def pairing_udf():
    """A pandas UDF: the fitting items of a row to ``(pairs, edits)``."""
    ship_package(SparkSession.getActiveSession())

    @F.pandas_udf("pairs long, edits long")
    def pairing(fits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_pairing([(f["p"], f["g"], f["edits"]) for f in row]) for row in fits], columns=["pairs", "edits"])

    return pairing


def near_miss_scores(sets: DataFrame) -> DataFrame:
    """Per run: scores in which fitting items count as found, each item in at most one pair.

    Only rows with a near miss leave the JVM; in all others the pairs are the
    shared items.
    """
    shared = F.size(F.array_intersect("pred_set", "gold_set")).cast("bigint")
    rows = sets.select("run_id", F.size("pred_set").alias("n_pred"), F.size("gold_set").alias("n_gold"), shared.alias("exact"),
                       fitting_items(F.col("pred_set"), F.col("gold_set")).alias("fits"))
    near = F.exists("fits", lambda f: f["edits"] > 0)
    plain = rows.where(~near).select("run_id", "n_pred", "n_gold", "exact", F.col("exact").alias("pairs"), F.lit(0).cast("bigint").alias("edits"))
    paired = rows.where(near).withColumn("best", pairing_udf()("fits")).select("run_id", "n_pred", "n_gold", "exact", "best.pairs", "best.edits")

    def mean(size: str) -> Column:
        return F.avg(F.when(F.col(size) == 0, F.lit(0.0)).otherwise(F.col("pairs") / F.col(size)))

    return plain.unionByName(paired).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("exact").alias("n_exact"), F.sum("pairs").alias("n_paired"), F.sum("edits").alias("n_edits"),
        mean("n_pred").alias("precision"), mean("n_gold").alias("recall"))


def one_shorter(text) -> Column:
    """A text and all texts with one of its characters left out; texts one edit apart have one in common."""
    text = as_col(text)
    cut = F.transform(F.sequence(F.lit(0), F.length(text) - 1), lambda i: F.concat(
        F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(text != "", cut).otherwise(F.array().cast("array<string>"))))


def misspellings(sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``misspelling, entity, n_predicted``: predicted items one edit away from a known entity.

    ``vocabulary`` has ``entity`` and ``n_records``.  Items and entities meet
    on what is left of them without one character, so no pairs are tried that
    aren't close.  Items much longer than any entity can't be close and are
    left out before that.
    """
    known = vocabulary.groupBy("entity").agg(F.sum("n_records").alias("n_records"))
    longest = known.agg(F.coalesce(F.max(F.length("entity")), F.lit(0))).first()[0]
    items = (sets.select(F.explode("pred_set").alias("misspelling")).where(F.length("misspelling") <= longest + 1)
             .groupBy("misspelling").agg(F.count(F.lit(1)).alias("n_predicted"))
             .join(known.select(F.col("entity").alias("misspelling")), "misspelling", "left_anti"))
    near = (items.select("*", F.explode(one_shorter("misspelling")).alias("left"))
            .join(known.select("*", F.explode(one_shorter("entity")).alias("left")), "left")
            .where(F.levenshtein("misspelling", "entity") == 1))
    meant = F.min(F.struct((-F.col("n_records")).alias("n"), "entity"))["entity"]
    return near.groupBy("misspelling").agg(meant.alias("entity"), F.max("n_predicted").alias("n_predicted")).select(
        "misspelling", "entity", "n_predicted")
