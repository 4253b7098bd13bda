"""Scoring jobs: cleaned predictions -> entity sets -> row scores -> aggregates.

Row scoring is a projection (no shuffle).  Aggregates group by run (and
corpus or entity), all with partial aggregation; entity-level counts
explode the per-row sets, which are bounded by the size of one answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.common import empty_strings, safe_ratio
from spanscore.functions.entities import entity_set, span_texts
from spanscore.functions.scoring import score_columns


def run_cleaners(runs: DataFrame) -> DataFrame:
    """``run_id, cleaner``: the cleaner named in each run's params, else strict_list."""
    return runs.select("run_id", C.valid_cleaner(F.col("params").getItem("cleaner")).alias("cleaner"))


def cleaned_predictions(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply each run's cleaner to its latest responses.

    ``latest`` has run_id, record_id and response (see
    :func:`spanscore.operators.responses.latest_calls`).  Runs missing from
    ``runs`` use strict_list.
    """
    with_cleaner = latest.join(run_cleaners(runs), "run_id", "left") \
                         .withColumn("cleaner", F.coalesce("cleaner", F.lit("strict_list")))
    return with_cleaner.select("run_id", "record_id", "cleaner",
                               C.named_cleaner("cleaner", "response").alias("predictions"))


def gold_sets(records: DataFrame, *extra: str) -> DataFrame:
    """``record_id, gold_set`` (plus ``extra`` record columns) from annotated records."""
    return records.select("record_id", entity_set(span_texts("spans")).alias("gold_set"), *extra)


# Name of an optional flag column: whether the record exists in the records table.
IN_RECORDS = "in_records"


def entity_sets(predictions: DataFrame, records: DataFrame, *extra: str) -> DataFrame:
    """Lower-cased predicted and gold sets per (run_id, record_id).

    A record missing from ``records`` has an empty gold set; ``extra``
    names record columns (such as sentence or corpus) to carry along, and
    may include :data:`IN_RECORDS` to flag rows whose record exists.
    """
    carried = [c for c in extra if c != IN_RECORDS]
    gold = gold_sets(records, *carried)
    joined = predictions.join(gold, "record_id", "left")
    flags = [F.col("gold_set").isNotNull().alias(IN_RECORDS)] if IN_RECORDS in extra else []
    return joined.select("run_id", "record_id",
                         entity_set("predictions").alias("pred_set"),
                         F.coalesce("gold_set", empty_strings()).alias("gold_set"),
                         *carried, *flags)


def row_scores(sets: DataFrame, pred_set: str = "pred_set", gold_set: str = "gold_set") -> DataFrame:
    """Add n_shared, n_pred, n_gold, precision and recall to each row of ``sets``."""
    return sets.withColumns(score_columns(pred_set, gold_set))


def macro_scores(scored: DataFrame, *by: str) -> DataFrame:
    """Unweighted means of the row scores per group (no micro average, no F1)."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.avg("precision").alias("precision"),
                                   F.avg("recall").alias("recall"))


def run_sums(scored: DataFrame) -> DataFrame:
    """Per run: scored rows and the sums of their precision and recall, to pool runs by."""
    return scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.sum("precision").alias("precision"), F.sum("recall").alias("recall"))


def pooled(column: str) -> F.Column:
    """Mean of a score over all rows of several runs, from :func:`run_sums`; NULL without rows."""
    return F.try_divide(F.sum(column), F.sum("n_rows")).alias(column)


def empty_prediction_rate(sets: DataFrame) -> DataFrame:
    """Rows, rows with an empty predicted set, and their share, per run."""
    return (sets.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.size("pred_set") == 0, 1)).alias("n_empty"))
            .withColumn("empty_share", F.col("n_empty") / F.col("n_rows")))


def hallucinations(sets_with_sentence: DataFrame) -> DataFrame:
    """Predicted items that are not a substring of the lower-cased sentence, per run.

    Needs a ``sentence`` column; a NULL sentence makes every item absent.
    """
    lowered = F.lower("sentence")
    absent = F.filter("pred_set", lambda x: ~F.coalesce(F.contains(lowered, x), F.lit(False)))
    per_row = sets_with_sentence.select("run_id", F.size("pred_set").alias("n_pred"),
                                        F.size(absent).alias("n_abs"))
    return (per_row.groupBy("run_id")
            .agg(F.sum("n_pred").cast("bigint").alias("n_pred_items"),
                 F.sum("n_abs").cast("bigint").alias("n_absent"))
            .withColumn("absent_share", safe_ratio("n_absent", "n_pred_items")))


def entity_misses(sets: DataFrame) -> DataFrame:
    """Per run and gold entity: records where it was missed, and records holding it."""
    items = sets.select("run_id", F.explode("gold_set").alias("entity"),
                        "pred_set")
    per = (items.groupBy("run_id", "entity")
           .agg(F.count(F.when(~F.array_contains("pred_set", F.col("entity")), 1)).alias("n_missed"),
                F.count(F.lit(1)).alias("n_gold")))
    return per.where(F.col("n_missed") > 0)


def entity_false_positives(sets: DataFrame) -> DataFrame:
    """Per run and predicted entity: records where it was not gold, and records predicting it."""
    items = sets.select("run_id", F.explode("pred_set").alias("entity"), "gold_set")
    per = (items.groupBy("run_id", "entity")
           .agg(F.count(F.when(~F.array_contains("gold_set", F.col("entity")), 1)).alias("n_false"),
                F.count(F.lit(1)).alias("n_predicted")))
    return per.where(F.col("n_false") > 0)


def distinct_predicted_by_run(sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate count of distinct predicted entities, per run.

    HyperLogLog++ sketches merge across tasks, so only small sketches are
    shuffled; ``rsd`` 0.01 puts a 5% error five standard errors away.
    """
    exploded = sets.select("run_id", F.posexplode_outer("pred_set").alias("pos", "entity"))
    first_of_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return (exploded.groupBy("run_id")
            .agg(F.count(F.when(first_of_row, 1)).alias("n_rows"),
                 F.approx_count_distinct("entity", rsd).alias("n_distinct"))
            .select("run_id", "n_rows", F.col("n_distinct").cast("bigint").alias("n_distinct")))


def top_predicted(sets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` entities held by the most predicted sets, ranked.

    Counts are exact: a partial hash aggregate per entity, then a
    per-partition top-k merge (TakeOrderedAndProject); only ``k`` rows
    reach the final ranking.
    """
    counts = (sets.select(F.explode("pred_set").alias("entity"))
              .groupBy("entity").agg(F.count(F.lit(1)).alias("est_count")))
    top = counts.orderBy(F.desc("est_count"), F.asc("entity")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_count"), F.asc("entity")))
    return top.select(rank.cast("int").alias("rank"), "entity", "est_count")


def row_deltas(scored: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Records scored by both runs, with both score pairs and B's outcome against A.

    precision + recall = n_shared * (n_pred + n_gold) / (n_pred * n_gold),
    so the two sums are compared by cross-multiplying whole numbers.
    """
    den = F.col("n_pred") * F.col("n_gold")
    num = F.when(den == 0, F.lit(0)).otherwise(F.col("n_shared") * (F.col("n_pred") + F.col("n_gold")))
    den = F.when(den == 0, F.lit(1)).otherwise(den)
    score = F.struct("precision", "recall", num.cast("decimal(38,0)").alias("num"), den.cast("decimal(38,0)").alias("den"))

    def side(run_id, tag):
        return F.max(F.when(F.col("run_id") == F.lit(run_id), score)).alias(tag)

    # Both runs are scored in one pass and brought together by record.
    pairs = (scored.where(F.col("run_id").isin(run_a, run_b)).groupBy("record_id")
             .agg(side(run_a, "a"), side(run_b, "b")).where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    both = pairs.select("record_id", *[F.col(f"{tag}.{c}").alias(f"{c}_{tag}")
                                       for tag in "ab" for c in ("precision", "recall", "num", "den")])
    lhs = F.col("num_b") * F.col("den_a")
    rhs = F.col("num_a") * F.col("den_b")
    outcome = F.when(lhs > rhs, "better").when(lhs < rhs, "worse").otherwise("same")
    return both.select("record_id", "precision_a", "recall_a", "precision_b", "recall_b",
                       outcome.alias("outcome"))


def cleaner_sensitivity(latest: DataFrame, runs: DataFrame, records: DataFrame) -> DataFrame:
    """Macro precision and recall of every run under each of the four cleaners.

    One pass: each latest answer is cleaned four ways in the same projection,
    the four predicted sets are exploded next to the gold set, and one
    aggregate groups by run and cleaner.  ``is_run_cleaner`` marks the
    cleaner the run itself names.
    """
    gold = gold_sets(records)
    per_cleaner = F.array(*[F.struct(F.lit(n).alias("cleaner"),
                                     entity_set(C.by_name(n, "response")).alias("pred_set"))
                            for n in C.CLEANERS])
    rows = (latest.join(gold, "record_id", "left")
            .select("run_id", F.coalesce("gold_set", empty_strings()).alias("gold_set"),
                    F.explode(per_cleaner).alias("c"))
            .select("run_id", "gold_set", "c.cleaner", "c.pred_set"))
    scored = macro_scores(row_scores(rows), "run_id", "cleaner")
    own = run_cleaners(runs).withColumnRenamed("cleaner", "own")
    return (scored.join(own, "run_id", "left")
            .select("run_id", "cleaner",
                    (F.col("cleaner") == F.coalesce("own", F.lit("strict_list"))).alias("is_run_cleaner"),
                    "n_rows", "precision", "recall"))


def score_intervals(scored: DataFrame, *by: str) -> DataFrame:
    """Macro precision and recall with the standard error of each mean.

    The standard error is the sample standard deviation of the row scores
    over the square root of the row count (NULL for a single row); the
    moments merge across tasks, so this is one partial aggregate.
    """
    n = F.count(F.lit(1))
    return scored.groupBy(*by).agg(
        n.alias("n_rows"),
        F.avg("precision").alias("precision"),
        (F.stddev_samp("precision") / F.sqrt(n)).alias("precision_se"),
        F.avg("recall").alias("recall"),
        (F.stddev_samp("recall") / F.sqrt(n)).alias("recall_se"))


def paired_comparison(deltas: DataFrame) -> DataFrame:
    """Summary of a record-by-record comparison of run B against run A.

    Counts of better, worse and same records, and the mean paired
    differences of precision and recall (B minus A) with their standard
    errors, over the records both runs scored.
    """
    dp = F.col("precision_b") - F.col("precision_a")
    dr = F.col("recall_b") - F.col("recall_a")
    n = F.count(F.lit(1))
    return deltas.agg(
        n.alias("n_records"),
        F.count(F.when(F.col("outcome") == "better", 1)).alias("n_better"),
        F.count(F.when(F.col("outcome") == "worse", 1)).alias("n_worse"),
        F.count(F.when(F.col("outcome") == "same", 1)).alias("n_same"),
        F.avg(dp).alias("mean_delta_precision"),
        (F.stddev_samp(dp) / F.sqrt(n)).alias("se_delta_precision"),
        F.avg(dr).alias("mean_delta_recall"),
        (F.stddev_samp(dr) / F.sqrt(n)).alias("se_delta_recall"))
