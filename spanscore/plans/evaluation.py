"""Scoring and error-analysis jobs over every logged run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.operators import evaluation as ev
from spanscore.operators import near_misses as nm
from spanscore.operators import records as rec
from spanscore.operators import responses as rs
from spanscore.operators import run_comparison as rc
from spanscore.plans.common import default_run_pair, live_inference_runs, scored, sets
from spanscore.sources.tables import read_table


def entity_sets(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased predicted and gold sets per run and record."""
    return sets(spark, root)


def row_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Set-overlap precision and recall per run and record."""
    return scored(spark, root).select("run_id", "record_id", "n_shared", "precision", "recall")


def macro_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision and recall per run."""
    return ev.macro_scores(scored(spark, root), "run_id")


def run_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Every live inference run, labelled and scored from the response log."""
    runs = read_table(spark, root, "tracker_runs")
    live = live_inference_runs(runs).select("run_id", "experiment", "run_name", "model_name")
    macro = ev.macro_scores(scored(spark, root), "run_id")
    return (live.join(ev.run_cleaners(runs), "run_id", "left").join(macro, "run_id", "left")
            .select("run_id", "experiment", "run_name", "model_name", "cleaner",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "precision", "recall"))


def macro_scores_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision and recall per run and corpus of the scored records.

    Only rows whose record is in the records table have a corpus; the
    existence flag comes from the join the scoring chain already makes.
    """
    rows = scored(spark, root, "corpus", ev.IN_RECORDS).where(F.col(ev.IN_RECORDS))
    return ev.macro_scores(rows, "run_id", "corpus")


def empty_prediction_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of scored rows without any predicted entity, per run."""
    return ev.empty_prediction_rate(sets(spark, root))


def hallucinated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted entities that do not occur in the sentence, per run."""
    return ev.hallucinations(sets(spark, root, "sentence"))


def entity_miss_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gold entities each run missed, with how often."""
    return ev.entity_misses(sets(spark, root))


def entity_false_positive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predicted entities that were not gold, per run, with how often."""
    return ev.entity_false_positives(sets(spark, root))


def approx_distinct_entities_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct predicted entities per run."""
    return ev.distinct_predicted_by_run(sets(spark, root))


def approx_top_predicted_entities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The entities predicted most often across all runs and records."""
    return ev.top_predicted(sets(spark, root), k)


def side_by_side_row_deltas(spark: SparkSession, root: str, run_a: int | None = None,
                            run_b: int | None = None) -> DataFrame:
    """Two runs compared record by record on the records both scored."""
    if run_a is None or run_b is None:
        da, db = default_run_pair(spark, root)
        run_a = da if run_a is None else run_a
        run_b = db if run_b is None else run_b
    return ev.row_deltas(scored(spark, root), run_a, run_b)


def prompt_variant_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Extraction quality per prompt template, pooling the live inference runs that used it."""
    runs = read_table(spark, root, "tracker_runs")
    used = live_inference_runs(runs).where(F.col("prompt_id").isNotNull()).select("run_id", "prompt_id")
    pooled = scored(spark, root).join(used, "run_id")
    per_prompt = pooled.groupBy("prompt_id").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"))
    # The template registry is a small fixed table.
    templates = read_table(spark, root, "prompt_templates").select("prompt_id", "name", "version")
    return (per_prompt.join(templates, "prompt_id", "left")
            .select("prompt_id", "name", "version", "n_runs", "n_rows", "precision", "recall"))


def cleaner_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Every run's macro scores under each of the four cleaners, marking the run's own."""
    responses, runs, records = (read_table(spark, root, n)
                                for n in ("model_responses", "tracker_runs", "annotated_records"))
    return ev.cleaner_sensitivity(rs.latest_calls(responses), runs, records)


def run_score_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every run's macro precision and recall with the standard error of each mean."""
    return ev.score_intervals(scored(spark, root), "run_id")


def paired_run_comparison(spark: SparkSession, root: str, run_a: int | None = None,
                          run_b: int | None = None) -> DataFrame:
    """Whether run B beats run A beyond noise: paired differences over shared records."""
    return ev.paired_comparison(side_by_side_row_deltas(spark, root, run_a, run_b))


def model_quality_speed_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per model: pooled precision and recall, mean latency and tokens of its live inference runs.

    Scores and calls are summed per run before they meet the runs.
    """
    runs = live_inference_runs(read_table(spark, root, "tracker_runs")).select("run_id", "model_name")
    usage = rs.usage_by_run(read_table(spark, root, "model_responses"))
    n_rows, total = F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))
    return (runs.join(ev.run_sums(scored(spark, root)), "run_id", "left").join(usage, "run_id", "left")
            .groupBy("model_name")
            .agg(F.count(F.lit(1)).alias("n_runs"), n_rows.alias("n_rows"), ev.pooled("precision"), ev.pooled("recall"),
                 F.try_divide(F.sum("latency"), F.sum("n_timed")).alias("mean_latency_ms"),
                 total.alias("total_tokens"), F.try_divide(total, n_rows).alias("tokens_per_row")))


def undominated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Live runs that no other beats on precision, recall, latency and tokens at once."""
    runs = live_inference_runs(read_table(spark, root, "tracker_runs")).select("run_id")
    usage = rs.usage_by_run(read_table(spark, root, "model_responses")).where(F.col("n_timed") > 0)
    rows = (runs.join(ev.macro_scores(scored(spark, root), "run_id"), "run_id").join(usage, "run_id")
            .select("run_id", "precision", "recall", (F.col("latency") / F.col("n_timed")).alias("mean_latency_ms"),
                    (F.col("tokens") / F.col("n_rows")).alias("tokens_per_row")))
    return rc.undominated(rows, ["precision", "recall"], ["mean_latency_ms", "tokens_per_row"])


def gain_over_baseline_by_file(spark: SparkSession, root: str, baseline: int | None = None) -> DataFrame:
    """How far every live run beats the baseline run, with limits that allow for files of similar records."""
    runs = live_inference_runs(read_table(spark, root, "tracker_runs")).select("run_id")
    rows = scored(spark, root, "source_file", ev.IN_RECORDS).where(F.col(ev.IN_RECORDS)).join(runs, "run_id")
    return rc.gains_by_file(rows, default_run_pair(spark, root)[0] if baseline is None else baseline)


def run_reliability_without_gold(spark: SparkSession, root: str) -> DataFrame:
    """Estimated precision and recall of every live run from how far the runs agree, without gold labels."""
    runs = live_inference_runs(read_table(spark, root, "tracker_runs")).select("run_id")
    return rc.reliability(sets(spark, root).select("run_id", "record_id", "pred_set").join(runs, "run_id"))


def near_miss_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every run's scores when near misses, such as one wrong letter, count as found."""
    return nm.near_miss_scores(sets(spark, root))


def misspelled_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted items that become a known entity by a single edit, with the entity they mean."""
    return nm.misspellings(sets(spark, root), rec.entity_vocabulary(read_table(spark, root, "annotated_records")))
