"""Jobs over the run tracker, metric log, model registry and training event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.operators import runs as rn
from spanscore.operators import evaluation as ev
from spanscore.plans.common import default_experiment, live_inference_runs, scored
from spanscore.plans.evaluation import run_scoreboard
from spanscore.sources.tables import Workspace, read_table


def record_run(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Store every scored live inference run with its parameters and prompt text."""
    ws = ws or Workspace(spark)
    board = run_scoreboard(spark, root).where(F.col("n_rows") > 0)
    runs = read_table(spark, root, "tracker_runs").select("run_id", "params", "prompt_id")
    templates = read_table(spark, root, "prompt_templates").select("prompt_id", F.col("text").alias("prompt_text"))
    rows = (board.join(runs, "run_id", "left").join(templates, "prompt_id", "left")
            .select("experiment", "run_id", "run_name",
                    rn.with_prompt_param("params", "prompt_text").alias("params"),
                    "precision", "recall"))
    return rn.log_runs(ws, rows)


def experiment_reset(spark: SparkSession, root: str, experiment: str | None = None,
                     ws: Workspace | None = None) -> DataFrame:
    """Log all runs, then remove every run of one experiment from the runs table."""
    ws = ws or Workspace(spark)
    experiment = experiment if experiment is not None else default_experiment(spark, root)
    record_run(spark, root, ws)
    return rn.reset_experiment(ws, experiment)


def compare_runs(spark: SparkSession, root: str, experiment: str | None = None) -> DataFrame:
    """Latest precision and recall of the live runs of one experiment."""
    experiment = experiment if experiment is not None else default_experiment(spark, root)
    return rn.compare_runs(read_table(spark, root, "tracker_runs"), read_table(spark, root, "run_metrics"),
                           experiment)


def metric_latest_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Latest value of every metric of every run."""
    return rn.metric_latest(read_table(spark, root, "run_metrics"))


def metric_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean per-step metric curves."""
    return rn.metric_history(read_table(spark, root, "run_metrics"))


def latest_model_version(spark: SparkSession, root: str, extra_names=("absent-model",)) -> DataFrame:
    """Highest registered version of every model named by the tracker (and ``extra_names``)."""
    names = read_table(spark, root, "tracker_runs").select("model_name")
    if extra_names:
        names = names.unionByName(spark.createDataFrame([(n,) for n in extra_names], "model_name string"))
    return rn.latest_versions(read_table(spark, root, "model_versions"), names.distinct())


def training_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Failed, completed or running, per training run."""
    return rn.training_status(read_table(spark, root, "training_events"))


def run_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Event span and late arrivals per training run."""
    return rn.event_timeline(read_table(spark, root, "training_events"))


def training_event_dedup(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Rewrite the training event feed without repeated deliveries."""
    ws = ws or Workspace(spark)
    events = read_table(spark, root, "training_events").dropDuplicates(["run_id", "seq"])
    return ws.overwrite(events, "training_events_clean")


def model_version_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Registered versions linked to their training run and its final status."""
    status = rn.training_status(read_table(spark, root, "training_events"))
    return rn.version_lineage(read_table(spark, root, "model_versions"),
                              read_table(spark, root, "tracker_runs"), status)


def experiment_run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Runs per experiment by kind and deletion, with their start range."""
    return rn.run_inventory(read_table(spark, root, "tracker_runs"))


def trained_version_scores(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Precision and recall that each trained, registered model version reached in inference runs.

    The scores are also logged to the training run.  A training run unknown
    to the tracker is logged under experiment ``untracked``.
    """
    ws = ws or Workspace(spark)
    tracker = read_table(spark, root, "tracker_runs")
    trained = (read_table(spark, root, "model_versions").where(F.col("source_run_id").isNotNull())
               .select(F.col("source_run_id").alias("training_run_id"), "model_name",
                       rn.version_number("version").alias("version_number")).distinct())
    used = live_inference_runs(tracker).select("run_id", "model_name", rn.version_number("model_version").alias("version_number"))
    per_run = used.join(ev.run_sums(scored(spark, root)), "run_id", "left")
    summary = ws.overwrite(
        trained.join(per_run, ["model_name", "version_number"]).groupBy("training_run_id", "model_name", "version_number")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
             ev.pooled("precision"), ev.pooled("recall")), "trained_version_scores")
    source = tracker.select(F.col("run_id").alias("training_run_id"), "experiment", "run_name")
    params = F.create_map(F.lit("model"), F.col("model_name"), F.lit("version"), F.col("version_number").cast("string"))
    rn.log_runs(ws, summary.join(source, "training_run_id", "left").select(
        F.coalesce("experiment", F.lit("untracked")).alias("experiment"), F.col("training_run_id").alias("run_id"),
        "run_name", params.alias("params"), "precision", "recall"))
    return summary
