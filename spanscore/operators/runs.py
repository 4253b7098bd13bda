"""Run tracking: the runs table, metric curves, model registry and training feeds.

The runs table holds one row per (run, metric) with the run's experiment,
name, parameters and an append sequence number.  It is partitioned by
experiment, so logging a run appends files to one partition and resetting
an experiment drops exactly one partition.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.sources.schemas import RUNS
from spanscore.sources.tables import Workspace

RUNS_COLUMNS = [f.name for f in RUNS.fields]


def with_prompt_param(params, prompt) -> F.Column:
    """``params`` with key ``prompt`` set to ``prompt`` (an existing key is replaced;
    no key is added when ``prompt`` is NULL)."""
    params = F.coalesce(F.col(params) if isinstance(params, str) else params,
                        F.create_map().cast("map<string,string>"))
    prompt = F.col(prompt) if isinstance(prompt, str) else prompt
    without = F.map_filter(params, lambda k, v: k != "prompt")
    return F.when(prompt.isNull(), without) \
            .otherwise(F.map_concat(without, F.create_map(F.lit("prompt"), prompt)))


def metric_rows(scores: DataFrame, metrics=("precision", "recall")) -> DataFrame:
    """Unpivot metric columns of ``scores`` into ``metric, value`` rows."""
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    others = [c for c in scores.columns if c not in metrics]
    return scores.selectExpr(*[f"`{c}`" for c in others], f"stack({len(metrics)}, {stack}) AS (metric, value)")


def log_runs(ws: Workspace, scores: DataFrame, table: str = "runs",
             metrics=("precision", "recall")) -> DataFrame:
    """Append runs to the runs table, one row per (run, metric).

    ``scores`` has experiment, run_name, params, the ``metrics`` columns,
    and optionally run_id (derived from experiment, name and sequence when
    absent).  Logging further metrics for an existing run_id later adds
    rows to it.  ``seq`` is the append time in microseconds, so later
    appends sort after earlier ones.
    """
    seq = F.lit(time.time_ns() // 1000).cast("bigint")
    if "run_id" not in scores.columns:
        scores = scores.withColumn("run_id", F.xxhash64("experiment", "run_name", seq))
    rows = metric_rows(scores.withColumn("seq", seq), metrics).select(*RUNS_COLUMNS)
    return ws.append(rows, table, partition_by=["experiment"]).select(*RUNS_COLUMNS)


def reset_experiment(ws: Workspace, experiment: str, table: str = "runs") -> DataFrame:
    """Remove every run of ``experiment`` from the runs table; others stay as they are.

    The experiment's partition is dropped; resetting an experiment without
    rows, or twice, changes nothing.
    """
    if ws.exists(table):
        value = experiment.replace("\\", "\\\\").replace("'", "\\'")
        ws.spark.sql(f"ALTER TABLE {ws.table(table)} DROP IF EXISTS PARTITION (experiment = '{value}')")
        ws.spark.catalog.refreshTable(f"{ws.name}.{table}")
    if not ws.exists(table):
        return ws.spark.createDataFrame([], RUNS)
    return ws.read(table).select(*RUNS_COLUMNS)


def _latest_metric(value_order: list[str]):
    return F.max(F.struct(*value_order))


def metric_latest(metrics: DataFrame) -> DataFrame:
    """Latest value of each metric of each run: greatest step, then latest logged_at,
    then greatest value (NaN above every number); with the number of distinct rows."""
    latest = _latest_metric(["step", "logged_at", "value"]).alias("m")
    return (metrics.groupBy("run_id", "metric")
            .agg(latest, F.count_distinct("step", "logged_at", "value").alias("n_logged"))
            .select("run_id", "metric", F.col("m.value").alias("value"),
                    F.col("m.step").alias("last_step"), "n_logged"))


def metric_history(metrics: DataFrame) -> DataFrame:
    """One value per (run, metric, step): the row logged last, ties to the greater value."""
    latest = _latest_metric(["logged_at", "value"]).alias("m")
    return (metrics.groupBy("run_id", "metric", "step").agg(latest)
            .select("run_id", "metric", "step", F.col("m.value").alias("value"),
                    F.col("m.logged_at").alias("logged_at")))


def compare_runs(runs: DataFrame, metrics: DataFrame, experiment: str) -> DataFrame:
    """Latest precision and recall of the live runs of one experiment, keyed by run_id."""
    live = runs.where((F.col("experiment") == experiment) & ~F.col("deleted")).select("run_id", "run_name")
    wanted = metrics.where(F.col("metric").isin("precision", "recall")).join(live.select("run_id"), "run_id")
    order = ["step", "logged_at", "value"]
    per_run = wanted.groupBy("run_id").agg(
        F.max(F.when(F.col("metric") == "precision", F.struct(*order))).alias("p"),
        F.max(F.when(F.col("metric") == "recall", F.struct(*order))).alias("r"))
    return (live.join(per_run, "run_id", "left")
            .select("run_id", "run_name", F.col("p.value").alias("precision"), F.col("r.value").alias("recall")))


def version_number(version) -> F.Column:
    """A registry version string read as an integer after trimming white space."""
    trimmed = F.regexp_replace(F.col(version) if isinstance(version, str) else version, r"^\s+|\s+$", "")
    return trimmed.try_cast("bigint")


def latest_versions(versions: DataFrame, wanted: DataFrame) -> DataFrame:
    """Highest registered version per wanted model name; 1 when none is 1 or more."""
    best = versions.groupBy("model_name").agg(F.max(version_number("version")).alias("v"))
    return (wanted.join(best, "model_name", "left")
            .select("model_name", F.greatest(F.coalesce("v", F.lit(1)), F.lit(1)).cast("bigint")
                    .alias("latest_version")))


def training_status(events: DataFrame) -> DataFrame:
    """Status of each training run from its event feed.

    failed if any event type contains FAILED or EXCEPTION; else completed if
    the event with the greatest seq is exactly COMPLETED; else running.
    Copies of an event change neither the flags nor the last event.
    """
    failure = F.col("event_type").contains("FAILED") | F.col("event_type").contains("EXCEPTION")
    per_run = events.groupBy("run_id").agg(
        F.bool_or(failure).alias("failed"),
        F.max(F.struct("seq", "event_type")).alias("last"),
        F.count_distinct("seq").alias("n_events"))
    status = (F.when(F.col("failed"), "failed")
              .when(F.col("last.event_type") == "COMPLETED", "completed")
              .otherwise("running"))
    return per_run.select("run_id", status.alias("status"),
                          F.col("last.event_type").alias("last_event_type"), "n_events")


def event_timeline(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: distinct events, first and last emission time, and late arrivals."""
    # Rows sharing (run_id, seq) are copies: a distinct over the needed columns de-duplicates.
    distinct = events.select("run_id", "seq", "emitted_at", "received_at").distinct()
    late = (F.unix_micros("received_at") - F.unix_micros("emitted_at")) > F.lit(late_after_seconds * 1_000_000)
    return distinct.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("emitted_at").alias("first_at"),
        F.max("emitted_at").alias("last_at"),
        F.count(F.when(late, 1)).alias("n_late"))


def run_inventory(runs: DataFrame) -> DataFrame:
    """Per experiment: live and deleted runs, live runs by kind, and live start range."""
    live = ~F.col("deleted")
    return runs.groupBy("experiment").agg(
        F.count(F.when(live, 1)).alias("n_live"),
        F.count(F.when(F.col("deleted"), 1)).alias("n_deleted"),
        F.count(F.when(live & (F.col("run_kind") == "inference"), 1)).alias("n_inference"),
        F.count(F.when(live & (F.col("run_kind") == "finetune"), 1)).alias("n_finetune"),
        F.min(F.when(live, F.col("started_at"))).alias("first_started"),
        F.max(F.when(live, F.col("started_at"))).alias("last_started"))


def version_lineage(versions: DataFrame, runs: DataFrame, status: DataFrame) -> DataFrame:
    """Each distinct registered version with its source run and that run's status."""
    distinct = versions.dropDuplicates(["model_name", "version"])
    source = runs.select(F.col("run_id").alias("source_run_id"), "experiment", "run_name")
    st = status.select(F.col("run_id").alias("source_run_id"), F.col("status").alias("run_status"))
    return (distinct.join(source, "source_run_id", "left").join(st, "source_run_id", "left")
            .select("model_name", "version", version_number("version").alias("version_number"),
                    "stage", "source_run_id", "experiment", "run_name", "run_status"))
