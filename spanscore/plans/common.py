"""Shared pieces of the end-to-end jobs: inputs, defaults and the scoring chain."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.operators import evaluation as ev
from spanscore.operators import responses as rs
from spanscore.sources.tables import read_table

DEFAULT_PROMPT_ID = 101
DEFAULT_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def test_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "annotated_records").where(F.col("split") == "test")


def live_inference_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("run_kind") == "inference") & ~F.col("deleted"))


def default_run_pair(spark: SparkSession, root: str) -> tuple[int, int]:
    """Two live inference runs to compare when the caller names none.

    The first is the smallest run_id named ``baseline`` (else the smallest
    live inference run); the second the smallest run_id named like a
    fine-tuned model (else the next live inference run).
    """
    runs = live_inference_runs(read_table(spark, root, "tracker_runs"))
    row = runs.agg(
        F.min(F.when(F.col("run_name") == "baseline", F.col("run_id"))).alias("a"),
        F.min(F.when(F.col("run_name").startswith("finetuned"), F.col("run_id"))).alias("b"),
        F.min("run_id").alias("first"),
        F.max("run_id").alias("last")).first()
    if row is None or row["first"] is None:
        raise ValueError("no live inference run to compare")
    a = row["a"] if row["a"] is not None else row["first"]
    b = row["b"] if row["b"] is not None and row["b"] != a else row["last"]
    return int(a), int(b)


def default_experiment(spark: SparkSession, root: str) -> str:
    """The experiment with the most runs (ties to the smallest name)."""
    row = (read_table(spark, root, "tracker_runs").groupBy("experiment").count()
           .orderBy(F.desc("count"), F.asc("experiment")).limit(1).first())
    if row is None:
        raise ValueError("tracker_runs is empty")
    return row["experiment"]


def latest_of_run(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Latest call per record of one run; the run filter reaches the parquet scan."""
    responses = read_table(spark, root, "model_responses").where(F.col("run_id") == F.lit(run_id))
    return rs.latest_calls(responses)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every run's latest responses cleaned with the run's own cleaner."""
    responses, runs = tables(spark, root, "model_responses", "tracker_runs")
    return ev.cleaned_predictions(rs.latest_calls(responses), runs)


def sets(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Entity sets of every (run, record), with ``extra`` record columns carried along."""
    records = read_table(spark, root, "annotated_records")
    return ev.entity_sets(predictions(spark, root), records, *extra)


def scored(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Row scores of every (run, record)."""
    return ev.row_scores(sets(spark, root, *extra))
