"""Streaming jobs over a folder of input tables, run until the files present are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanscore.models import RuleListModelFactory
from spanscore.plans.common import DEFAULT_PROMPT_ID
from spanscore.sources.tables import Workspace, prompt_text, read_table
from spanscore.streaming import jobs as sj


def streaming_response_cleaning(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Strict and literal cleaned arrays for every logged call, streamed."""
    return sj.response_cleaning(spark, root, ws or Workspace(spark))


def streaming_batch_infer(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID,
                          ws: Workspace | None = None) -> DataFrame:
    """Model responses for test records arriving as a stream."""
    instruction = prompt_text(spark, root, prompt_id)
    return sj.batch_inference(spark, root, ws or Workspace(spark), instruction, RuleListModelFactory(instruction))


def streaming_split_ingest(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Train and test example tables fed from a stream of annotated records."""
    return sj.split_ingest(spark, root, ws or Workspace(spark))


def streaming_endpoint_throughput(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Hourly per-endpoint calls and tokens maintained from the streamed call log."""
    return sj.endpoint_throughput(spark, root, ws or Workspace(spark))


def streaming_endpoint_throughput_closed_hours(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Final hourly per-endpoint calls and tokens of closed hours, from the streamed call log."""
    return sj.closed_hours(spark, root, ws or Workspace(spark))


def streaming_run_status(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Training run status maintained from the streamed event feed."""
    return sj.run_status(spark, root, ws or Workspace(spark))


def streaming_silent_runs(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Training runs that went silent before they finished, from the streamed event feed."""
    return sj.silent_runs(spark, root, ws or Workspace(spark))


def streaming_run_scores(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Per-run macro precision and recall maintained from the streamed call log."""
    return sj.run_scores(spark, root, ws or Workspace(spark), read_table(spark, root, "tracker_runs"),
                         read_table(spark, root, "annotated_records"))
