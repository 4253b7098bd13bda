"""Jobs that clean the logged model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.operators import responses as rs
from spanscore.plans.common import predictions
from spanscore.functions.entities import entity_set, span_texts
from spanscore.sources.tables import Workspace, read_table


def _clean_with(name: str, spark: SparkSession, root: str) -> DataFrame:
    calls = rs.distinct_calls(read_table(spark, root, "model_responses"), "response")
    return calls.select("response_id", C.by_name(name, "response").alias("predictions"))


def clean_strict_list(spark: SparkSession, root: str) -> DataFrame:
    """Entity arrays of responses that are wholly a bracketed comma list."""
    return _clean_with("strict_list", spark, root)


def clean_loose_list(spark: SparkSession, root: str) -> DataFrame:
    """Entity arrays of bracketed lists split at commas or white space, single quotes removed."""
    return _clean_with("loose_list", spark, root)


def clean_literal_list(spark: SparkSession, root: str) -> DataFrame:
    """Entity arrays of responses written as list literals of quoted strings."""
    return _clean_with("literal_list", spark, root)


def clean_embedded_json(spark: SparkSession, root: str) -> DataFrame:
    """Entity arrays from the first one-line JSON array embedded in the response."""
    return _clean_with("embedded_json", spark, root)


def cleaner_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of cleaners agrees on the logged responses."""
    return rs.cleaner_agreement(read_table(spark, root, "model_responses"))


def response_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses per endpoint by which cleaners can read them."""
    return rs.format_profile(read_table(spark, root, "model_responses"))


def run_cleaned_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each run's latest responses cleaned with the cleaner named in its parameters."""
    return predictions(spark, root)


def response_latest_attempt(spark: SparkSession, root: str) -> DataFrame:
    """The latest call per run and record."""
    return rs.latest_calls(read_table(spark, root, "model_responses"))


def inference_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Run and record pairs whose latest call failed or came back empty."""
    return rs.retry_queue(read_table(spark, root, "model_responses"))


def inference_token_usage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures and tokens per run."""
    return rs.token_usage_by_run(read_table(spark, root, "model_responses"))


def endpoint_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Calls and generated tokens per endpoint and hour."""
    return rs.hourly_throughput(read_table(spark, root, "model_responses"))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per endpoint."""
    return rs.latency_percentiles(read_table(spark, root, "model_responses"))


def health_check_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily answers of each endpoint on the most-called record, against its gold set.

    The record is found first (one value), so the day-by-day job filters the
    log by a literal record id that the parquet scan can push down.
    """
    responses = read_table(spark, root, "model_responses")
    hot = rs.health_check_record(responses).first()
    if hot is None:
        return spark.createDataFrame([], "endpoint string, day date, n_calls bigint, n_ok bigint, n_match bigint")
    record_id = hot["record_id"]
    gold = (read_table(spark, root, "annotated_records").where(F.col("record_id") == F.lit(record_id))
            .select(entity_set(span_texts("spans")).alias("g")).first())
    gold_set = F.sort_array(F.array(*[F.lit(x) for x in (gold["g"] if gold else [])]).cast("array<string>"))
    calls = rs.distinct_calls(responses.where(F.col("record_id") == F.lit(record_id)),
                              "endpoint", "requested_at", "status", "response")
    return rs.daily_health(calls, gold_set)


def response_log_validation(spark: SparkSession, root: str, ws=None) -> DataFrame:
    """Validate the call log: consistent calls pass on, contradictory or dangling calls
    go with their reasons to a quarantine table."""
    ws = ws or Workspace(spark)
    responses, runs, records = (read_table(spark, root, n)
                                for n in ("model_responses", "tracker_runs", "annotated_records"))
    checked = ws.write_checked(rs.validate_calls(responses, runs, records), "calls_checked",
                               "calls_valid", "calls_quarantine")
    return checked.select("response_id", "is_valid", "reasons")
