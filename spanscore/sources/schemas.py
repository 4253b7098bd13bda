"""Declared schemas of the input tables.

Every job reads its inputs with one of these schemas instead of inferring
one, so that a malformed or evolved file fails loudly at the scan and the
parquet reader only materialises the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import types as T

SPAN = T.StructType([
    T.StructField("span_id", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("char_start", T.IntegerType()),
    T.StructField("char_end", T.IntegerType()),
])

MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])

MESSAGES = T.ArrayType(MESSAGE)

SCHEMAS: dict[str, T.StructType] = {
    "annotated_records": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("paragraph", T.StringType()),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "model_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("input_tokens", T.IntegerType()),
        T.StructField("output_tokens", T.IntegerType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "chat_examples": T.StructType([
        T.StructField("example_id", T.LongType()),
        T.StructField("vendor_batch", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("messages", MESSAGES),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "tracker_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("run_kind", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("prompt_id", T.LongType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
    ]),
    "run_metrics": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "training_events": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]),
    "model_versions": T.StructType([
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("source_run_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "prompt_templates": T.StructType([
        T.StructField("prompt_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}

# Output layouts written by the jobs.
RUNS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("entities", T.ArrayType(T.StringType())),
])


def schema_of(name: str) -> T.StructType:
    """The declared schema of input table ``name``."""
    return SCHEMAS[name]
