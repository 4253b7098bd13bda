"""Jobs over the model call log (one row per logged model call).

The log repeats some rows verbatim, retries calls with higher attempts,
logs rows late, and one health-check record takes a large share of all
calls.  Every reduction here is a hash or sort aggregation with a partial
(map-side) step, so a hot key is combined before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.common import utc_date, utc_hour
from spanscore.functions.entities import entity_set

KEY = ["run_id", "record_id"]

# Later call wins: greatest attempt, then latest request time, then greatest id.
_CALL_ORDER = ["attempt", "requested_at", "response_id"]

STATUSES = ("ok", "error", "timeout", "rate_limited")


def distinct_calls(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per response_id with ``columns`` (default: all).

    Rows sharing a response_id are identical copies, so a ``distinct`` over
    just the needed columns is the de-duplication; it plans as a hash
    aggregate with a map-side step and shuffles only those columns.
    """
    cols = ["response_id", *[c for c in columns if c != "response_id"]] if columns else responses.columns
    return responses.select(*cols).distinct()


def _latest_struct() -> F.Column:
    return F.max(F.struct(*_CALL_ORDER, "status", "response")).alias("latest")


def latest_calls(responses: DataFrame) -> DataFrame:
    """The latest call per (run_id, record_id): run_id, record_id, response_id,
    attempt, status, response.

    Copies of a row cannot change a maximum, so no de-duplication pass is
    needed; ``logged_at`` plays no part.
    """
    return (responses.groupBy(*KEY).agg(_latest_struct())
            .select(*KEY, "latest.response_id", "latest.attempt", "latest.status", "latest.response"))


def retry_queue(responses: DataFrame) -> DataFrame:
    """Pairs whose latest call failed or came back empty, with their attempt count.

    ``last_status`` is the latest status, or ``'empty'`` for an ``ok`` call
    without a response; ``attempts`` counts distinct calls of the pair.
    """
    # The response itself stays out of the shuffle.
    latest = F.max(F.struct(*_CALL_ORDER, "status", F.col("response").isNull().alias("empty"))).alias("latest")
    per_pair = responses.groupBy(*KEY).agg(latest, F.count_distinct("response_id").alias("attempts"))
    status = F.col("latest.status")
    return (per_pair
            .where((status != "ok") | status.isNull() | F.col("latest.empty"))
            .select(*KEY,
                    F.when(status == "ok", F.lit("empty")).otherwise(status).alias("last_status"),
                    "attempts"))


def token_usage_by_run(responses: DataFrame) -> DataFrame:
    """Calls, failures and token sums per run over distinct calls."""
    calls = distinct_calls(responses, "run_id", "status", "input_tokens", "output_tokens")
    return calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("n_failed"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
    )


def usage_by_run(responses: DataFrame) -> DataFrame:
    """Per run: summed latency and number of successful timed calls, and all tokens."""
    calls = distinct_calls(responses, "run_id", "status", "latency_ms", "input_tokens", "output_tokens")
    latency = F.when(F.col("status") == "ok", F.col("latency_ms"))
    tokens = F.coalesce("input_tokens", F.lit(0)).cast("bigint") + F.coalesce("output_tokens", F.lit(0))
    return calls.groupBy("run_id").agg(F.sum(latency).alias("latency"), F.count(latency).alias("n_timed"), F.sum(tokens).alias("tokens"))


def hourly_throughput(responses: DataFrame) -> DataFrame:
    """Calls, successful calls and generated tokens per endpoint and UTC request hour."""
    calls = distinct_calls(responses, "endpoint", "requested_at", "status", "output_tokens")
    return (calls.groupBy("endpoint", utc_hour("requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
                 F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"))
            .withColumn("tokens_per_second", F.col("output_tokens") / F.lit(3600.0)))


def latency_percentiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency of successful calls per endpoint.

    ``percentile_approx`` keeps a mergeable quantile sketch per endpoint, so
    each task summarises its rows before the shuffle; the rank error is at
    most ``n_calls / accuracy``.
    """
    calls = (distinct_calls(responses, "endpoint", "status", "latency_ms")
             .where((F.col("status") == "ok") & F.col("latency_ms").isNotNull()))
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (calls.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
            .select("endpoint", "n_calls",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def format_profile(responses: DataFrame) -> DataFrame:
    """Successful calls per endpoint by which cleaners can read the response."""
    calls = distinct_calls(responses, "endpoint", "status", "response").where(F.col("status") == "ok")
    resp = F.col("response")

    def readable(arr):
        return F.coalesce(F.size(arr) > 0, F.lit(False))

    flags = calls.select(
        "endpoint",
        resp.isNull().alias("is_null"),
        readable(C.strict_list(resp)).alias("strict_ok"),
        readable(C.loose_list(resp)).alias("loose_ok"),
        readable(C.literal_list(resp)).alias("literal_ok"),
        readable(C.embedded_json(resp)).alias("embedded_ok"),
    )
    return flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("n_calls"))


def cleaner_agreement(responses: DataFrame) -> DataFrame:
    """How often each pair of cleaners returns the same array, over distinct calls.

    A NULL result counts as an empty array; arrays compare in order, items
    exactly.  One pass computes all six pair counts.
    """
    calls = distinct_calls(responses, "response")
    names = list(C.CLEANERS)
    arrays = calls.select(*[F.coalesce(C.by_name(n, "response"), F.array().cast("array<string>")).alias(n)
                            for n in names])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    sums = arrays.agg(F.count(F.lit(1)).alias("n_responses"),
                      *[F.count(F.when(F.col(a) == F.col(b), 1)).alias(f"{a}__{b}") for a, b in pairs])
    stack = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return sums.selectExpr(f"stack({len(pairs)}, {stack}) AS (cleaner_a, cleaner_b, n_agree)",
                           "n_responses") \
               .select("cleaner_a", "cleaner_b", "n_responses", F.col("n_agree").cast("bigint"))


def validate_calls(responses: DataFrame, runs: DataFrame, records: DataFrame) -> DataFrame:
    """Each distinct call with ``is_valid`` and the ordered list of reasons it fails.

    Codes: unknown_status, ok_without_response, failed_with_response,
    time_order, unknown_run, unknown_record.  Known runs and records are
    found by left joins on their unique keys; the call's other columns are
    kept so that valid calls can be passed on.
    """
    calls = distinct_calls(responses)
    known_runs = runs.select(F.col("run_id").alias("_run"))
    known_records = records.select(F.col("record_id").alias("_record"))
    joined = (calls.join(known_runs, calls.run_id == known_runs._run, "left")
              .join(known_records, calls.record_id == known_records._record, "left"))
    status, response = F.col("status"), F.col("response")
    req, resp_at, logged = F.col("requested_at"), F.col("responded_at"), F.col("logged_at")
    time_bad = F.when(resp_at.isNotNull(), (resp_at < req) | (logged < resp_at)).otherwise(logged < req)
    checks = [
        ("unknown_status", ~F.coalesce(status.isin(*STATUSES), F.lit(False))),
        ("ok_without_response", (status == "ok") & response.isNull()),
        ("failed_with_response", (status != "ok") & response.isNotNull()),
        ("time_order", time_bad),
        ("unknown_run", F.col("_run").isNull()),
        ("unknown_record", F.col("_record").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
                       lambda x: x.isNotNull())
    return (joined.withColumn("reasons", reasons)
            .withColumn("is_valid", F.size("reasons") == 0)
            .drop("_run", "_record"))


def health_check_record(responses: DataFrame) -> DataFrame:
    """One row: the record with the most distinct calls (ties to the smallest id)."""
    per_record = responses.groupBy("record_id").agg(F.count_distinct("response_id").alias("n"))
    return per_record.orderBy(F.desc("n"), F.asc("record_id")).limit(1).select("record_id")


def daily_health(calls: DataFrame, gold_set: F.Column) -> DataFrame:
    """Per endpoint and UTC day: calls, ok calls, and ok calls whose literal-list
    answer equals ``gold_set`` as a lower-cased set."""
    match = (F.col("status") == "ok") & (entity_set(C.literal_list("response")) == gold_set)
    return (calls.groupBy("endpoint", utc_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
                 F.count(F.when(match, 1)).alias("n_match")))
