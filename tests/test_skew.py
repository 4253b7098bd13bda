"""A call log where one record takes a third of all calls.

The log is made up for the test: 600,000 calls over 7 runs, and every third
call is for the same record.  The latest-call reduction and the scoring
join must stay exact; the hot record ends as one row per run.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from spanscore.operators import evaluation as ev
from spanscore.operators import responses as rs

N = 600_000
RUNS = 7
HOT = 10_000_000


def _log(spark):
    ids = spark.range(N)
    return ids.select(
        F.col("id").alias("response_id"),
        (F.col("id") % RUNS).alias("run_id"),
        F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id")).alias("record_id"),
        ((F.col("id") % 5) + 1).cast("int").alias("attempt"),
        F.timestamp_micros(F.lit(1_780_000_000_000_000) + F.col("id")).alias("requested_at"),
        F.lit("ok").alias("status"),
        F.concat(F.lit("[e"), (F.col("id") % 11).cast("string"), F.lit("]")).alias("response"))


def test_hot_record_reduces_exactly(spark):
    latest = rs.latest_calls(_log(spark))
    hot = {r["run_id"]: r["response_id"] for r in latest.where(F.col("record_id") == HOT).collect()}
    want = {}
    for run in range(RUNS):
        # Greatest attempt (id % 5 == 4), then latest request time (greatest id).
        want[run] = max(i for i in range(run, N, RUNS) if i % 3 == 0 and i % 5 == 4)
    assert hot == want
    n_other = N - len(range(0, N, 3))
    assert latest.count() == n_other + RUNS


def test_hot_record_scores_join_records(spark):
    log = _log(spark)
    records = (spark.range(N).where(F.col("id") % 3 != 0).select(F.col("id").alias("record_id"))
               .unionByName(spark.createDataFrame([(HOT,)], "record_id long"))
               .withColumn("spans", F.array(F.struct(F.lit("e1").alias("text")))))
    latest = rs.latest_calls(log)
    runs = spark.createDataFrame([(r, {"cleaner": "strict_list"}) for r in range(RUNS)],
                                 "run_id long, params map<string,string>")
    scored = ev.row_scores(ev.entity_sets(ev.cleaned_predictions(latest, runs), records))
    macro = {r["run_id"]: r for r in ev.macro_scores(scored, "run_id").collect()}
    assert sum(r["n_rows"] for r in macro.values()) == latest.count()
    hits = scored.where(F.col("n_shared") == 1).count()
    assert hits == latest.where(F.col("response") == "[e1]").count()


def test_hot_record_validation_join(spark):
    log = (_log(spark).withColumn("responded_at", F.col("requested_at") + F.expr("INTERVAL 1 SECOND"))
           .withColumn("logged_at", F.col("requested_at") + F.expr("INTERVAL 2 SECONDS")))
    known = (spark.range(N).where((F.col("id") % 3 != 0) & (F.col("id") % 1000 != 1))
             .select(F.col("id").alias("record_id"))
             .unionByName(spark.createDataFrame([(HOT,)], "record_id long")))
    runs = spark.createDataFrame([(r,) for r in range(RUNS)], "run_id long")
    checked = rs.validate_calls(log, runs, known)
    counts = {r["reasons"][0] if r["reasons"] else "": r["count"]
              for r in checked.groupBy("reasons").count().collect()}
    missing = len([i for i in range(1, N, 1000) if i % 3 != 0])
    assert counts.get("unknown_record", 0) == missing
    assert counts[""] == N - missing
