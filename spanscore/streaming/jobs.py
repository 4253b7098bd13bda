"""Structured Streaming versions of the incremental jobs.

Sources are parquet folders read as file streams with declared schemas;
every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks are exactly once:

* append-only results use the parquet file sink, whose commit log makes a
  re-run batch invisible until it commits;
* tables written from ``foreachBatch`` are written per batch id (a batch
  replayed after a failure overwrites its own earlier output), and small
  keyed tables keep versioned snapshots, one per applied batch, so a
  failure mid-write never leaves them empty.

Jobs run with the available-now trigger: they process every file present
when they start, in bounded micro-batches, and stop.  Scheduling them again
picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.common import utc_hour
from spanscore.functions.entities import entity_set
from spanscore.functions.text import prompt
from spanscore.models import ModelFactory
from spanscore.operators import evaluation as ev
from spanscore.operators import inference as inf
from spanscore.operators import records as rec
from spanscore.sources.schemas import EXAMPLES, SCHEMAS
from spanscore.sources.tables import Workspace


# Files per micro-batch unless a job says otherwise: a backlog is processed
# in bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 128


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream the parquet files of input table ``name`` landing in ``folder``.

    ``glob`` selects what to read (default ``<name>*.parquet``): files, or
    folders of part files, so one folder can hold several tables;
    ``max_files_per_trigger`` bounds a
    micro-batch (default :data:`MAX_FILES_PER_TRIGGER`).
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_TRIGGER))
            .parquet(f"{folder}/{glob or name + '*.parquet'}"))


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_files(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream to parquet files under ``path`` (exactly once), wait, and read them back.

    Before any file has landed there is no output yet; the result is then
    empty with the stream's schema.
    """
    _run_available(stream.writeStream.format("parquet").outputMode("append").option("path", path), checkpoint)
    spark = stream.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(stream.schema).parquet(path)
    return spark.createDataFrame([], stream.schema)


def write_batch_partition(ws: Workspace, df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into table partition ``batch_id``, replacing an earlier try."""
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not ws.exists(table):
        ws.ensure()
        rows.write.format("parquet").partitionBy("batch_id").saveAsTable(ws.table(table))
        return
    ws.overwrite_partitions(rows, table)


def latest_snapshot(ws: Workspace, table: str) -> DataFrame:
    """The newest snapshot of a table kept by :func:`replace_rows`, without the version column."""
    rows = ws.read(table)
    newest = rows.agg(F.max("applied_batch")).first()[0]
    return rows.where(F.col("applied_batch") == F.lit(newest)).drop("applied_batch")


def replace_rows(ws: Workspace, table: str, updates: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace rows of a small keyed table with ``updates``, once per batch, crash-safe.

    The table holds snapshots partitioned by the batch that wrote them.  A
    batch writes a new snapshot (the newest one with the updated keys
    replaced) into its own partition, and only after that write commits are
    older snapshots dropped, so a failure at any point leaves a complete
    snapshot to read.  A batch already applied is skipped when replayed.
    The new snapshot is checkpointed first, so writing it does not read the
    table it extends.
    """
    version = F.lit(batch_id).cast("bigint").alias("applied_batch")
    if not ws.exists(table):
        ws.overwrite(updates.select("*", version), table, partition_by=["applied_batch"])
        return
    rows = ws.read(table)
    versions = sorted(r[0] for r in rows.select("applied_batch").distinct().collect())
    if versions and versions[-1] >= batch_id:
        return
    # No snapshot yet when every earlier batch carried no rows.
    current = (rows.where(F.col("applied_batch") == F.lit(versions[-1])) if versions else rows.limit(0)) \
        .drop("applied_batch")
    snapshot = (current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
                .select("*", version).checkpoint(eager=True))
    ws.overwrite_partitions(snapshot, table)
    for old in versions:
        ws.spark.sql(f"ALTER TABLE {ws.table(table)} DROP IF EXISTS PARTITION (applied_batch = {int(old)})")
    ws.spark.catalog.refreshTable(f"{ws.name}.{table}")


def response_cleaning(spark: SparkSession, folder: str, ws: Workspace,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Add strict and literal cleaned arrays to every logged call as it arrives.

    Repeated rows stay repeated; late rows are processed like any other.
    """
    calls = read_stream(spark, folder, "model_responses", max_files_per_trigger)
    cleaned = calls.select("response_id", "run_id", "record_id",
                           C.strict_list("response").alias("strict"),
                           C.literal_list("response").alias("literal"))
    return append_files(cleaned, ws.path("cleaned_calls"), ws.path("cleaned_calls_checkpoint"))


def batch_inference(spark: SparkSession, folder: str, ws: Workspace, instruction: str,
                    model_factory: ModelFactory, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer test records as they arrive; responses go to an append-only file sink."""
    records = read_stream(spark, folder, "annotated_records", max_files_per_trigger)
    prompts = records.where(F.col("split") == "test").select(
        "record_id", prompt(instruction, "sentence").alias("prompt"))
    answered = inf.batch_infer(prompts, model_factory).select("record_id", "response")
    return append_files(answered, ws.path("streamed_responses"), ws.path("streamed_responses_checkpoint"))


def split_ingest(spark: SparkSession, folder: str, ws: Workspace,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed records to the train and test example tables exactly once."""
    records = read_stream(spark, folder, "annotated_records", max_files_per_trigger)
    examples = rec.examples(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for split in rec.SPLITS:
            write_batch_partition(ws, batch.where(F.col("split") == split), f"stream_examples_{split}", batch_id)
        batch.unpersist()

    _run_available(examples.writeStream.foreachBatch(write), ws.path("stream_examples_checkpoint"))
    out = spark.createDataFrame([], EXAMPLES)
    for split in rec.SPLITS:
        if ws.exists(f"stream_examples_{split}"):
            out = out.unionByName(ws.read(f"stream_examples_{split}").drop("batch_id"))
    return out


def endpoint_throughput(spark: SparkSession, folder: str, ws: Workspace, lateness: str = "2 days",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep hourly calls and generated tokens per endpoint current as calls stream in.

    A call logged more than ``lateness`` after its request is set aside in the
    append-only files ``late_calls`` and not counted.  That depends on the
    call alone, so the counts are the same however files fall into batches.
    The state keeps one id per counted call, to count repeated rows once.
    """
    stream = read_stream(spark, folder, "model_responses", max_files_per_trigger)
    late = F.coalesce(F.col("logged_at") > F.col("requested_at") + F.expr(f"interval {lateness}"), F.lit(False))
    append_files(stream.where(late), ws.path("late_calls"), ws.path("late_calls_checkpoint"))
    calls = stream.where(~late).dropDuplicates(["response_id"])
    hourly = (calls.groupBy("endpoint", F.window("requested_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_calls"),
                   F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
                   F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"))
              .select("endpoint", F.col("w.start").alias("hour"), "n_calls", "n_ok", "output_tokens"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_rows(ws, "endpoint_hourly", batch, ["endpoint", "hour"], batch_id)

    _run_available(hourly.writeStream.outputMode("update").foreachBatch(write),
                   ws.path("endpoint_hourly_checkpoint"))
    if not ws.exists("endpoint_hourly"):
        return spark.createDataFrame([], "endpoint string, hour timestamp, n_calls bigint, n_ok bigint, "
                                         "output_tokens bigint, tokens_per_second double")
    return latest_snapshot(ws, "endpoint_hourly").select(
        "endpoint", "hour", "n_calls", "n_ok", "output_tokens",
        (F.col("output_tokens") / F.lit(3600.0)).alias("tokens_per_second"))


def closed_hours(spark: SparkSession, folder: str, ws: Workspace, lateness: str = "1 hour",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Final hourly calls and tokens per endpoint, for hours that closed ``lateness`` after their end.

    A call logged after its hour closed goes to the files ``calls_after_closing``
    instead.  An hour is published once any call was logged at or after its
    closing moment.  Both depend on the logged times alone, not on batches.
    The state keeps one id per call, to count repeated rows once.
    """
    calls = (read_stream(spark, folder, "model_responses", max_files_per_trigger).dropDuplicates(["response_id"])
             .withColumn("hour", utc_hour("requested_at")))
    closing = F.col("hour") + F.expr(f"interval 1 hour + interval {lateness}")
    late = F.col("logged_at") >= closing
    append_files(calls.where(late), ws.path("calls_after_closing"), ws.path("calls_after_closing_checkpoint"))
    hourly = calls.groupBy("endpoint", "hour").agg(
        F.count(F.when(~late, 1)).alias("n_calls"),
        F.count(F.when(~late & (F.col("status") == "ok"), 1)).alias("n_ok"),
        F.coalesce(F.sum(F.when(~late, F.col("output_tokens"))), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.max("logged_at").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_rows(ws, "closed_hours", batch, ["endpoint", "hour"], batch_id)

    _run_available(hourly.writeStream.outputMode("update").foreachBatch(write), ws.path("closed_hours_checkpoint"))
    if not ws.exists("closed_hours"):
        return spark.createDataFrame([], "endpoint string, hour timestamp, n_calls bigint, n_ok bigint, output_tokens bigint")
    rows = latest_snapshot(ws, "closed_hours")
    newest = F.lit(rows.agg(F.max("newest")).first()[0]).cast("timestamp")
    return rows.where((closing <= newest) & (F.col("n_calls") > 0)).drop("newest")


def run_status(spark: SparkSession, folder: str, ws: Workspace,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each training run's status current as its events arrive, in any order.

    Repeated deliveries are dropped by their (run_id, seq) key; the per-run
    aggregate state then holds the failure flag, the event with the
    greatest seq and the number of events.
    """
    events = read_stream(spark, folder, "training_events", max_files_per_trigger).dropDuplicates(["run_id", "seq"])
    failure = F.col("event_type").contains("FAILED") | F.col("event_type").contains("EXCEPTION")
    per_run = events.groupBy("run_id").agg(
        F.max(failure.cast("int")).alias("failed"),
        F.max(F.struct("seq", "event_type")).alias("last"),
        F.count(F.lit(1)).alias("n_events"))
    status = (F.when(F.col("failed") == 1, "failed")
              .when(F.col("last.event_type") == "COMPLETED", "completed").otherwise("running"))
    rows = per_run.select("run_id", status.alias("status"),
                          F.col("last.event_type").alias("last_event_type"), "n_events")

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_rows(ws, "run_status", batch, ["run_id"], batch_id)

    _run_available(rows.writeStream.outputMode("update").foreachBatch(write), ws.path("run_status_checkpoint"))
    if not ws.exists("run_status"):
        return spark.createDataFrame([], "run_id bigint, status string, last_event_type string, n_events bigint")
    return latest_snapshot(ws, "run_status").select("run_id", "status", "last_event_type", "n_events")


def silent_runs(spark: SparkSession, folder: str, ws: Workspace, limit_seconds: int = 3000,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stretches of more than ``limit_seconds`` in which a training run that isn't finished sent no event.

    A run is waited for until its first event that ends it.  The state holds
    the times of each run's events, a set that repeated deliveries don't
    change; when an event arrives late, the run's silences are worked out anew
    and replace the ones reported before.  A run that is silent at the end of
    the feed has no ``resumed_at``; the feed ends with the event received last.
    """
    events = read_stream(spark, folder, "training_events", max_files_per_trigger)
    kind = F.col("event_type")
    ends = (kind == "COMPLETED") | kind.contains("FAILED") | kind.contains("EXCEPTION")
    per_run = events.groupBy("run_id").agg(F.collect_set("emitted_at").alias("times"), F.min(F.when(ends, F.col("emitted_at"))).alias("ended_at"),
                                           F.max("received_at").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_rows(ws, "run_silences", batch, ["run_id"], batch_id)

    _run_available(per_run.writeStream.outputMode("update").foreachBatch(write), ws.path("run_silences_checkpoint"))
    if not ws.exists("run_silences"):
        return spark.createDataFrame([], "run_id bigint, silent_since timestamp, resumed_at timestamp")
    runs = latest_snapshot(ws, "run_silences")
    feed_end = F.lit(runs.agg(F.max("newest")).first()[0]).cast("timestamp")
    waited = F.array_sort(F.filter("times", lambda t: F.col("ended_at").isNull() | (t <= F.col("ended_at"))))
    rows = runs.select("run_id", "ended_at", waited.alias("times"))
    stretches = F.transform("times", lambda t, i: F.struct(t.alias("silent_since"), F.get("times", i + 1).alias("resumed_at")))
    rows = rows.select("run_id", "ended_at", F.explode(stretches).alias("s")).select("run_id", "ended_at", "s.*")
    until = F.coalesce("resumed_at", F.when(F.col("ended_at").isNull(), feed_end))
    return rows.where(F.unix_micros(until) - F.unix_micros("silent_since") > limit_seconds * 1_000_000).drop("ended_at")


def run_scores(spark: SparkSession, folder: str, ws: Workspace, runs: DataFrame, records: DataFrame,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each run's macro precision and recall current as calls stream in.

    The state store keeps the latest call per (run, record), a max over
    attempt, request time and id, so repeats and late or out-of-order rows
    change nothing.  Each micro-batch carries the pairs it changed; only those
    are cleaned and scored against the gold sets.  Their scores are appended
    as one partition per batch, where a pair's newest batch counts, and the
    means of the runs in the batch are recomputed exactly.  A replayed batch
    replaces its own partition, so a stop between the writes loses nothing.
    """
    calls = read_stream(spark, folder, "model_responses", max_files_per_trigger)
    gold = ev.gold_sets(records)
    latest = (calls.groupBy("run_id", "record_id")
              .agg(F.max(F.struct("attempt", "requested_at", "response_id", "response")).alias("c"))
              .select("run_id", "record_id", "c.response"))

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = ev.row_scores(
            batch.join(ev.run_cleaners(runs), "run_id", "left")
            .withColumn("cleaner", F.coalesce("cleaner", F.lit("strict_list")))
            .withColumn("predictions", C.named_cleaner("cleaner", "response"))
            .join(gold, "record_id", "left")
            .select("run_id", "record_id", entity_set("predictions").alias("pred_set"),
                    F.coalesce("gold_set", F.array().cast("array<string>")).alias("gold_set")))
        scored = scored.select("run_id", "record_id", "precision", "recall").persist()
        write_batch_partition(ws, scored, "run_latest_scores", batch_id)
        touched = (ws.read("run_latest_scores").join(scored.select("run_id").distinct(), "run_id", "left_semi")
                   .groupBy("run_id", "record_id")
                   .agg(F.max(F.struct("batch_id", "precision", "recall")).alias("s"))
                   .select("run_id", "record_id", "s.precision", "s.recall"))
        replace_rows(ws, "run_scores", ev.macro_scores(touched, "run_id"), ["run_id"], batch_id)
        scored.unpersist()

    _run_available(latest.writeStream.outputMode("update").foreachBatch(write), ws.path("run_scores_checkpoint"))
    if not ws.exists("run_scores"):
        return spark.createDataFrame([], "run_id bigint, n_rows bigint, precision double, recall double")
    return latest_snapshot(ws, "run_scores").select("run_id", F.col("n_rows").cast("bigint").alias("n_rows"),
                                        "precision", "recall")
