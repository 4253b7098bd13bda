"""Jobs that call a model: batch inference, evaluation runs and side-by-side comparison.

Every job saves the raw responses to a table straight after inference and
continues from the saved copy, so the model is called once per prompt.
The default model is :class:`spanscore.models.RuleListModel`; pass any
model factory to evaluate a real model the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.entities import entity_set, span_texts
from spanscore.functions.text import prompt
from spanscore.models import FailsAtFirst, ModelFactory, RuleListModelFactory
from spanscore.operators import evaluation as ev
from spanscore.operators import inference as inf
from spanscore.operators import lexicon as lx
from spanscore.operators import responses as rs
from spanscore.operators import runs as rn
from spanscore.plans.common import DEFAULT_CUTOFF, DEFAULT_PROMPT_ID, default_run_pair, latest_of_run, test_records
from spanscore.sources.tables import Workspace, prompt_text, read_table


def _test_prompts(spark, root, instruction, *extra):
    return test_records(spark, root).select("record_id", *extra, prompt(instruction, "sentence").alias("prompt"))


def batch_infer_stub(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID,
                     model_factory: ModelFactory | None = None, ws: Workspace | None = None,
                     calls=None) -> DataFrame:
    """One model response per test prompt, saved before it is returned."""
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    return inf.infer_to_table(ws, _test_prompts(spark, root, instruction), "responses", factory,
                              keep=["record_id", "response"], calls=calls)


def inference_incremental_save(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID, parts: int = 10,
                               model_factory: ModelFactory | None = None, ws: Workspace | None = None,
                               calls=None) -> DataFrame:
    """Answer the test prompts part by part, so that a stop loses only the part at work."""
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    return inf.infer_in_parts(ws, _test_prompts(spark, root, instruction), "responses_in_parts", factory,
                              ["record_id"], parts, calls=calls)


def baseline_eval_run(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID,
                      experiment: str = "baseline-eval", run_name: str = "baseline", model_name: str = "rule-list",
                      model_factory: ModelFactory | None = None, ws: Workspace | None = None) -> DataFrame:
    """Score a model on the test split end to end and record the run.

    prompt -> infer -> save raw responses -> strict-list cleaning -> row
    scores -> macro precision and recall over every test record (a NULL
    sentence gets no model call and scores 0) -> append to the runs table.
    """
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    saved = inf.infer_to_table(ws, _test_prompts(spark, root, instruction, "spans"),
                               "baseline_responses", factory, keep=["record_id", "spans", "response"])
    sets = saved.select(entity_set(C.strict_list("response")).alias("pred_set"),
                        entity_set(span_texts("spans")).alias("gold_set"))
    summary = ws.overwrite(ev.macro_scores(ev.row_scores(sets)), "baseline_scores")
    params = F.create_map(F.lit("model"), F.lit(model_name),
                          F.lit("prompt"), F.lit(instruction),
                          F.lit("prompt_id"), F.lit(str(prompt_id)),
                          F.lit("cleaner"), F.lit("strict_list"))
    rn.log_runs(ws, summary.select(F.lit(experiment).alias("experiment"), F.lit(run_name).alias("run_name"),
                                   params.alias("params"), "precision", "recall"))
    return summary.select("n_rows", "precision", "recall")


def side_by_side_infer(spark: SparkSession, root: str, run_id: int | None = None,
                       prompt_id: int = DEFAULT_PROMPT_ID, model_factory: ModelFactory | None = None,
                       ws: Workspace | None = None) -> DataFrame:
    """Run a second model over the test records next to a first run's stored answers.

    Rows are matched by record_id; gold and the first run's strict-list
    predictions stay on each row.
    """
    ws = ws or Workspace(spark)
    run_id = run_id if run_id is not None else default_run_pair(spark, root)[0]
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    first = latest_of_run(spark, root, run_id).select(
        "record_id", C.strict_list("response").alias("first_predictions"))
    rows = (_test_prompts(spark, root, instruction, span_texts("spans").alias("gold"))
            .join(first, "record_id", "left"))
    return inf.infer_to_table(ws, rows, "side_by_side", factory, output_col="second_response",
                              keep=["record_id", "gold", "first_predictions", "second_response"])


def stored_results_seed(spark: SparkSession, root: str, run_id: int | None = None,
                        ws: Workspace | None = None) -> DataFrame:
    """Drop, recreate and fill a typed results table of one run's test predictions."""
    ws = ws or Workspace(spark)
    run_id = run_id if run_id is not None else default_run_pair(spark, root)[0]
    first = latest_of_run(spark, root, run_id).select("record_id", C.strict_list("response").alias("predictions"))
    rows = (test_records(spark, root)
            .select("record_id", "sentence", span_texts("spans").alias("gold"))
            .join(first, "record_id", "left"))
    return ws.recreate(rows, "stored_results",
                       "record_id BIGINT, sentence STRING, gold ARRAY<STRING>, predictions ARRAY<STRING>")


def finetuned_side_by_side_eval(spark: SparkSession, root: str, run_id: int | None = None,
                                experiment: str = "side-by-side", threshold=lx.Decimal("0.5"),
                                ws: Workspace | None = None) -> DataFrame:
    """Compare a fitted lexicon extractor with a logged baseline run on the test split.

    The extractor is fitted on the train split, its JSON answers are saved
    before cleaning, then read with the literal-list cleaner; the baseline's
    latest answers are read with the strict-list cleaner.  Both are scored
    on every test record, the experiment is reset and both runs are logged.
    """
    ws = ws or Workspace(spark)
    run_id = run_id if run_id is not None else default_run_pair(spark, root)[0]
    records = read_table(spark, root, "annotated_records")
    lexicon = ws.overwrite(lx.fit_lexicon(records, threshold), "lexicon")
    test = test_records(spark, root)
    fitted = ws.overwrite(lx.apply_lexicon(test, lexicon), "fitted_responses")
    base = latest_of_run(spark, root, run_id).select("record_id", C.strict_list("response").alias("p"))
    rows = (test.select("record_id", entity_set(span_texts("spans")).alias("gold_set"))
            .join(base, "record_id", "left")
            .join(fitted, "record_id", "left")
            .select("gold_set",
                    F.array(F.struct(F.lit("baseline").alias("model"), entity_set("p").alias("pred_set")),
                            F.struct(F.lit("fitted").alias("model"),
                                     entity_set(C.literal_list("response")).alias("pred_set"))).alias("m")))
    per_model = rows.select("gold_set", F.explode("m").alias("m")).select("gold_set", "m.model", "m.pred_set")
    summary = ws.overwrite(ev.macro_scores(ev.row_scores(per_model), "model"), "side_by_side_scores")
    rn.reset_experiment(ws, experiment)
    base_model = (read_table(spark, root, "tracker_runs").where(F.col("run_id") == run_id)
                  .agg(F.max("model_name")).scalar())
    logged = summary.select(
        F.lit(experiment).alias("experiment"),
        F.when(F.col("model") == "baseline", F.lit(run_id)).otherwise(
            F.xxhash64(F.lit(experiment), F.lit("fitted"), F.lit(run_id))).alias("run_id"),
        F.col("model").alias("run_name"),
        F.when(F.col("model") == "baseline",
               F.create_map(F.lit("model"), base_model, F.lit("cleaner"), F.lit("strict_list")))
         .otherwise(F.create_map(F.lit("model"), F.lit("token-lexicon"), F.lit("cleaner"), F.lit("literal_list"),
                                 F.lit("lexicon_threshold"), F.lit(str(threshold)))).alias("params"),
        "precision", "recall")
    rn.log_runs(ws, logged)
    return summary.select("model", "n_rows", "precision", "recall")


def _latest_with_time(responses: DataFrame) -> DataFrame:
    """Latest call per (run_id, record_id), keeping the request time used to order calls."""
    return (responses.groupBy(*rs.KEY)
            .agg(F.max(F.struct("attempt", "requested_at", "response_id", "status", "response")).alias("c"))
            .select(*rs.KEY, "c.response_id", "c.attempt", "c.status", "c.response", "c.requested_at"))


def merge_latest_calls(ws: Workspace, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of logged calls into a results table keyed by (run_id, record_id).

    The batch is reduced to its latest call per key (attempt, then request
    time, then id) and added as a partition of its own, numbered by merge, so
    a merge writes no more than its batch and a stop leaves all stored rows in
    place.  The returned table takes the latest call of each key over all
    merges; merging the same batch again gives the same rows.
    """
    incoming = _latest_with_time(batch)
    merges = ws.read(table).agg(F.max("merge")).first()[0] if ws.exists(table) else None
    rows = incoming.withColumn("merge", F.lit(0 if merges is None else merges + 1).cast("bigint"))
    if merges is None:
        ws.overwrite(rows, table, partition_by=["merge"])
    else:
        ws.overwrite_partitions(rows, table)
    return _latest_with_time(ws.read(table).drop("merge"))


def response_merge_upsert(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF,
                          ws: Workspace | None = None) -> DataFrame:
    """Build the results table from calls logged before ``cutoff``, then merge the rest."""
    ws = ws or Workspace(spark)
    responses = read_table(spark, root, "model_responses")
    ts = F.lit(cutoff).cast("timestamp")
    merge_latest_calls(ws, "results", responses.where(F.col("logged_at") < ts))
    merged = merge_latest_calls(ws, "results", responses.where(F.col("logged_at") >= ts))
    return merged.select("run_id", "record_id", "response_id", "attempt", "status", "response")


def retry_until_complete(ws: Workspace, state: DataFrame, prompts: DataFrame, model_factory: ModelFactory,
                         max_passes: int = 3, table: str = "retry_state",
                         in_pass: Callable[[ModelFactory, int], ModelFactory] | None = None) -> DataFrame:
    """Resend unusable calls in passes until every prompt has a usable answer or passes run out.

    ``state`` holds the latest call per key (key columns, attempt, status,
    response); ``prompts`` has the key and a ``prompt`` column.  A call is
    usable when its status is ``ok`` and it has a response.  Rows that are
    usable, or have no prompt to send, go once to a ``done`` table; the rest
    form a ``pending`` table.  Each pass answers only the pending rows,
    stamps them with the next attempt and the pass number, appends the
    usable answers to ``done`` and keeps the rest pending, so a pass reads
    and writes only what is still pending.  A model error fails the pass's
    rows, which the next pass retries.  ``in_pass`` can change the model for
    each pass, given its number.  Returns done and still-pending rows.
    """
    key = [c for c in prompts.columns if c != "prompt"]
    start = (prompts.join(state, key, "left")
             .select(*key, "prompt", F.coalesce("attempt", F.lit(0)).alias("attempt"), "status", "response",
                     F.lit(0).alias("pass")))
    usable = F.coalesce((F.col("status") == "ok") & F.col("response").isNotNull(), F.lit(False))
    # A row without a prompt cannot be sent; it stays as it is.
    retry = ~usable & F.col("prompt").isNotNull()
    done, pending = f"{table}_done", f"{table}_pending"
    ws.overwrite(start.where(~retry), done)
    current = ws.overwrite(start.where(retry), pending)
    for n in range(1, max_passes + 1):
        if current.isEmpty():
            break
        factory = in_pass(model_factory, n) if in_pass else model_factory
        answered = inf.batch_infer(current.select(*key, "prompt", "attempt"), _guarded(factory))
        redo = (answered.select(*key, "prompt", (F.col("attempt") + 1).alias("attempt"),
                                F.when(F.col("response").isNotNull(), "ok").otherwise("empty").alias("status"),
                                "response", F.lit(n).alias("pass"))
                .checkpoint(eager=True))
        ws.append(redo.where(~retry), done)
        current = ws.overwrite(redo.where(retry), pending)
    return ws.read(done).unionByName(current).drop("prompt")


class _guarded:
    """Model factory wrapper: a prompt whose call fails gets NULL instead of failing the task.

    A failing batch is halved and sent again, down to single prompts, so one
    bad prompt costs the others nothing.
    """

    def __init__(self, factory: ModelFactory):
        self.factory = factory

    def __call__(self):
        model = self.factory()

        def call(prompts):
            try:
                return list(model(prompts))
            except Exception:
                if len(prompts) < 2:
                    return [None] * len(prompts)
                half = len(prompts) // 2
                return call(prompts[:half]) + call(prompts[half:])
        return call


def inference_retry_until_complete(spark: SparkSession, root: str, run_id: int | None = None,
                                   prompt_id: int = DEFAULT_PROMPT_ID, max_passes: int = 3,
                                   model_factory: ModelFactory | None = None,
                                   ws: Workspace | None = None) -> DataFrame:
    """Complete one logged run: resend every test prompt whose latest call is missing,
    failed or empty until all have usable answers or the pass limit is reached."""
    ws = ws or Workspace(spark)
    run_id = run_id if run_id is not None else default_run_pair(spark, root)[0]
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    state = latest_of_run(spark, root, run_id).select("run_id", "record_id", "attempt", "status", "response")
    prompts = _test_prompts(spark, root, instruction).select(F.lit(run_id).cast("bigint").alias("run_id"),
                                                            "record_id", "prompt")
    return retry_until_complete(ws, state, prompts, factory, max_passes)


def retry_pass_summary(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID, max_passes: int = 3,
                       ws: Workspace | None = None) -> DataFrame:
    """Per run, how many failed or empty prompts each resend pass answers and how many stay unusable.

    A dry run of the resend loop over all runs at once, with a model that
    fails every prompt in up to four passes.  Prompts whose record is gone or
    has no sentence can't be sent and stay pending.
    """
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    queue = rs.retry_queue(read_table(spark, root, "model_responses")).select("run_id", "record_id")
    sentences = read_table(spark, root, "annotated_records").select("record_id", "sentence")
    failing = F.pmod(F.col("run_id") + F.col("record_id"), F.lit(5)).cast("string")
    prompts = queue.join(sentences, "record_id", "left").select(
        "run_id", "record_id", F.concat(failing, F.lit("\n"), prompt(instruction, "sentence")).alias("prompt"))
    state = queue.select("run_id", "record_id", F.lit(0).alias("attempt"), F.lit(None).cast("string").alias("status"),
                         F.lit(None).cast("string").alias("response"))
    rows = retry_until_complete(ws, state, prompts, RuleListModelFactory(instruction), max_passes, "retry_summary", FailsAtFirst)
    # An unanswered row was sent in every pass, or never if it has no status.
    answered = F.when(F.col("response").isNotNull(), F.col("pass"))
    passes = rows.select("run_id", F.col("status").isNotNull().alias("sendable"), answered.alias("answered"),
                         F.explode(F.sequence(F.lit(1), F.lit(max_passes))).alias("pass"))
    late = F.col("answered").isNull() | (F.col("answered") >= F.col("pass"))
    return passes.groupBy("run_id", "pass").agg(
        F.count(F.when(F.col("sendable") & late, 1)).alias("n_sent"), F.count(F.when(F.col("answered") == F.col("pass"), 1)).alias("n_answered"),
        F.count(F.when(F.col("answered").isNull() | (F.col("answered") > F.col("pass")), 1)).alias("n_pending"))


def token_budget_infer(spark: SparkSession, root: str, prompt_id: int = DEFAULT_PROMPT_ID, budget: int = 22_000,
                       model_factory: ModelFactory | None = None, ws: Workspace | None = None) -> DataFrame:
    """Answer the test prompts in few model calls, each filled up to a token budget."""
    ws = ws or Workspace(spark)
    instruction = prompt_text(spark, root, prompt_id)
    factory = model_factory or RuleListModelFactory(instruction)
    return inf.infer_by_budget(ws, _test_prompts(spark, root, instruction), "budget_responses", factory, "record_id", budget)
