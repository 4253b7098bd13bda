"""Batch inference over a DataFrame, with a saved checkpoint and resume.

The model runs inside an iterator pandas UDF: Arrow ships prompts to the
Python worker in batches, the model factory is called once per task, and
the UDF is marked nondeterministic so that Catalyst never duplicates or
re-orders the call.  Responses are written to a table straight after
inference; later steps read that table, so cleaning and scoring never call
the model again.  Task retries can repeat calls (at-least-once), but every
row keeps exactly one stored answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscore.models import ModelFactory
from spanscore.session import ship_package
from spanscore.sources.tables import Workspace


def model_udf(model_factory: ModelFactory, calls: Accumulator | None = None, batch_size: int | None = None):
    """A nondeterministic pandas UDF ``prompt -> response`` around a model.

    NULL prompts are not sent to the model and give NULL.  ``batch_size``
    caps the number of prompts per model call (Arrow batches are split);
    by default a whole Arrow batch is one call.  A model that returns a
    batch of the wrong length fails the task.  ``calls``, when given,
    counts prompts sent to the model.
    """

    ship_package(SparkSession.getActiveSession())

    @F.pandas_udf("string")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = None
        for prompts in batches:
            out = pd.Series([None] * len(prompts), dtype=object)
            mask = prompts.notna().to_numpy()
            if mask.any():
                if model is None:
                    model = model_factory()
                todo = prompts[mask].tolist()
                step = batch_size or len(todo)
                answers = []
                for start in range(0, len(todo), step):
                    chunk = todo[start:start + step]
                    got = list(model(chunk))
                    if len(got) != len(chunk):
                        raise ValueError(f"model returned {len(got)} answers for {len(chunk)} prompts")
                    answers.extend(got)
                out[mask] = answers
                if calls is not None:
                    calls.add(len(todo))
            yield out

    return infer.asNondeterministic()


def batch_infer(df: DataFrame, model_factory: ModelFactory, prompt_col: str = "prompt",
                output_col: str = "response", calls: Accumulator | None = None,
                batch_size: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add one model response per row of ``df``; other columns pass through.

    ``num_partitions`` spreads the rows round-robin over that many tasks
    first, which sets how many model calls run at once (size it to what the
    serving endpoint can take); ``batch_size`` caps prompts per call.
    """
    if num_partitions:
        df = df.repartition(num_partitions)
    return df.withColumn(output_col, model_udf(model_factory, calls, batch_size)(F.col(prompt_col)))


def infer_to_table(ws: Workspace, df: DataFrame, table: str, model_factory: ModelFactory,
                   prompt_col: str = "prompt", output_col: str = "response",
                   keep: list[str] | None = None, calls: Accumulator | None = None) -> DataFrame:
    """Run :func:`batch_infer` and save the raw responses before anything else.

    Returns the saved table read back, so that every later action reuses the
    stored answers instead of calling the model again.  ``keep`` selects the
    columns to store (default: all but the prompt).
    """
    answered = batch_infer(df, model_factory, prompt_col, output_col, calls)
    cols = keep if keep is not None else [c for c in answered.columns if c != prompt_col]
    return ws.overwrite(answered.select(*cols), table)


def resume_inference(ws: Workspace, prompts: DataFrame, table: str, model_factory: ModelFactory,
                     key: list[str], prompt_col: str = "prompt", output_col: str = "response",
                     calls: Accumulator | None = None) -> DataFrame:
    """Finish a stopped inference run, reusing the responses already saved.

    ``table`` holds ``key`` columns and ``output_col`` for the rows answered
    so far (it may not exist yet).  Only rows of ``prompts`` whose key is
    not saved are answered now, and appended; saved rows stay unchanged.  A
    rerun after completion finds nothing to do and makes no model call.
    """
    todo = prompts
    if ws.exists(table):
        todo = prompts.join(ws.read(table).select(*key), key, "left_anti")
    answered = batch_infer(todo, model_factory, prompt_col, output_col, calls)
    return ws.append(answered.select(*key, output_col), table)


def numbered(df: DataFrame, key: list[str], buckets: int = 4096) -> DataFrame:
    """``df`` with a column ``position``: its rows counted from 0, without one global sort.

    Rows are ranked inside hash buckets of their unique ``key``; only the
    bucket sizes, at most ``buckets`` rows, are summed in one task.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    before = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    starts = rows.groupBy("_bucket").count().select("_bucket", before.alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    return (rows.withColumn("_rank", rank).join(starts, "_bucket")
            .withColumn("position", F.col("_before") + F.col("_rank") - 1).drop("_bucket", "_before", "_rank"))


def infer_in_parts(ws: Workspace, prompts: DataFrame, table: str, model_factory: ModelFactory, key: list[str],
                   parts: int = 10, prompt_col: str = "prompt", output_col: str = "response",
                   calls: Accumulator | None = None) -> DataFrame:
    """Answer ``prompts`` in parts and save each part to ``table`` as soon as it is complete.

    A part holds at most ``1 / parts`` of all prompts, rounded up.  A stop or
    a model error loses only the part at work; the next call answers the rows
    that ``table`` doesn't hold yet, in parts with new numbers, and nothing
    when all are saved.  Returns ``key``, ``output_col`` and ``part``.
    """
    size = max(1, -(-prompts.count() // parts))
    first, todo = 0, prompts
    if ws.exists(table):
        saved = ws.read(table)
        newest = saved.agg(F.max("part")).first()[0]
        first = 0 if newest is None else newest + 1
        todo = prompts.join(saved.select(*key), key, "left_anti")
    part = (F.floor(F.col("position") / size) + first).cast("bigint")
    plan = ws.overwrite(numbered(todo.select(*key, prompt_col), key).withColumn("part", part).drop("position"),
                        f"{table}_plan", partition_by=["part"])
    last = plan.agg(F.max("part")).first()[0]
    if last is None and ws.exists(table):
        return ws.read(table)
    for number in range(first, (first if last is None else last) + 1):
        answered = batch_infer(plan.where(F.col("part") == number), model_factory, prompt_col, output_col, calls)
        ws.append(answered.select(*key, output_col, "part"), table, partition_by=["part"])
    return ws.read(table)


def infer_by_budget(ws: Workspace, prompts: DataFrame, table: str, model_factory: ModelFactory, key: str, budget: int,
                    prompt_col: str = "prompt", calls_per_task: int = 20) -> DataFrame:
    """Answer ``prompts`` in calls that are filled up to ``budget`` tokens, and save the answers.

    A prompt counts one token for every four characters.  Each task takes
    about ``calls_per_task`` calls' worth of prompts and fills one call after
    the other, so only its last call is far from full.  A prompt over the
    budget is sent alone.  Returns ``key``, ``n_tokens``, ``response`` and
    ``call``; rows with a NULL prompt have NULL in all three.
    """
    tokens = F.ceil(F.length(prompt_col) / 4).cast("bigint")
    total = prompts.agg(F.coalesce(F.sum(tokens), F.lit(0))).first()[0]
    tasks = max(1, total // (budget * calls_per_task))
    ship_package(ws.spark)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, waiting, size = None, [], 0
        number = TaskContext.get().partitionId() << 32

        def sent(rows: list[tuple]) -> pd.DataFrame:
            nonlocal model, number
            model = model or model_factory()
            answers = list(model([row[2] for row in rows]))
            if len(answers) != len(rows):
                raise ValueError(f"model returned {len(answers)} answers for {len(rows)} prompts")
            number += 1
            return pd.DataFrame([(row[0], row[1], a, number) for row, a in zip(rows, answers)], columns=columns)

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[1] > budget:
                    yield sent([row])
                    continue
                if waiting and size + row[1] > budget:
                    yield sent(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += row[1]
        if waiting:
            yield sent(waiting)

    columns = [key, "n_tokens", "response", "call"]
    schema = f"{key} {prompts.schema[key].dataType.simpleString()}, n_tokens bigint, response string, call bigint"
    rows = prompts.select(key, tokens.alias("n_tokens"), F.col(prompt_col))
    answered = rows.where(F.col(prompt_col).isNotNull()).repartition(tasks, key).mapInPandas(answer, schema)
    silent = rows.where(F.col(prompt_col).isNull()).select(key, "n_tokens", F.lit(None).cast("string").alias("response"),
                                                           F.lit(None).cast("bigint").alias("call"))
    return ws.overwrite(answered.unionByName(silent), table)
