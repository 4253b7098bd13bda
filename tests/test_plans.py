"""Physical-plan properties that keep the jobs scalable.

No job pairs rows by a cartesian product or a nested-loop join; reductions
over the call log combine map-side before their shuffle; scans read only the
columns a job needs and receive its filters.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from spanscore.operators import lexicon as lx
from spanscore.operators import responses as rs
from spanscore.plans import cleaning, evaluation, extractors, inference, records, runs
from spanscore.plans.common import latest_of_run
from spanscore.sources.tables import read_table

BATCH_JOBS = {}
for module in (cleaning, evaluation, extractors, inference, records, runs):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"] \
                and name != "ingest_if_absent":
            BATCH_JOBS[name] = fn


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_pairwise_joins(spark, sf_small, name):
    plan = _plan(BATCH_JOBS[name](spark, sf_small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_latest_call_combines_before_shuffle(spark, sf_small):
    plan = _plan(rs.latest_calls(read_table(spark, sf_small, "model_responses")))
    partial, exchange = plan.find("partial_max"), plan.find("Exchange")
    assert 0 <= exchange < partial  # printed top-down: the partial step sits below the exchange


def test_entity_counts_combine_before_shuffle(spark, sf_small):
    for df in (records.entity_vocabulary(spark, sf_small), evaluation.entity_miss_counts(spark, sf_small),
               lx.fit_lexicon(read_table(spark, sf_small, "annotated_records"))):
        assert "partial_count" in _plan(df) or "partial_sum" in _plan(df)


def test_scans_are_pruned_and_filtered(spark, sf_small):
    plan = _plan(cleaning.clean_strict_list(spark, sf_small))
    assert "ReadSchema: struct<response_id:bigint,response:string>" in plan
    plan = _plan(latest_of_run(spark, sf_small, 123))
    assert "EqualTo(run_id,123)" in plan
    plan = _plan(records.prompt_build(spark, sf_small))
    assert "EqualTo(split,test)" in plan and "spans" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_broadcast_is_forced(spark, sf_small):
    plan = runs.latest_model_version(spark, sf_small)._jdf.queryExecution().logical().toString()
    assert "strategy=broadcast" not in plan
