"""Jobs with an exact SQL statement of their result agree with it in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from spanscore.plans import cleaning, evaluation, extractors, inference, records, runs, streams
from spanscore.plans.oracles import oracle_queries

TABLES = ["annotated_records", "model_responses", "chat_examples", "tracker_runs", "run_metrics",
          "training_events", "model_versions", "prompt_templates"]

JOBS = {}
for module in (cleaning, evaluation, extractors, inference, records, runs, streams):
    for name in oracle_queries():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_statement_names_a_job():
    from spanscore.plans.oracles import SAME_RESULT_AS
    aliases = {n for n in SAME_RESULT_AS if SAME_RESULT_AS[n] in JOBS}
    assert set(oracle_queries()) - set(JOBS) - aliases == set()


@pytest.mark.parametrize("name", sorted(n for n in oracle_queries() if n in JOBS))
def test_job_matches_sql(spark, duck, folder, name):
    want = _rows(duck.execute(oracle_queries()[name]).fetchall())
    got = _rows(JOBS[name](spark, folder).collect())
    assert len(got) == len(want)
    assert got == want
