"""Plain-Python statements of job results, used to check the Spark jobs.

Everything here works row by row on pandas frames read straight from the
parquet files, independently of the Spark code paths.
"""

from __future__ import annotations

import ast
import io
import json
import re
import tokenize

import pandas as pd
import pyarrow.parquet as pq

TERMINATOR = "(?:\r\n|[\n\r\x85\u2028\u2029])?"


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def as_list(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    return list(v)


def _body(s):
    m = re.fullmatch(r"\[([^\]]+)\]" + TERMINATOR, s, flags=re.S)
    return m.group(1) if m else None


def strict(s):
    if s is None:
        return None
    body = _body(s)
    return [] if body is None else re.split(r",[ \t\n\x0b\f\r]*", body)


def loose(s):
    if s is None:
        return None
    body = _body(s)
    if body is None:
        return []
    parts = re.split(r",[ \t\n\x0b\f\r]*", body) if "," in body else re.split(r"[ \t\n\x0b\f\r]+", body)
    return [p.replace("'", "") for p in parts]


def literal(s):
    """Tokenise as Python: '[', (string ',')* [string [',']] ']' and nothing else."""
    if s is None or s.strip(" \t\n\r\x0b\f") == "":
        return []
    try:
        toks = [t for t in tokenize.generate_tokens(io.StringIO(s.strip(" \t\n\r\x0b\f")).readline)
                if t.type not in (tokenize.NL, tokenize.NEWLINE, tokenize.ENDMARKER, tokenize.INDENT,
                                  tokenize.DEDENT)]
    except (tokenize.TokenError, SyntaxError, IndentationError):
        return []
    if len(toks) < 2 or toks[0].string != "[" or toks[-1].string != "]":
        return []
    inner = toks[1:-1]
    out = []
    expect_string = True
    for t in inner:
        if expect_string and t.type == tokenize.STRING and t.string[0] in "'\"" and not t.string.startswith(('"""', "'''")):
            if "\n" in t.string:
                return []
            out.append(ast.literal_eval(t.string))
            expect_string = False
        elif not expect_string and t.string == ",":
            expect_string = True
        else:
            return []
    return out


def embedded(s):
    if s is None:
        return []
    m = re.search(r"\[.*?\]", s)
    if not m:
        return []
    try:
        v = json.loads(m.group(0))
    except ValueError:
        return []
    if not isinstance(v, list):
        return []
    out = []
    for x in v:
        if x is None or isinstance(x, str):
            out.append(x)
        elif isinstance(x, (list, dict)):
            return None
        else:
            out.append(json.dumps(x))
    return out


CLEANERS = {"strict_list": strict, "loose_list": loose, "literal_list": literal, "embedded_json": embedded}


def entity_set(items):
    items = items or []
    return sorted({("none" if x is None else x).lower() for x in items})


def latest_calls(responses: pd.DataFrame) -> pd.DataFrame:
    ordered = responses.sort_values(["run_id", "record_id", "attempt", "requested_at", "response_id"])
    return ordered.groupby(["run_id", "record_id"], as_index=False).tail(1)


def run_cleaner(params) -> str:
    params = dict(params) if params is not None else {}
    c = params.get("cleaner")
    return c if c in CLEANERS else "strict_list"


def sets_frame(folder: str) -> pd.DataFrame:
    """(run_id, record_id, pred_set, gold_set, sentence, corpus) for every run and record."""
    responses = table(folder, "model_responses")
    runs = table(folder, "tracker_runs")
    records = table(folder, "annotated_records").set_index("record_id")
    cleaner = {r.run_id: run_cleaner(r.params) for r in runs.itertuples()}
    rows = []
    for r in latest_calls(responses).itertuples():
        name = cleaner.get(r.run_id, "strict_list")
        resp = None if pd.isna(r.response) else r.response
        pred = CLEANERS[name](resp)
        if r.record_id in records.index:
            rec = records.loc[r.record_id]
            spans = as_list(rec["spans"])
            gold = [s["text"] for s in spans] if spans is not None else None
            sentence = None if pd.isna(rec["sentence"]) else rec["sentence"]
            corpus = None if pd.isna(rec["corpus"]) else rec["corpus"]
        else:
            gold, sentence, corpus = None, None, None
        rows.append((r.run_id, r.record_id, entity_set(pred), entity_set(gold), sentence, corpus))
    return pd.DataFrame(rows, columns=["run_id", "record_id", "pred_set", "gold_set", "sentence", "corpus"])


def score(p, g):
    shared = len(set(p) & set(g))
    return (shared / len(p) if p else 0.0, shared / len(g) if g else 0.0)
