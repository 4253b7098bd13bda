"""The command line lists the jobs and runs one, showing or saving its result."""

from __future__ import annotations

from spanscore.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs())
    assert {"baseline_eval_run", "macro_precision_recall", "streaming_run_scores"} <= listed


def test_run_writes_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["run", "split_counts", sf_small, out]) == 0
    rows = {r["split"]: r["n_rows"] for r in spark.read.parquet(out).collect()}
    assert set(rows) <= {"train", "test"} and sum(rows.values()) > 0


def test_run_shows_rows(sf_small, capsys):
    assert main(["run", "split_counts", sf_small, "--show", "2"]) == 0
    assert "n_rows" in capsys.readouterr().out
