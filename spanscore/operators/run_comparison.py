"""Which runs are better: beyond chance, without gold labels, and on several measures at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.session import shared_dir, ship_package


def gains_by_file(scored: DataFrame, baseline: int, draws: int = 10_000, seed: int = 42) -> DataFrame:
    """Every run's mean gain over run ``baseline``, with the range it keeps if whole source files are redrawn.

    ``scored`` has run_id, record_id, source_file, precision and recall.
    Records of one file resemble each other, so files are drawn, with
    replacement, and bring all their records.  Rows are summed per run and
    file first; only these sums meet in one task.  The limits are the 2.5th
    and 97.5th percentiles over ``draws`` draws.
    """
    measures = ("precision", "recall")
    base = scored.where(F.col("run_id") == baseline).select("record_id", *[F.col(m).alias(f"base_{m}") for m in measures])
    sums = (scored.where(F.col("run_id") != baseline).join(base, "record_id").groupBy("run_id", "source_file")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(m) - F.col(f"base_{m}")).alias(m) for m in measures]))
    ship_package(scored.sparkSession)

    def redraw(files: pd.DataFrame) -> pd.DataFrame:
        files, random = files.sort_values("source_file"), np.random.default_rng(seed)
        values = files[["n", *measures]].to_numpy(float)
        size, means = len(files), []
        for start in range(0, draws, step := max(1, (1 << 22) // size)):
            total = random.multinomial(size, np.full(size, 1 / size), min(step, draws - start)) @ values
            means.append(total[:, 1:] / total[:, :1])
        low, high = np.percentile(np.concatenate(means), [2.5, 97.5], axis=0)
        gain = values.sum(axis=0)[1:] / values[:, 0].sum()
        return pd.DataFrame([[files["run_id"].iloc[0], int(values[:, 0].sum()), size,
                              *(x for m in range(2) for x in (gain[m], low[m], high[m]))]])

    columns = ", ".join(f"{m}_{part} double" for m in measures for part in ("gain", "low", "high"))
    return sums.groupBy("run_id").applyInPandas(redraw, f"run_id bigint, n_records bigint, n_files bigint, {columns}")


def reliability(sets: DataFrame, tolerance: float = 1e-6, most_passes: int = 10_000) -> DataFrame:
    """Estimate each run's precision and recall from the agreement of the runs alone.

    ``sets`` has run_id, record_id and pred_set.  Every entity that some run
    predicts for a record is a candidate, and every run with a row for the
    record votes on it.  Expectation maximisation finds how likely each
    candidate is right, together with how often each run votes yes on right
    and on wrong ones.  Candidates with the same votes are counted once; each
    pass reads these counts and returns a few sums per run.
    """
    spark = sets.sparkSession
    shared_dir(spark)
    ship_package(spark)
    runs = sorted(r[0] for r in sets.select("run_id").distinct().collect())
    number = F.array_position(F.lit(runs).cast("array<bigint>"), F.col("run_id")).cast("int") - 1
    rows = sets.select("record_id", "pred_set", number.alias("run"))
    voters = rows.groupBy("record_id").agg(F.sort_array(F.collect_list("run")).alias("voters"))
    yes = (rows.select("record_id", "run", F.explode("pred_set").alias("entity")).groupBy("record_id", "entity")
           .agg(F.sort_array(F.collect_list("run")).alias("yes")))
    patterns = (yes.join(voters, "record_id").groupBy("voters", "yes").agg(F.count(F.lit(1)).cast("double").alias("n"))
                .checkpoint(eager=True))

    def chances(votes: pd.DataFrame, model: np.ndarray | None) -> np.ndarray:
        """How likely each candidate is right, given its votes; at first, its share of yes votes."""
        cast, agreed = (np.concatenate(votes[c].to_numpy()) for c in ("voters", "yes"))
        at = [np.repeat(np.arange(len(votes)), votes[c].str.len()) for c in ("voters", "yes")]
        if model is None:
            return np.bincount(at[1], minlength=len(votes)) / np.bincount(at[0], minlength=len(votes))
        right, (hit, false) = model[0, -1], model[:, :-1]
        no = np.log((1 - hit) / (1 - false))
        score = (np.log(right / (1 - right)) + np.bincount(at[0], no[cast], len(votes))
                 + np.bincount(at[1], (np.log(hit / false) - no)[agreed], len(votes)))
        return 1 / (1 + np.exp(-score))

    def totals(now: np.ndarray | None, before: np.ndarray | None, first: bool) -> np.ndarray:
        """Sums per run over all candidates: votes, expected right ones, and both among yes votes; last, over the candidates."""
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, moved = np.zeros((len(runs) + 1, 4)), 0.0
            for votes in batches:
                if len(votes):
                    q, n = chances(votes, now), votes["n"].to_numpy()
                    for column, name in enumerate(("voters", "yes")):
                        run, at = np.concatenate(votes[name].to_numpy()), np.repeat(np.arange(len(votes)), votes[name].str.len())
                        for offset, weight in enumerate((n, n * q)):
                            sums[:-1, 2 * column + offset] += np.bincount(run, weight[at], len(runs))
                    sums[-1, :2] += n.sum(), n @ q
                    moved = 1.0 if first else max(moved, float(np.abs(q - chances(votes, before)).max()))
            yield pd.DataFrame({"run": range(len(runs) + 1), "sums": list(sums), "moved": moved})

        found = patterns.mapInPandas(add, "run int, sums array<double>, moved double")
        result = np.zeros((len(runs) + 1, 5))
        for r in found.groupBy("run").agg(*[F.sum(F.col("sums")[i]) for i in range(4)], F.max("moved")).collect():
            result[r[0]] = r[1:]
        return result

    before, now, sums = None, None, totals(None, None, True)
    for _ in range(most_passes):
        if sums[:, 4].max() <= tolerance:
            break
        votes, right, agreed, agreed_right = sums[:-1, :4].T
        share = (sums[-1, 1] + 1) / (sums[-1, 0] + 2)
        hit, false = (agreed_right + 1) / (right + 2), (agreed - agreed_right + 1) / (votes - right + 2)
        before, now = now, np.vstack([np.append(hit, share), np.append(false, share)])
        sums = totals(now, before, False)
    rows = [(run, int(round(s[0])), float(s[3] / s[2]) if s[2] else None, float(s[3] / s[1])) for run, s in zip(runs, sums) if s[0]]
    return spark.createDataFrame(rows, "run_id bigint, n_votes bigint, est_precision double, est_recall double")


def undominated(rows: DataFrame, higher: list[str], lower: list[str], digits: int = 6) -> DataFrame:
    """Rows that no other row beats: at least as good in all measures and better in one.

    Every task keeps its own unbeaten rows; only these are compared across
    tasks.  Values are compared after rounding to ``digits``; rows equal in
    all measures don't beat each other.
    """
    signs = np.array([1.0] * len(higher) + [-1.0] * len(lower))
    ship_package(rows.sparkSession)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            values = kept[[*higher, *lower]].to_numpy(float).round(digits) * signs
            kept = kept[[not ((values >= v).all(axis=1) & (values > v).any(axis=1)).any() for v in values]]
        if kept is not None:
            yield kept

    return rows.mapInPandas(best, rows.schema).coalesce(1).mapInPandas(best, rows.schema)
