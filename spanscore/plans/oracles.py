"""DuckDB SQL that states the exact result of some jobs, for testing them.

Each ``sql/<job>.sql`` file reads the input tables as views named after
them and returns the rows the job of the same name must return.  Jobs
whose results depend on Java regular expressions, JSON parsing, models or
approximate sketches have no SQL here; they are tested against
brute-force Python instead.
"""

from __future__ import annotations

from importlib import resources

# Jobs that must return exactly what another job's SQL states: the streamed
# versions equal their batch versions, and general operator names equal the
# job they name.
SAME_RESULT_AS = {
    "streaming_batch_infer": "batch_infer_stub",
    "streaming_run_status": "training_run_status",
    "streaming_run_scores": "macro_precision_recall",
    "batch_infer": "batch_infer_stub",
    "inference_checkpoint": "batch_infer_stub",
    "run_status": "training_run_status",
    "fit_extractor": "extractor_fit_lexicon",
}


def _with_prefix(text: str, common) -> str:
    """Prepend a shared chain of common table expressions named on a ``-- with:`` first line.

    Such a file continues the chain (``, next AS (...)``) or starts the final
    ``SELECT``.
    """
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    prefix = (common / f"{first.split(':', 1)[1].strip()}.sql").read_text()
    return prefix.rstrip() + "\n" + text.split("\n", 1)[1]


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    folder = resources.files("spanscore.plans") / "sql"
    common = folder / "common"
    sql = {f.name[:-4]: _with_prefix(f.read_text(), common)
           for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".sql")}
    sql.update({name: sql[same] for name, same in SAME_RESULT_AS.items()})
    return sql
