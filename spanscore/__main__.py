"""Command line: list the jobs, or run one and save its result as parquet.

    python -m spanscore list
    python -m spanscore run macro_precision_recall /data/extraction /data/out/macro
    spark-submit spanscore/__main__.py run ...     (with the package on the Python path)

Options of ``run``: ``--master`` (default: whatever spark-submit or the
environment sets), ``--shuffle-partitions``, ``--mode`` (overwrite by
default), ``--show`` to print the first rows instead of writing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spanscore.plans import cleaning, evaluation, extractors, inference, records, runs, streams

_MODULES = (cleaning, records, inference, evaluation, runs, extractors, streams)


def jobs() -> dict:
    """Every job of the form ``(spark, folder, ...) -> DataFrame``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spanscore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs with a one-line description")
    run = sub.add_parser("run", help="run a job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("output", nargs="?", help="where to write the result as parquet")
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    run.add_argument("--mode", default="overwrite")
    run.add_argument("--show", type=int, metavar="N", help="print N rows instead of writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m spanscore list'")
    if args.output is None and args.show is None:
        parser.error("give an output path or --show N")
    from spanscore.session import build_session
    spark = build_session(args.master, app_name=f"spanscore-{args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = registry[args.job](spark, args.folder)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
