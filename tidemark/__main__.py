"""Command line: run one job on a folder of tables.

    python -m tidemark list
    python -m tidemark run stage_bank_loans /data/loans --show 20
    python -m tidemark run loan_check_suite /data/loans --out /data/reports/checks

``run`` prints the first rows of the job's result (``--show``) and, with ``--out``, also
writes the whole result as Parquet. ``--master`` picks the Spark master for a local run;
under ``spark-submit`` the submitted session is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import (
    applications,
    landing,
    loan_checks,
    loan_tables,
    loan_updates,
    loans,
    model,
    profiling,
    repayments,
)
from tidemark.streaming import incremental, ingest

_MODULES = (loans, loan_updates, loan_checks, landing, loan_tables, repayments, applications, profiling, model,
            incremental, ingest)


def jobs() -> dict:
    """Job name -> function for every public function taking (spark, data_dir) in the job modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the whole result here as Parquet")
    run.add_argument("--master", default=None, help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m tidemark list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from tidemark.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
