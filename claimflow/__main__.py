"""Run a named job from the command line and store its result as Parquet.

    python -m claimflow list
    python -m claimflow run JOB TABLES_DIR OUTPUT_PATH [--master URL] [--replace]
    python -m claimflow seed PROVIDERS_CSV UTILIZATION_CSV EVENTS_OUT [--master URL] [--replace]
    python -m claimflow summarize EVENTS_PATH QUALITY_CSV SUMMARY_OUT [--master URL] [--replace]

``TABLES_DIR`` holds the input tables as ``<name>.parquet``; jobs that keep
intermediate tables put them under the session's ``spark.checkpoint.dir``.
``seed`` and ``summarize`` are the two production stages over raw CSV files;
with ``--replace`` a rerun replaces its output folder whole, and
``summarize`` loads the serving table when a database connection is
configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from claimflow.jobs import checks, corrections, dashboard, dimensions, models, profiling, serving, stages

JOB_MODULES = (profiling, stages, dashboard, dimensions, checks, corrections, serving, models)


def available_jobs() -> dict[str, Callable]:
    """Public functions ``(spark, tables)`` defined in the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "tables"] and returns.endswith("DataFrame"):
                jobs[name] = fn
    return jobs


def session(name: str, master: str | None):
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"claimflow-{name}")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    run.add_argument("--replace", action="store_true", help="replace OUTPUT_PATH if it exists")
    seed = sub.add_parser("seed", help="stage 1: directory and utilization CSV to event Parquet")
    seed.add_argument("providers_csv")
    seed.add_argument("utilization_csv")
    seed.add_argument("events_out")
    seed.add_argument("--master", default=None)
    seed.add_argument("--replace", action="store_true", help="replace EVENTS_OUT if it exists")
    summarize = sub.add_parser("summarize", help="stage 2: events and quality CSV to the summary")
    summarize.add_argument("events_path")
    summarize.add_argument("quality_csv")
    summarize.add_argument("summary_out")
    summarize.add_argument("--master", default=None)
    summarize.add_argument("--replace", action="store_true", help="replace SUMMARY_OUT if it exists")
    summarize.add_argument("--with-score", action="store_true", help="keep the quality score in the summary")
    args = parser.parse_args(argv)
    if args.command in ("seed", "summarize"):
        from claimflow.plans.stage_files import run_seed_stage, run_summary_stage

        spark = session(args.command, args.master)
        if args.command == "seed":
            run_seed_stage(spark, args.providers_csv, args.utilization_csv, args.events_out, replace=args.replace)
        else:
            run_summary_stage(spark, args.events_path, args.quality_csv, args.summary_out, replace=args.replace, with_score=args.with_score)
        return 0
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = session(args.job, args.master)
    mode = "overwrite" if args.replace else "errorifexists"
    jobs[args.job](spark, args.tables).write.mode(mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
