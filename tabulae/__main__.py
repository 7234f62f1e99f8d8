"""Run one named job from the command line.

    python -m tabulae list
    python -m tabulae run JOB FOLDER [--output PATH] [--show N]
    spark-submit --py-files tabulae.zip tabulae/__main__.py run hr_full_report /warehouse --output /reports/hr

Jobs are the public functions of ``tabulae.plans`` that take
``(spark, folder)`` (a folder of Parquet tables) or ``(spark, files)`` (a
landing folder of export files).  With ``--output`` the result is written as Parquet to a
path that must not exist yet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tabulae.plans


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, for every plan function taking (spark, folder)
    or (spark, files)."""
    jobs = {}
    for info in pkgutil.iter_modules(tabulae.plans.__path__):
        module = importlib.import_module(f"tabulae.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if returns_frame and list(signature.parameters)[:2] in (["spark", "folder"], ["spark", "files"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulae", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder of <table>.parquet datasets, or of export files for the load jobs")
    run.add_argument("--output", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tabulae list'")
    spark = SparkSession.builder.appName(f"tabulae-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
