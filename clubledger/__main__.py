"""Run one job from the command line.

    python -m clubledger list
    python -m clubledger <job> <data_dir> [--day <day> ...] [--store <folder>] [--out <folder>] [--show <n>]

A job is any function of ``clubledger.plans`` taking (spark, data_dir). With
``--out`` the result is written there as Parquet; otherwise ``--show`` rows
(default 20) are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from clubledger.plans import batches, pages, partitions, records, sales

MODULES = (sales, partitions, batches, records, pages)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            complete = all(p.default is not p.empty for p in list(sig.parameters.values())[2:])
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and complete and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def job_options(job, days: list[str] | None, store: str | None) -> dict:
    """Arguments for the job's parameters ``as_of``, ``days`` and ``store``, where it has them and they were given."""
    accepted = inspect.signature(job).parameters
    parsed = "all" if days == ["all"] else [dt.date.fromisoformat(d) for d in days or ()]
    given = {"store": store} if store else {}
    if days:
        given |= {"days": parsed} if "days" in accepted else {"as_of": parsed[0]}
    unknown = [name for name in given if name not in accepted]
    if unknown or days and "as_of" in given and (len(days) > 1 or parsed == "all"):
        raise SystemExit(f"{job.__name__} does not take these options")
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clubledger", description="Run a clubledger job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--day", nargs="+", help="day of a one-day report, or days to publish (yyyy-mm-dd, or 'all'), by default today")
    parser.add_argument("--store", help="folder that published reports are kept in")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}  {doc}".rstrip())
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clubledger-{args.job}").getOrCreate()
    job = available[args.job]
    options = job_options(job, args.day, args.store)
    df = job(spark, args.data_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
