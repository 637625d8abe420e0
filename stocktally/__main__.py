"""Run one job over a folder of tables and write its result as Parquet.

    python -m stocktally stock_counter_backfill /data/tables /data/out/counters
    python -m stocktally --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stocktally import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stocktally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet input tables")
    parser.add_argument("out", nargs="?", help="output folder (Parquet); must not exist")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"stocktally-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
