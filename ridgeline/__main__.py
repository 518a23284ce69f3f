"""Run one job from the command line.

    python -m ridgeline JOB TABLES_DIR [--out PATH] [--show N]

JOB is a job name without the ``_job`` suffix (e.g. ``trip_duration_report``), TABLES_DIR the
folder holding the ``<table>.parquet`` inputs. With ``--out`` the result is written there as
Parquet; otherwise the first ``--show`` rows are printed. Use ``--list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ridgeline.plans import demographics, fares, files, ratings, streams, trips

_MODULES = (trips, fares, demographics, files, ratings, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                fn = getattr(module, name)
                if fn.__code__.co_argcount == 2:
                    jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"ridgeline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
