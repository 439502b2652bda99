"""Run one job from the command line.

    python -m wattgrid <job> <data_dir> [--output PATH] [--master URL] [--show N]

``job`` is any function of ``wattgrid.plans.batch`` or
``wattgrid.plans.streams`` (for example ``latest_status``).  The result is
written as Parquet to ``--output`` (a new folder), or its first rows are
printed.  Under spark-submit the master comes from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattgrid.plans import batch, streams
from wattgrid.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith(("_", "read_")):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wattgrid", description="Run one wattgrid job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name, e.g. latest_status")
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session(f"wattgrid-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
