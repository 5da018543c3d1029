"""Run a job from the command line.

    python -m examflow list
    python -m examflow run <job> <data folder> <output folder> [--format parquet|csv|json]
                           [--master local[*]] [--partition-by COLUMN ...]

A job is any `run_<job>(spark, folder)` function of the modules in `examflow.plans`. The output
folder must not exist yet; nothing is replaced.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

from examflow import plans
from examflow.session import build_session


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"examflow.plans.{info.name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[4:]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m examflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partition-by", nargs="*", default=[])
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return 0
    if args.job not in available:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = available[args.job](spark, args.data)
    writer = df.write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
