"""Command line: run a compaction, a reconciliation or any packaged job.

    python -m snapfold compact   --base B --increment I --root R [--run-id ID] [--keys k1,k2] [--prefer-increment]
    python -m snapfold reconcile --base B --increment I --root R [--run-id ID] [--keys k1,k2]
    python -m snapfold run JOB --data-dir D --output O      (JOB is e.g. plans.reports.change_summary)

On a cluster, ship the package with ``--py-files snapfold.zip`` and submit
this file: ``spark-submit --py-files snapfold.zip snapfold/__main__.py compact ...``.

``run`` writes the job's result as Parquet to the new folder ``O``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _keys(text: str) -> list[str]:
    return [k.strip() for k in text.split(",") if k.strip()]


def _job(path: str):
    module, _, name = path.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit("JOB must name a function in snapfold.plans or snapfold.streaming")
    return getattr(importlib.import_module(f"snapfold.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapfold", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("compact", "reconcile"):
        p = sub.add_parser(command)
        p.add_argument("--base", required=True, help="Parquet path of the snapshot")
        p.add_argument("--increment", required=True, help="Parquet path of the increment")
        p.add_argument("--root", required=True, help="folder that receives <root>/<run_id>")
        p.add_argument("--run-id", default=None, help="defaults to the current UTC minute, yyyyMMddHHmm")
        p.add_argument("--keys", default="hash_key", help="comma-separated key columns")
        if command == "compact":
            p.add_argument("--prefer-increment", action="store_true", help="the increment wins equal versions")
    run = sub.add_parser("run")
    run.add_argument("job", help="function path below snapfold, e.g. plans.reports.change_summary")
    run.add_argument("--data-dir", required=True, help="folder of <table>.parquet datasets")
    run.add_argument("--output", required=True, help="new Parquet folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"snapfold-{args.command}").getOrCreate()
    from snapfold.plans import compaction

    if args.command == "run":
        _job(args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
        print(args.output)
        return 0
    base, inc = spark.read.parquet(args.base), spark.read.parquet(args.increment)
    if args.command == "compact":
        path = compaction.compact_snapshot(
            spark, base, inc, args.root, args.run_id, keys=_keys(args.keys),
            on_tie="increment" if args.prefer_increment else "base",
        )
    else:
        path, _ = compaction.reconcile_snapshot(spark, base, inc, args.root, args.run_id, keys=_keys(args.keys))
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
