"""Run one job from the command line: ``python -m ledgerloom JOB INPUT_DIR``.

The job is looked up by name in the plan and streaming modules, run on the
session given by the usual Spark settings (``spark-submit`` options or
``spark-defaults.conf``), and its result is printed (``--rows``) or written as
Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "ledgerloom.plans.books", "ledgerloom.plans.cars", "ledgerloom.plans.weather",
    "ledgerloom.plans.stores", "ledgerloom.plans.people", "ledgerloom.plans.text",
    "ledgerloom.plans.cells", "ledgerloom.plans.recommendations", "ledgerloom.streaming.ratings",
    "ledgerloom.streaming.cells", "ledgerloom.streaming.histogram",
)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. books_rating_histogram")
    parser.add_argument("input_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the whole result as Parquet to this folder instead")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerloom-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.input_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
