"""Runs one job from the command line.

    python -m ratewatch JOB --input FOLDER [--output PATH] [--show N]
    spark-submit --py-files ratewatch.zip -m ratewatch chart_table --input s3a://bucket/tables

JOB is the name of any job in ``ratewatch.plans`` or ``ratewatch.streaming.jobs``
(for example ``chart_table``, ``rate_table``, ``limit_breaches``,
``measure_store_upsert``).  With ``--output`` the result is written there as
Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = (
    "ratewatch.plans.core",
    "ratewatch.plans.reports",
    "ratewatch.plans.quality",
    "ratewatch.plans.extras",
    "ratewatch.plans.signoff",
    "ratewatch.plans.splits",
    "ratewatch.plans.insights",
    "ratewatch.plans.steps",
    "ratewatch.streaming.jobs",
)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ratewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--input", required=True, help="folder holding the four input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ratewatch-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.input)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
