"""Run one job from the command line.

    python -m innsight plans.occupancy:checkins_by_country /data/tables
    python -m innsight plans.stays:stay_profile_chain /data/tables --out /data/out/profile

The job is ``module:function`` under ``innsight.plans``; it is called with the
session and the tables folder. Its result is shown, or written as Parquet to
``--out``. Under spark-submit the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The function named ``module:function`` inside the ``innsight`` package."""
    module, _, name = job.partition(":")
    if not name:
        raise SystemExit(f"job must look like plans.occupancy:hotel_idle_days, not {job!r}")
    return getattr(importlib.import_module(f"innsight.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m innsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, for example plans.occupancy:hotel_idle_days")
    parser.add_argument("folder", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"innsight {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
