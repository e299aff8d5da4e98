"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files quarry.zip quarry/cli.py rides.usage_share_2018 /data/tables /data/out/usage_share

The job is named ``<module>.<function>`` within ``quarry.jobs``; it reads the
tables under the given folder and its result replaces the output folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.sinks import overwrite_parquet


def resolve(job: str):
    """The ``(spark, root) -> DataFrame`` function named ``module.function`` in ``quarry.jobs``."""
    module, _, name = job.partition(".")
    if not name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    fn = getattr(importlib.import_module(f"quarry.jobs.{module}"), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function inside quarry.jobs, e.g. rides.priciest_rides")
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("out", help="Parquet folder for the result (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    overwrite_parquet(resolve(args.job)(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
