"""Run one job from the command line.

    python -m triagelake reports.top_clients /path/to/tables
    python -m triagelake analytics.daily_volume /path/to/tables --out /path/to/result

The job is ``<module>.<function>`` under :mod:`triagelake.plans`.  Without
``--out`` the first rows are shown; with it the whole result is written as
Parquet.  ``--explain`` prints the physical plan of the result instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show, write or explain its result."""
    parser = argparse.ArgumentParser(prog="python -m triagelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under triagelake.plans, e.g. reports.top_clients")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"triagelake.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"triagelake {args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
