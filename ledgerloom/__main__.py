"""Run one job from the command line and store its result.

    python -m ledgerloom plans.revenue:monthly_revenue_by_region --base /data/warehouse \\
        --out /data/reports/monthly_revenue --format parquet

or, on a cluster, ``spark-submit`` this module with the same arguments. The job
is named by its module path below ``ledgerloom`` and its function; every job
takes ``(spark, base)`` and returns a DataFrame, which is written to ``--out``
(or shown when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import load


def resolve(job: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function for ``"<module below ledgerloom>:<function>"``."""
    module, _, name = job.partition(":")
    if not name:
        raise ValueError(f"name a job as module:function, not {job!r}")
    fn = getattr(importlib.import_module(f"ledgerloom.{module}"), name, None)
    if not callable(fn):
        raise ValueError(f"no job {name!r} in ledgerloom.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a ledgerloom job.")
    parser.add_argument("job", help="module:function below ledgerloom, e.g. plans.revenue:period_report")
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result; shown on screen when omitted")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--mode", default="overwrite", choices=("overwrite", "append"))
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"ledgerloom {args.job}").getOrCreate()
    result = job(spark, args.base)
    if args.out:
        load(result, args.out, args.format, args.mode)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
