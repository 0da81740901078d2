"""Run one job from the command line.

    python -m tillroll retail.sales_distribution --tables /data/retail --out /data/out/distribution
    spark-submit --master yarn -m tillroll ... (or a script that calls ``main``)

The job is named by its module under ``tillroll.jobs`` and its function.  The
result is written as Parquet to ``--out`` (replacing it), or its first rows
are printed with ``--show``.  The session comes from the environment
(``spark-submit`` settings, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib


def resolve(job: str):
    """``"retail.sales_distribution"`` -> ``tillroll.jobs.retail.sales_distribution``."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, got {job!r}")
    module = importlib.import_module(f"tillroll.jobs.{module_name}")
    fn = getattr(module, function_name, None)
    if not callable(fn):
        raise SystemExit(f"no job {function_name!r} in tillroll.jobs.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one tillroll job.")
    parser.add_argument("job", help="<module>.<function> under tillroll.jobs, e.g. retail.sales_distribution")
    parser.add_argument("--tables", required=True, help="folder holding one stored table per feed")
    parser.add_argument("--format", help="how the feeds are stored: parquet (default), orc, or text for '|'-delimited records")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tillroll.sources.feeds import FeedSet

    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    if args.format:
        spark.conf.set(FeedSet.FORMAT_CONF, args.format)
    result = resolve(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
