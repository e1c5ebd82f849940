"""Run a named job from the command line.

    python -m tickline --list
    python -m tickline rollup_5min /data/landed --out /data/reports/rollup_5min
    spark-submit --py-files tickline.zip tickline/__main__.py candle_report /data/landed --show 20

The session comes from the environment (``spark-submit`` settings on a
cluster); the result is written as Parquet to ``--out`` (replacing what is
there) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

import tickline.queries as jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickline", description="Run a tickline job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.root:
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and a root folder")

    spark = SparkSession.builder.appName(f"tickline-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
