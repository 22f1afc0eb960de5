"""Run one report or job from the command line.

    python -m chainlens JOB TABLES [--out PATH] [--show N]

JOB is a function name of `chainlens.jobs` (for example block_time_stats or
backfill_block_times), TABLES the folder holding the tables as
`<name>.parquet`. With --out the result is written as Parquet to PATH;
otherwise the first N rows are printed. The session comes from the
environment (`spark-submit` settings or spark-defaults), so cluster settings
such as `spark.checkpoint.dir` apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chainlens import jobs


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m chainlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names(), metavar="JOB")
    parser.add_argument("tables", metavar="TABLES")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--ui", action="store_true", help="keep the Spark web UI on (off by default)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"chainlens-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
