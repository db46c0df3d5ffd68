"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m tellerframe list
    python -m tellerframe run <job> <data_dir> <out_path> [--master local[*]]

The result is written as Parquet to ``out_path``, replacing an earlier result.
"""

from __future__ import annotations

import argparse
import sys

from tellerframe.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tellerframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("out_path")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from tellerframe.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"tellerframe-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
