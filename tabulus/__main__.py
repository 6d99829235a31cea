"""Run one job and print or save its result.

    python -m tabulus list
    python -m tabulus run NAME SOURCE_DIR [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabulus.plans.catalog import JOBS


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tabulus")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"tabulus-{args.name}").getOrCreate()
    df = JOBS[args.name](spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
