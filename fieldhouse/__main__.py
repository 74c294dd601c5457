"""Command line: run a job by name over a folder of landed tables.

    python -m fieldhouse list
    python -m fieldhouse run NAME --tables DIR [--show N] [--output PATH]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .catalog import JOBS
from .session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="also write the result as Parquet here")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = configure(SparkSession.builder.appName(f"fieldhouse-{args.name}").getOrCreate())
    result = JOBS[args.name](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
