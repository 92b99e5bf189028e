"""Command line: run the whole link-delay analysis.

    python -m hopdelta INPUT OUTPUT START END WINDOW [--format json]
    spark-submit --py-files hopdelta.zip hopdelta/__main__.py INPUT OUTPUT START END WINDOW

Writes one JSON line per link to OUTPUT and prints the number of links.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hopdelta.plans.pipeline import run_link_delay_analysis


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hopdelta", description="Find abnormal link delays in traceroutes.")
    parser.add_argument("input", help="traceroute records (Parquet or JSON Lines file or folder)")
    parser.add_argument("output", help="folder for the per-link JSON reports (must not exist)")
    parser.add_argument("start", type=int, help="period start, epoch seconds")
    parser.add_argument("end", type=int, help="period end (exclusive bin starts), epoch seconds")
    parser.add_argument("window", type=int, help="bin width in seconds, > 0")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hopdelta").getOrCreate()
    report = run_link_delay_analysis(
        spark, args.input, args.output, args.start, args.end, args.window, fmt=args.format
    )
    print(report.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
