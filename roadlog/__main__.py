"""The daily job from the command line.

    python -m roadlog PAGES RULES ROOT [--first YYYY-MM-DD] [--last YYYY-MM-DD]

PAGES and RULES are Parquet tables of recorded page responses and of quality
rules; ROOT is the folder for the raw, refined and warehouse layers. Prints a
line for each run date and exits with status 1 if any was not published.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from roadlog.operators import quality
from roadlog.plans import daily
from roadlog.session import prepare


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlog", description="Land, refine, validate and publish run dates.")
    parser.add_argument("pages")
    parser.add_argument("rules")
    parser.add_argument("root")
    parser.add_argument("--first", type=dt.date.fromisoformat, help="first run date (default: all)")
    parser.add_argument("--last", type=dt.date.fromisoformat, help="last run date (default: all)")
    args = parser.parse_args(argv)
    spark = prepare(SparkSession.builder.appName("roadlog").getOrCreate())
    reports = daily.feed_to_warehouse(spark, spark.read.parquet(args.pages), quality.load_rules(spark, args.rules), args.root, args.first, args.last)
    for r in reports:
        print(r["run_date"], r["outcome"], f"{r['pulls']} pulls, {r['records']} records, {r['published_rows']} rows published")
    return 0 if reports and all(r["outcome"] == daily.PUBLISHED for r in reports) else 1


if __name__ == "__main__":
    sys.exit(main())
