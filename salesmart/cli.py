"""Command line: run one job over a folder of source tables and store its result.

    python -m salesmart sales_by_category_inner /data/raw --out /data/gold/sales_by_category
    python -m salesmart --list
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (backlog, baskets, catalogue, customers, daily_sales, history, landing, loads, mart_reports,
                             marts, models, pipelines, quality, recommend, reports, service, sketches)
from salesmart.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that reads a folder of source tables, by name."""
    out: dict[str, Job] = {}
    for module in (marts, reports, customers, mart_reports, quality, loads, pipelines, landing, sketches,
                   baskets, models, service, history, backlog, catalogue, daily_sales, recommend):
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                out[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (default: print 20 rows)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = build_session(master=args.master, app_name=f"salesmart-{args.job}")
    result = registry[args.job](spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
