"""Command-line entry points.

    python -m churnlens.plans.cli checks <source_dir>    # exit 1 when a check fails
    python -m churnlens.plans.cli run <query> <source_dir>  # publish one query's result
    python -m churnlens.plans.cli refresh <source_dir>   # the nightly refresh
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnlens.plans import jobs


def run_checks(spark: SparkSession, source_dir: str) -> int:
    report = jobs.data_quality_report(spark, source_dir)
    rows = report.orderBy("table_name", "check_name", "columns").collect()
    for r in rows:
        print(f"{'PASS' if r.passed else 'FAIL'}  {r.table_name}.{r.check_name}({r.columns}): {r.failures}")
    return 0 if all(r.passed for r in rows) else 1


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="churnlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("checks")
    c.add_argument("source_dir")
    r = sub.add_parser("run")
    r.add_argument("query")
    r.add_argument("source_dir")
    f = sub.add_parser("refresh")
    f.add_argument("source_dir")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("churnlens").getOrCreate()
    if args.cmd == "checks":
        return run_checks(spark, args.source_dir)
    if args.cmd == "refresh":
        jobs.warehouse_refresh(spark, args.source_dir).show(truncate=False)
        return 0
    df = getattr(jobs, args.query)(spark, args.source_dir)
    df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
