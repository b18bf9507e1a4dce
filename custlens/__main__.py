"""Command line: ``python -m custlens refresh --source DIR --root URI``.

Runs the whole refresh (source audit, bronze, silver, gold, checks) in one
Spark application.  Exit status: 0 when every gate and check passed, 1
when a quality check failed (gold is still published), 2 when a gate
stopped the run before a layer was written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from custlens.plans.pipeline import run_refresh
from custlens.plans.quality import QualityGateFailed
from custlens.settings import RECOMMENDED_CONTEXT_CONF, apply_defaults
from custlens.sources.raw_source import RawSource


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="custlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw extracts to checked gold tables")
    refresh.add_argument("--source", required=True, help="folder holding the five raw extracts")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    refresh.add_argument("--pattern", default=None, help="file name of one extract, with {table}")
    refresh.add_argument("--root", required=True, help="root of the bronze, silver and gold layers")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("custlens-refresh")
    for key, value in RECOMMENDED_CONTEXT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    try:
        result = run_refresh(spark, RawSource(args.source, args.format, args.pattern), args.root)
    except QualityGateFailed as err:
        print(f"stopped: {err}", file=sys.stderr)
        return 2
    result.tables.show(truncate=False)
    if not result.passed:
        print("failed checks: " + "; ".join(result.failed_checks), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
