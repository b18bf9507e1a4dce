"""The hand-made marketplace from CSV extracts to checked gold tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from custlens.plans import quality
from custlens.plans.marts import Marts
from custlens.plans.quality import GOLD_TABLES, SILVER_TABLES

BUILD = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def fresh(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def stored(spark):
    """The tables that the names lead to now, also after the names have moved on."""
    layers = {"bronze": SILVER_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
    return {f"{layer}.{t}": spark.table(f"{layer}.{t}") for layer, tables in layers.items() for t in tables}


# -- failing and edge variants ---------------------------------------------------------


def test_report_of_raw_extracts_logs_a_failed_run(spark, odd_dir, scratch):
    root = fresh(scratch, "lake")
    report = quality.gold_quality_report(spark, odd_dir, root).collect()
    failed = quality.failed_checks(report)
    assert len(report) == 25 and failed
    (run,) = spark.read.parquet(f"{root}/runs/log").collect()
    assert (run.status, run.failed_checks) == ("failed", failed)
