"""Named tables: complete versions only, gold rebuilt alone, persons purged from every version."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from custlens.operators.keys import rows_with, rows_without, with_possible_repeat
from custlens.plans.cleaning import SPECS, clean_all, read_clean_tables
from custlens.plans.marts import Marts
from custlens.plans.quality import SILVER_TABLES
from custlens.sources.raw_source import RawSource
from tests import golden


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def shop(spark, scratch):
    """The hand-made marketplace, with one person whose only order is over two years older than the last one."""
    old = golden.ORDERS.replace("o5,c5,delivered,2018-03-01", "o5,c5,delivered,2016-03-01")
    folder = golden.write_extracts(tempfile.mkdtemp(dir=scratch), {"orders": old})
    source = RawSource(folder, "csv")
    return clean_all({t: source.read(spark, t) for t in SILVER_TABLES})


def test_rows_without_keys_stay_where_they_are(spark):
    df = spark.createDataFrame([(i, None if i % 50 == 0 else str(i % 300)) for i in range(900)], "n long, id string")
    keys = spark.createDataFrame([("7",), ("7",), ("299",), ("absent",), (None,)], "id string")
    assert same(rows_with(df, keys, "id"), df.join(keys, "id", "left_semi").select("n", "id"))
    kept = rows_without(df, keys, "id")
    assert same(kept, df.join(keys, "id", "left_anti").select("n", "id"))
    assert kept.count() == 894 and same(rows_without(df, keys.limit(0), "id"), df)


def test_cleaning_moves_only_rows_whose_key_may_repeat(spark, scratch):
    source = RawSource(golden.write_extracts(tempfile.mkdtemp(dir=scratch)), "csv")
    for t in SILVER_TABLES:
        # Every row again, with another value in its last column.
        raw = source.read(spark, t)
        raw = raw.union(raw.withColumn(raw.columns[-1], F.lit("other")).limit(3))
        assert same(SPECS[t].clean_in_place(raw), SPECS[t].clean(raw)), t
    rows = spark.createDataFrame([(i, None if i % 50 == 0 else str(i)) for i in range(1, 900)] + [(7, "7"), (8, "7")], "n long, id string")
    marked = with_possible_repeat(rows, ["n", "id"], "repeats").where("repeats")
    assert [tuple(r) for r in marked.collect()] == [(7, "7", True)] * 2
