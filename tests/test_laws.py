"""Cleaning laws: idempotent, independent of row order and partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.plans.cleaning import SPECS
from custlens.plans.marts import Marts
from custlens.sources.raw import TABLE_NAMES, read_raw_table


def as_raw_text(df):
    """A cleaned table written back as text, the way an extract would carry it."""
    out = df
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            out = out.withColumn(name, F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif dtype != "string":
            out = out.withColumn(name, F.col(name).cast("string"))
    return out


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_cleaning_twice_changes_nothing(spark, odd_dir, table):
    once = SPECS[table].clean(read_raw_table(spark, odd_dir, table))
    twice = SPECS[table].clean(as_raw_text(once))
    assert same_rows(once, twice)


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_row_order_and_partitioning_do_not_matter(spark, odd_dir, table):
    raw = read_raw_table(spark, odd_dir, table)
    shuffled = raw.orderBy(F.rand(seed=17)).repartition(13)
    assert same_rows(SPECS[table].clean(raw), SPECS[table].clean(shuffled))


def test_rfm_independent_of_partitioning(spark, odd_dir):
    tables = {t: SPECS[t].clean(read_raw_table(spark, odd_dir, t)) for t in TABLE_NAMES}
    spread = {t: df.repartition(11) for t, df in tables.items()}
    assert same_rows(Marts(tables).customer_rfm, Marts(spread).customer_rfm)


def test_total_monetary_equals_eligible_payments(spark, odd_dir):
    from custlens.plans.reports import revenue_reconciliation_of

    row = revenue_reconciliation_of(Marts.from_raw(spark, odd_dir)).first()
    assert row.difference == 0.0
