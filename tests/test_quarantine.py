"""Dropped rows: exactly the raw rows that cleaning leaves out, each with its reason."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from custlens.plans import profiling
from custlens.plans.cleaning import SPECS
from custlens.sources.raw import RAW_COLUMNS, TABLE_NAMES, raw_schema, read_raw_tables


@pytest.fixture(scope="module")
def odd_quarantine(spark, odd_dir, scratch):
    raw = read_raw_tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="quarantine-", dir=scratch)
    profiling.quarantine(raw, root)
    return raw, {t: spark.read.parquet(f"{root}/quarantine/{t}") for t in TABLE_NAMES}


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_rows_left_over_are_those_that_cleaning_keeps(odd_quarantine, table):
    raw, dropped = odd_quarantine[0][table].select(RAW_COLUMNS[table]), odd_quarantine[1][table]
    assert dropped.columns == ["table", "reason", *RAW_COLUMNS[table]]
    assert not dropped.isEmpty()
    untouched = dropped.select(RAW_COLUMNS[table])
    assert untouched.exceptAll(raw).isEmpty()
    kept = raw.exceptAll(untouched)
    clean = SPECS[table].clean(raw)
    parsed = SPECS[table].parsed(kept)
    assert parsed.exceptAll(clean).isEmpty() and clean.exceptAll(parsed).isEmpty()


def test_reasons_and_copies_of_single_rows(spark, monkeypatch):
    monkeypatch.setattr(profiling, "COPIES_PER_TASK", 3)
    columns = RAW_COLUMNS["order_reviews"]

    def row(review, order, score, title=None):
        return tuple({"review_id": review, "order_id": order, "review_score": score, "review_comment_title": title}.get(c) for c in columns)

    frequent = row("r1", "o1", "5", "b")
    rows = [frequent] * 8 + [row("r1", "o1", "5", "a"), row(" r1", "o1", "5", "a")]
    rows += [row("r2", "o2", "9"), row(None, "o2", "9"), row(None, "o3", "4"), row("  ", "o3", "4"), row("r3", "o3", "1")]
    got = profiling.dropped_rows(spark.createDataFrame(rows, raw_schema("order_reviews")), "order_reviews")
    # Of the two rows titled "a" the one whose raw text sorts first, with a leading space, stays.
    expected = Counter({("duplicate", *frequent): 8, ("duplicate", *row("r1", "o1", "5", "a")): 1})
    expected.update([("bad_score", *row("r2", "o2", "9")), ("bad_score", *row(None, "o2", "9"))])
    expected.update([("null_key", *row(None, "o3", "4")), ("null_key", *row("  ", "o3", "4"))])
    assert Counter(tuple(r) for r in got.collect()) == expected
