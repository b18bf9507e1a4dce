"""Merging batches into silver equals a full rebuild, and re-merging is a no-op."""

from __future__ import annotations

import tempfile

from custlens.plans.cleaning import SPECS
from custlens.plans.upsert import merge_into_silver
from custlens.sources.raw import TABLE_NAMES, read_raw_table


def test_merge_in_any_order_equals_full_clean(spark, scratch, odd_dir):
    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    for table in TABLE_NAMES:
        raw = read_raw_table(spark, odd_dir, table)
        a, b = raw.randomSplit([0.5, 0.5], seed=11)
        merge_into_silver(spark, root, table, b, "merged")
        merge_into_silver(spark, root, table, a, "merged")
        final = merge_into_silver(spark, root, table, a, "merged")
        full = SPECS[table].clean(raw)
        assert final.exceptAll(full).count() == 0, table
        assert full.exceptAll(final).count() == 0, table


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch, odd_dir):
    import os

    from custlens.plans.upsert import merge_into_bucketed_silver

    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    table = "order_payments"
    raw = read_raw_table(spark, odd_dir, table)
    a, b = raw.randomSplit([0.7, 0.3], seed=5)
    merge_into_bucketed_silver(spark, root, table, a, buckets=64)
    folder = os.path.join(root, "silver", table)
    before = {d: sorted(os.listdir(os.path.join(folder, d))) for d in os.listdir(folder) if d.startswith("key_bucket=")}
    # A one-row batch touches a single bucket; every other bucket's files stay as they were.
    one = b.limit(1)
    merge_into_bucketed_silver(spark, root, table, one, buckets=64)
    after = {d: sorted(os.listdir(os.path.join(folder, d))) for d in os.listdir(folder) if d.startswith("key_bucket=")}
    changed = [d for d in after if after[d] != before.get(d)]
    assert len(changed) <= 1
    full = SPECS[table].clean(raw)
    for _ in range(2):  # the second merge of the same batch changes nothing
        got = merge_into_bucketed_silver(spark, root, table, b, buckets=64)
        assert got.columns == full.columns
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_bucketed_merge_stores_no_second_copy(spark, scratch, small_dir):
    import glob

    from custlens.plans.upsert import merge_into_bucketed_silver

    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    raw = read_raw_table(spark, small_dir, "order_payments")
    kept = lambda: set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/rdd-*"))
    before = kept()
    for _ in range(2):
        merged = merge_into_bucketed_silver(spark, root, "order_payments", raw, buckets=4)
    assert kept() <= before
    assert merged.count() == SPECS["order_payments"].clean(raw).count()
