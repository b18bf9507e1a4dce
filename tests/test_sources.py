"""Raw readers: explicit text schema, audit of damaged files, tables opened on first use."""

from __future__ import annotations

import pytest

from custlens.plans import marts
from custlens.sources.raw import RAW_COLUMNS, read_raw_table
from custlens.sources.raw_source import RawSource


def test_raw_tables_read_as_text(spark, odd_dir):
    df = read_raw_table(spark, odd_dir, "order_items")
    assert df.columns == RAW_COLUMNS["order_items"]
    assert {t for _, t in df.dtypes} == {"string"}


def test_audit_counts_empty_and_rejects_damaged_files(spark, tmp_path):
    columns = ", ".join(f"{c} string" for c in RAW_COLUMNS["orders"])
    spark.createDataFrame([("x",) * len(RAW_COLUMNS["orders"])] * 3, columns).coalesce(1).write.parquet(f"{tmp_path}/raw_orders.parquet")
    (tmp_path / "raw_customers.parquet").mkdir()
    (tmp_path / "raw_customers.parquet" / "part-0.parquet").touch()
    source = RawSource(str(tmp_path))
    assert {r.table: r.rows for r in source.row_counts(spark, ["orders", "customers", "order_items"]).collect()} == {"orders": 3, "customers": 0, "order_items": 0}
    # Deliberately cut short for the test.
    whole = next((tmp_path / "raw_orders.parquet").glob("*.parquet")).read_bytes()
    (tmp_path / "raw_orders.parquet" / "cut.parquet").write_bytes(whole[: len(whole) // 2])
    with pytest.raises(Exception, match="cut.parquet"):
        source.row_counts(spark, ["orders"]).collect()


def test_a_mart_opens_only_its_tables(spark, odd_dir, tmp_path):
    (tmp_path / "raw_order_payments.parquet").symlink_to(f"{odd_dir}/raw_order_payments.parquet")
    assert marts.order_value(spark, str(tmp_path)).count() > 0


def test_csv_files_without_free_text_are_split(spark, tmp_path):
    columns = RAW_COLUMNS["order_payments"]
    lines = [",".join(columns)] + [f"o{i},1,boleto,1,{i}.00" for i in range(2000)]
    (tmp_path / "order_payments.csv").write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        payments = RawSource(str(tmp_path), "csv").read(spark, "order_payments")
        assert payments.rdd.getNumPartitions() > 1
        assert {r.order_id for r in payments.collect()} == {f"o{i}" for i in range(2000)} and payments.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
