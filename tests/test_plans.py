"""Physical plans stay on the JVM, push filters down and avoid one-task windows."""

from __future__ import annotations

from custlens.plans import marts, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_marts_use_no_python(spark, small_dir):
    m = marts.Marts.from_raw(spark, small_dir)
    for df in [m.customer_360, reports.monthly_revenue_of(m), m.customer_basket_payment_features]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedupe_limits_rows_before_the_shuffle(spark, small_dir):
    from custlens.plans import cleaning

    text = plan_text(cleaning.clean_orders(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reports_read_only_the_tables_they_show(spark, small_dir, monkeypatch):
    opened = []
    read = marts.read_clean_tables

    class Watched(dict):
        def __init__(self, tables):
            self.tables = tables

        def __getitem__(self, name):
            opened.append(name)
            return self.tables[name]

    monkeypatch.setattr(marts, "read_clean_tables", lambda *a: Watched(read(*a)))
    reports.revenue_by_state(spark, small_dir)
    assert set(opened) == {"orders", "customers", "order_payments"}
    opened.clear()
    marts.recency_quartiles(spark, small_dir)
    assert set(opened) == {"orders", "customers"}


def test_null_checks_scan_each_table_once(spark, small_dir):
    from custlens.plans import quality

    tables = {t: spark.read.parquet(f"{small_dir}/raw_{t}.parquet") for t in ("customers", "orders")}
    pairs = [("customers", "customer_id"), ("customers", "customer_unique_id"), ("orders", "order_id"), ("orders", "customer_id")]
    assert plan_text(quality.not_null_counts(tables, pairs)).count("FileScan") == 2


def test_checks_on_single_rows_share_one_scan(spark, small_dir):
    from custlens.plans import quality

    tables = {"orders": spark.read.parquet(f"{small_dir}/raw_orders.parquet")}
    declared = [ch for ch in quality.DECLARED_CHECKS if ch.table == "orders"]
    single = [ch for ch in declared if ch.test in ("not_null", "accepted_values")]
    assert len(single) == 3
    assert plan_text(quality.quality_report(tables, single)).count("FileScan") == 1
    assert plan_text(quality.quality_report(tables, [declared[0], *single])).count("FileScan") == 2
