"""DuckDB reference SQL for the CSV round trip: every row comes back unchanged."""

_TABLES = ["customers", "orders", "order_items", "order_payments", "order_reviews"]

CSV_ROUNDTRIP_SCAN_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows_written, "
    f"CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched FROM raw_{t}"
    for t in _TABLES
)
