"""DuckDB reference SQL for the ingest and refresh jobs (see sql_parts)."""

from custlens.plans.quality_sql import SILVER_KEY_AUDIT_SQL
from custlens.plans.sql_parts import CLEAN_CTES, with_marts

_TABLES = ["customers", "orders", "order_items", "order_payments", "order_reviews"]

SOURCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows, count(*) > 0 AS ok FROM raw_{t}"
    for t in _TABLES
)

_SUMMARY = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST((SELECT count(*) FROM raw_{t}) AS BIGINT) AS raw_rows, "
    f"CAST((SELECT count(*) FROM clean_{t}) AS BIGINT) AS clean_rows"
    for t in _TABLES
)
INGEST_SUMMARY_SQL = f"WITH {CLEAN_CTES}\nSELECT *, raw_rows - clean_rows AS dropped_rows FROM ({_SUMMARY})"
INGEST_BRONZE_SQL = INGEST_SUMMARY_SQL


LOAD_SILVER_AUDIT_SQL = SILVER_KEY_AUDIT_SQL

_GOLD = ["customer_rfm", "customer_review_features", "customer_basket_payment_features", "customer_360"]
BUILD_GOLD_MARTS_SQL = with_marts(
    " UNION ALL ".join(f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in _GOLD)
)
FULL_REFRESH_SQL = with_marts(
    " UNION ALL ".join(
        [f"SELECT 'silver' AS layer, '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM clean_{t}" for t in _TABLES]
        + [f"SELECT 'gold', '{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in _GOLD]
    )
)
