"""DuckDB reference SQL for the data-quality checks (see sql_parts)."""

from custlens.plans.sql_parts import KEYS, with_marts

_SILVER = {
    "customers": "clean_customers",
    "orders": "clean_orders",
    "order_items": "clean_order_items",
    "order_payments": "clean_order_payments",
    "order_reviews": "clean_order_reviews",
}
_TABLES = {
    **_SILVER,
    "customer_rfm": "customer_rfm",
    "customer_review_features": "customer_review_features",
    "customer_basket_payment_features": "customer_basket_payment_features",
    "customer_360": "customer_360",
}
_STATUSES = "'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'"
_SEGMENTS = "'loyal', 'new_high_value', 'recent', 'at_risk_high_value', 'lapsed'"


def _audit(t: str) -> str:
    k = KEYS[t]
    return (
        f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS total, "
        f"CAST(count(DISTINCT to_json(struct_pack({', '.join(k)}))) AS BIGINT) AS distinct_keys, "
        f"CAST(count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in k)}) AS BIGINT) AS null_keys "
        f"FROM {_SILVER[t]}"
    )


_AUDIT = " UNION ALL ".join(_audit(t) for t in _SILVER)

SILVER_KEY_AUDIT_SQL = with_marts(
    f"""SELECT *, total > 0 AND total = distinct_keys AND null_keys = 0 AS passed FROM ({_AUDIT})"""
)

PREWRITE_GATE_SQL = with_marts(
    f"""SELECT "table", total AS rows, distinct_keys, total > 0 AND total = distinct_keys AS passed
FROM ({_AUDIT})"""
)

_UNIQUE = [
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("customer_rfm", "customer_unique_id"),
    ("customer_review_features", "customer_unique_id"),
    ("customer_basket_payment_features", "customer_unique_id"),
]
CHECK_UNIQUE_KEYS_SQL = with_marts(
    " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {_TABLES[t]} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1"
        for t, c in _UNIQUE
    )
)

_NOT_NULL = [
    ("customers", "customer_id"),
    ("customers", "customer_unique_id"),
    ("orders", "order_id"),
    ("orders", "customer_id"),
    ("order_items", "order_id"),
    ("order_payments", "order_id"),
    ("customer_rfm", "customer_unique_id"),
    ("customer_review_features", "customer_unique_id"),
    ("customer_basket_payment_features", "customer_unique_id"),
]
CHECK_NOT_NULL_COLUMNS_SQL = with_marts(
    " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {_TABLES[t]}"
        for t, c in _NOT_NULL
    )
)

CHECK_ORPHAN_ORDERS_SQL = with_marts(
    """SELECT order_id, customer_id FROM clean_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers)"""
)

CHECK_ORPHAN_ITEMS_SQL = with_marts(
    """SELECT order_id, order_item_id FROM clean_order_items
WHERE order_id NOT IN (SELECT order_id FROM clean_orders)"""
)

CHECK_ORPHAN_PAYMENTS_SQL = with_marts(
    """SELECT order_id, payment_sequential, payment_value FROM clean_order_payments
WHERE order_id NOT IN (SELECT order_id FROM clean_orders)"""
)

CHECK_ORDER_STATUS_VALUES_SQL = with_marts(
    f"""SELECT order_status, CAST(count(*) AS BIGINT) AS rows FROM clean_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ({_STATUSES}) GROUP BY order_status"""
)

CHECK_REVIEW_SCORE_VALUES_SQL = with_marts(
    """SELECT review_score, CAST(count(*) AS BIGINT) AS rows FROM clean_order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5) GROUP BY review_score"""
)

CHECK_RFM_ACCEPTED_VALUES_SQL = with_marts(
    f"""SELECT 'r_score' AS "column", CAST(r_score AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM customer_rfm WHERE r_score IS NOT NULL AND r_score NOT IN (1, 2, 3, 4) GROUP BY r_score
UNION ALL
SELECT 'rfm_segment', rfm_segment, CAST(count(*) AS BIGINT) FROM customer_rfm
WHERE rfm_segment IS NOT NULL AND rfm_segment NOT IN ({_SEGMENTS}) GROUP BY rfm_segment"""
)

CHECK_MONETARY_RECENCY_NON_NEGATIVE_SQL = with_marts(
    """SELECT customer_unique_id, monetary, recency_days FROM customer_360
WHERE monetary < 0 OR recency_days < 0"""
)


def _check(t: str, c: str, test: str) -> str:
    src = _TABLES[t]
    if test == "unique":
        body = f"SELECT count(*) FROM (SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    elif test == "not_null":
        body = f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {src}"
    elif test == "relationships":
        parent = {"orders": "clean_customers", "order_items": "clean_orders", "order_payments": "clean_orders"}[t]
        pc = "customer_id" if t == "orders" else "order_id"
        body = f"SELECT count(*) FROM {src} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent})"
    elif test == "accepted_values":
        vals = {
            "order_status": _STATUSES,
            "review_score": "1, 2, 3, 4, 5",
            "r_score": "1, 2, 3, 4",
            "rfm_segment": _SEGMENTS,
        }[c]
        body = f"SELECT count(DISTINCT {c}) FROM {src} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})"
    else:
        body = f"SELECT count(*) FROM {src} WHERE monetary < 0 OR recency_days < 0"
    return f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", '{test}' AS test, CAST(({body}) AS BIGINT) AS failures"


_CHECKS = [
    ("customers", "customer_id", "unique"),
    ("customers", "customer_id", "not_null"),
    ("customers", "customer_unique_id", "not_null"),
    ("orders", "order_id", "unique"),
    ("orders", "order_id", "not_null"),
    ("orders", "customer_id", "not_null"),
    ("orders", "customer_id", "relationships"),
    ("orders", "order_status", "accepted_values"),
    ("order_items", "order_id", "not_null"),
    ("order_items", "order_id", "relationships"),
    ("order_payments", "order_id", "not_null"),
    ("order_payments", "order_id", "relationships"),
    ("order_reviews", "review_score", "accepted_values"),
    ("customer_rfm", "customer_unique_id", "unique"),
    ("customer_rfm", "customer_unique_id", "not_null"),
    ("customer_rfm", "r_score", "accepted_values"),
    ("customer_rfm", "rfm_segment", "accepted_values"),
    ("customer_review_features", "customer_unique_id", "unique"),
    ("customer_review_features", "customer_unique_id", "not_null"),
    ("customer_basket_payment_features", "customer_unique_id", "unique"),
    ("customer_basket_payment_features", "customer_unique_id", "not_null"),
]
GOLD_QUALITY_REPORT_SQL = with_marts(
    f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(_check(*c) for c in _CHECKS)})"
)
