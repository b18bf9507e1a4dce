"""DuckDB reference SQL for the raw-data profiles (see sql_parts)."""

from custlens.plans.sql_parts import COLUMNS, KEYS, PARSED, as_double, as_int, as_ts, staged, trimmed

_TABLES = ["customers", "orders", "order_items", "order_payments", "order_reviews"]


def _blank(t: str, c: str) -> str:
    s = f"trim({c}, ' ')"
    return (
        f"SELECT 'raw_{t}' AS \"table\", '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {s} = '') AS BIGINT) AS blanks, "
        f"CAST(count(*) FILTER (WHERE {s} <> '' AND {s} <> {c}) AS BIGINT) AS padded FROM raw_{t}"
    )


BLANK_VALUE_PROFILE_SQL = " UNION ALL ".join(_blank(t, c) for t in _TABLES for c in COLUMNS[t])

_TYPED = [
    ("orders", "order_purchase_timestamp", as_ts),
    ("orders", "order_approved_at", as_ts),
    ("orders", "order_delivered_carrier_date", as_ts),
    ("orders", "order_delivered_customer_date", as_ts),
    ("orders", "order_estimated_delivery_date", as_ts),
    ("order_items", "order_item_id", as_int),
    ("order_items", "shipping_limit_date", as_ts),
    ("order_items", "price", as_double),
    ("order_items", "freight_value", as_double),
    ("order_payments", "payment_sequential", as_int),
    ("order_payments", "payment_installments", as_int),
    ("order_payments", "payment_value", as_double),
    ("order_reviews", "review_score", as_int),
    ("order_reviews", "review_creation_date", as_ts),
    ("order_reviews", "review_answer_timestamp", as_ts),
]
CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{t}' AS \"table\", '{c}' AS \"column\", CAST(count(v) AS BIGINT) AS present, "
    f"CAST(count(*) FILTER (WHERE v IS NOT NULL AND ({rule('v')}) IS NULL) AS BIGINT) AS failed "
    f"FROM (SELECT {trimmed(c)} AS v FROM raw_{t})"
    for t, c, rule in _TYPED
)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{t}' AS \"table\", CAST((SELECT count(*) FROM raw_{t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_{t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM raw_{t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_{t})) AS BIGINT) AS repeated"
    for t in _TABLES
)

NULL_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) FILTER (WHERE {' OR '.join(k + ' IS NULL' for k in KEYS[t])}) AS BIGINT) "
    f"AS null_key_rows FROM ({staged(t)})"
    for t in _TABLES
)

DUPLICATE_KEY_GROUPS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", to_json(struct_pack({', '.join(KEYS[t])})) AS key_json, "
    f"CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT to_json(struct_pack({', '.join(COLUMNS[t])}))) AS BIGINT) AS variants "
    f"FROM ({staged(t)}) WHERE {' AND '.join(k + ' IS NOT NULL' for k in KEYS[t])} "
    f"GROUP BY {', '.join(KEYS[t])} HAVING count(*) > 1"
    for t in _TABLES
)

INVALID_REVIEW_SCORES_SQL = f"""SELECT score_text, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {trimmed('review_score')} AS score_text FROM raw_order_reviews)
WHERE ({as_int('score_text')}) IS NULL OR ({as_int('score_text')}) NOT BETWEEN 1 AND 5
GROUP BY score_text"""


def _outcomes(t: str) -> str:
    keys = KEYS[t]
    rest = [c for c in COLUMNS[t] if c not in keys]
    rule = "review_score BETWEEN 1 AND 5" if t == "order_reviews" else "TRUE"
    nulls = " OR ".join(k + " IS NULL" for k in keys)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in rest)
    return f"""SELECT '{t}' AS "table", reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN NOT coalesce({rule}, FALSE) THEN 'bad_score'
              WHEN {nulls} THEN 'null_key'
              WHEN row_number() OVER (PARTITION BY {', '.join(keys)}, coalesce({rule}, FALSE) AND NOT ({nulls})
                                      ORDER BY {order}) = 1 THEN 'kept'
              ELSE 'duplicate' END AS reason
  FROM ({PARSED[t]})) GROUP BY reason"""


DROPPED_ROWS_BY_REASON_SQL = " UNION ALL ".join(_outcomes(t) for t in _TABLES)
