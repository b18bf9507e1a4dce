"""Shared pieces of the DuckDB reference SQL.

The reference queries restate each plan in plain SQL over the raw tables
(views named ``raw_customers``, ``raw_orders``, ``raw_order_items``,
``raw_order_payments`` and ``raw_order_reviews``) so tests can compare the
Spark plans with an independent engine.  These helpers write the repeated
expressions: trimming, lenient casts, exact rounding and the cleaning CTEs.
"""

from __future__ import annotations

NUMBER_RE = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
TIMESTAMP_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
)


def trimmed(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def as_int(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(regexp_extract({c}, '{NUMBER_RE}', 1) AS INTEGER) END"
    )


def as_double(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{NUMBER_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


def as_ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{TIMESTAMP_RE}') AND CAST(substr({c}, 1, 4) AS INTEGER) >= 1 "
        f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    )


def cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS HUGEINT)"


def ratio(n: str, d: str, s: int) -> str:
    """Exact n/d rounded half away from zero to s places, NULL for d = 0."""
    p = 10**s
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN NULL "
        f"ELSE (CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1.0 ELSE 1.0 END) * "
        f"CAST((2 * abs(CAST({n} AS HUGEINT)) * {p} + abs(CAST({d} AS HUGEINT))) "
        f"// (2 * abs(CAST({d} AS HUGEINT))) AS DOUBLE) / {p}.0 END)"
    )


def money(total_cents: str, s: int = 2) -> str:
    return ratio(total_cents, "100", s)


def _parsed(table: str, exprs: dict[str, str], columns: list[str]) -> str:
    """SELECT with every column trimmed, then the typed ones rewritten."""
    inner = ", ".join(f"{trimmed(c)} AS {c}" for c in columns)
    outer = ", ".join(exprs.get(c, c) + f" AS {c}" for c in columns)
    return f"SELECT {outer} FROM (SELECT {inner} FROM raw_{table})"


CUSTOMER_COLS = [
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]
ORDER_COLS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_COLS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]
PAYMENT_COLS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]
REVIEW_COLS = [
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]

KEYS = {
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}
COLUMNS = {
    "customers": CUSTOMER_COLS,
    "orders": ORDER_COLS,
    "order_items": ITEM_COLS,
    "order_payments": PAYMENT_COLS,
    "order_reviews": REVIEW_COLS,
}

PARSED = {
    "customers": _parsed(
        "customers",
        {"customer_city": "lower(customer_city)", "customer_state": "upper(customer_state)"},
        CUSTOMER_COLS,
    ),
    "orders": _parsed(
        "orders",
        {"order_status": "lower(order_status)", **{c: as_ts(c) for c in ORDER_COLS[3:]}},
        ORDER_COLS,
    ),
    "order_items": _parsed(
        "order_items",
        {
            "order_item_id": as_int("order_item_id"),
            "shipping_limit_date": as_ts("shipping_limit_date"),
            "price": as_double("price"),
            "freight_value": as_double("freight_value"),
        },
        ITEM_COLS,
    ),
    "order_payments": _parsed(
        "order_payments",
        {
            "payment_sequential": as_int("payment_sequential"),
            "payment_installments": as_int("payment_installments"),
            "payment_value": as_double("payment_value"),
        },
        PAYMENT_COLS,
    ),
    "order_reviews": _parsed(
        "order_reviews",
        {
            "review_score": as_int("review_score"),
            "review_creation_date": as_ts("review_creation_date"),
            "review_answer_timestamp": as_ts("review_answer_timestamp"),
        },
        REVIEW_COLS,
    ),
}


def staged(table: str) -> str:
    """Parsed rows after the row rule, NULL keys still present."""
    if table == "order_reviews":
        return f"SELECT * FROM ({PARSED[table]}) WHERE review_score BETWEEN 1 AND 5"
    return PARSED[table]


def cleaned(table: str) -> str:
    keys = KEYS[table]
    rest = [c for c in COLUMNS[table] if c not in keys]
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in rest)
    return (
        f"SELECT * FROM ({staged(table)}) WHERE {not_null} "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1"
    )


CLEAN_CTES = ",\n".join(
    f"clean_{t} AS ({cleaned(t)})" for t in ["customers", "orders", "order_items", "order_payments", "order_reviews"]
)

STG_CTE = """stg_orders AS (
  SELECT o.order_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
         c.customer_city, c.customer_state, c.customer_zip_code_prefix
  FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
)"""

ORDER_VALUE_CTE = f"""order_value_cents AS (
  SELECT order_id, sum({cents('payment_value')}) AS value_cents
  FROM clean_order_payments GROUP BY order_id
)"""

RFM_CTE = f"""rfm_base AS (
  SELECT s.customer_unique_id, count(*) AS frequency,
         sum(coalesce(v.value_cents, 0)) AS monetary_cents,
         min(s.order_purchase_timestamp) AS first_order_ts,
         max(s.order_purchase_timestamp) AS last_order_ts
  FROM stg_orders s LEFT JOIN order_value_cents v ON s.order_id = v.order_id
  GROUP BY s.customer_unique_id
),
rfm_dated AS (
  SELECT b.*,
    CAST(date_diff('day', CAST(b.last_order_ts AS DATE), CAST(r.ref_ts AS DATE)) AS BIGINT) AS recency_days
  FROM rfm_base b CROSS JOIN (SELECT max(order_purchase_timestamp) AS ref_ts FROM stg_orders) r
),
rfm_scored AS (
  SELECT d.*,
    CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS LAST,
                        customer_unique_id ASC NULLS LAST) AS BIGINT) AS r_score,
    CAST(CASE WHEN frequency >= 3 THEN 3 WHEN frequency = 2 THEN 2 ELSE 1 END AS BIGINT) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary_cents ASC, customer_unique_id ASC NULLS LAST) AS BIGINT) AS m_score
  FROM rfm_dated d
),
customer_rfm AS (
  SELECT customer_unique_id, CAST(frequency AS BIGINT) AS frequency,
         {money('monetary_cents')} AS monetary,
         first_order_ts, last_order_ts, recency_days, r_score, f_score, m_score,
         CASE WHEN r_score >= 3 AND f_score >= 2 THEN 'loyal'
              WHEN r_score >= 3 AND m_score >= 3 THEN 'new_high_value'
              WHEN r_score >= 3 THEN 'recent'
              WHEN m_score >= 3 THEN 'at_risk_high_value'
              ELSE 'lapsed' END AS rfm_segment
  FROM rfm_scored
)"""

REVIEW_FEATURES_CTE = f"""customer_review_features AS (
  SELECT s.customer_unique_id, CAST(count(*) AS BIGINT) AS review_count,
    {ratio('sum(r.review_score)', 'count(*)', 2)} AS avg_review_score,
    {ratio('count(*) FILTER (WHERE r.review_score <= 2)', 'count(*)', 4)} AS low_score_ratio,
    {ratio('count(r.review_comment_message)', 'count(*)', 4)} AS comment_ratio,
    {ratio('sum(length(r.review_comment_message))', 'count(r.review_comment_message)', 1)} AS avg_comment_length
  FROM clean_order_reviews r JOIN stg_orders s ON r.order_id = s.order_id
  GROUP BY s.customer_unique_id
)"""

BASKET_CTE = f"""order_basket_cents AS (
  SELECT order_id, count(*) AS items_in_order, sum({cents('price')}) AS items_cents,
         sum({cents('freight_value')}) AS freight_cents
  FROM clean_order_items GROUP BY order_id
),
person_basket_features AS (
  SELECT s.customer_unique_id,
    {ratio('sum(b.items_in_order)', 'count(*)', 2)} AS avg_basket_size,
    {ratio('sum(b.items_cents)', 'sum(b.items_in_order) * 100', 2)} AS avg_item_price,
    {money('sum(b.freight_cents)')} AS total_freight,
    {ratio('sum(b.freight_cents)', 'sum(b.items_cents)', 4)} AS freight_to_price_ratio
  FROM order_basket_cents b JOIN stg_orders s ON b.order_id = s.order_id
  GROUP BY s.customer_unique_id
)"""


def _share(t: str) -> str:
    num = f"sum(CASE WHEN p.payment_type = '{t}' THEN {cents('p.payment_value')} ELSE 0 END)"
    return f"{ratio(num, 'sum(' + cents('p.payment_value') + ')', 4)} AS {t}_share"


PAYMENT_CTE = f"""person_payment_features AS (
  SELECT s.customer_unique_id,
    {ratio('sum(p.payment_installments)', 'count(p.payment_installments)', 2)} AS avg_installments,
    CAST(max(p.payment_installments) AS BIGINT) AS max_installments,
    {', '.join(_share(t) for t in ['credit_card', 'boleto', 'voucher', 'debit_card'])}
  FROM clean_order_payments p JOIN stg_orders s ON p.order_id = s.order_id
  GROUP BY s.customer_unique_id
)"""

# Only the persons (NULL once per side, as it matches nothing): the feature values are tested against hand-worked figures.
BASKET_PAYMENT_PERSONS_CTE = """customer_basket_payment_features AS (
  SELECT customer_unique_id FROM person_basket_features
  UNION ALL
  SELECT customer_unique_id FROM person_payment_features p
  WHERE NOT EXISTS (SELECT 1 FROM person_basket_features b WHERE b.customer_unique_id = p.customer_unique_id)
)"""

LATEST_PROFILE_CTE = """latest_profile AS (
  SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
  FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id
    ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC) = 1
)"""

CUSTOMER_360_CTE = """customer_360 AS (
  SELECT r.customer_unique_id, p.customer_city, p.customer_state, p.customer_zip_code_prefix,
    r.recency_days, r.frequency, r.monetary, r.first_order_ts, r.last_order_ts,
    r.r_score, r.f_score, r.m_score, r.rfm_segment,
    v.review_count, v.avg_review_score, v.low_score_ratio, v.comment_ratio, v.avg_comment_length,
    b.* EXCLUDE (customer_unique_id), pay.* EXCLUDE (customer_unique_id)
  FROM customer_rfm r
  LEFT JOIN latest_profile p ON r.customer_unique_id = p.customer_unique_id
  LEFT JOIN customer_review_features v ON r.customer_unique_id = v.customer_unique_id
  LEFT JOIN person_basket_features b ON r.customer_unique_id = b.customer_unique_id
  LEFT JOIN person_payment_features pay ON r.customer_unique_id = pay.customer_unique_id
)"""

ALL_MART_CTES = ",\n".join(
    [
        CLEAN_CTES,
        STG_CTE,
        ORDER_VALUE_CTE,
        RFM_CTE,
        REVIEW_FEATURES_CTE,
        BASKET_CTE,
        PAYMENT_CTE,
        BASKET_PAYMENT_PERSONS_CTE,
        LATEST_PROFILE_CTE,
        CUSTOMER_360_CTE,
    ]
)


def with_marts(select: str) -> str:
    """A full query: every cleaning and mart CTE, then ``select``."""
    return f"WITH {ALL_MART_CTES}\n{select}"
