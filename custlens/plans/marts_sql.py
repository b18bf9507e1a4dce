"""DuckDB reference SQL for the staging and feature marts (see sql_parts)."""

from custlens.plans.sql_parts import money, with_marts

STG_ORDERS_SQL = with_marts("SELECT * FROM stg_orders")

ORDER_VALUE_SQL = with_marts(
    f"SELECT order_id, {money('value_cents')} AS order_value FROM order_value_cents"
)

ORDER_BASKET_SQL = with_marts(
    "SELECT order_id, CAST(items_in_order AS BIGINT) AS items_in_order, "
    f"{money('items_cents')} AS items_value, {money('freight_cents')} AS freight_value "
    "FROM order_basket_cents"
)

REFERENCE_TIMESTAMP_SQL = with_marts(
    "SELECT max(order_purchase_timestamp) AS ref_ts FROM stg_orders"
)

CUSTOMER_RFM_SQL = with_marts("SELECT * FROM customer_rfm")

RECENCY_QUARTILES_SQL = with_marts(
    "SELECT customer_unique_id, recency_days, r_score FROM customer_rfm"
)

MONETARY_QUARTILES_SQL = with_marts(
    "SELECT customer_unique_id, monetary, m_score FROM customer_rfm"
)

PERSON_BASKET_FEATURES_SQL = with_marts("SELECT * FROM person_basket_features")

PERSON_PAYMENT_FEATURES_SQL = with_marts("SELECT * FROM person_payment_features")

CUSTOMER_REVIEW_FEATURES_SQL = with_marts("SELECT * FROM customer_review_features")

LATEST_PROFILE_SQL = with_marts("SELECT * FROM latest_profile")

# customer_360 without its build-time column, which is the clock by default.
CUSTOMER_360_FEATURES_SQL = with_marts("SELECT * FROM customer_360")

