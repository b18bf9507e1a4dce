"""DuckDB reference SQL for the five cleaners (see sql_parts)."""

from custlens.plans.sql_parts import cleaned

CLEAN_CUSTOMERS_SQL = cleaned("customers")
CLEAN_ORDERS_SQL = cleaned("orders")
CLEAN_ORDER_ITEMS_SQL = cleaned("order_items")
CLEAN_ORDER_PAYMENTS_SQL = cleaned("order_payments")
CLEAN_ORDER_REVIEWS_SQL = cleaned("order_reviews")
