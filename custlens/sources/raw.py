"""Raw marketplace extracts.

Five extracts arrive as text: customers, orders, order items, payments and
reviews.  They are always read with an explicit all-text schema so a stray
number or date in a file never changes a column's type.  Extracts may be
Parquet (``raw_<table>.parquet``) or headed CSV in the export format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of each raw extract, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ],
    "order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ],
    "order_reviews": [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
}

TABLE_NAMES: list[str] = list(RAW_COLUMNS)

# CSV dialect of the exports: header row, '"' as quote and escape, line
# breaks allowed inside quoted values.
# Surrounding whitespace is data (tabs and no-break spaces survive cleaning),
# so the CSV reader and writer must not strip it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of a raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def raw_path(source_dir: str, table: str) -> str:
    """Location of a raw Parquet extract under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/raw_{table}.parquet"


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw Parquet extract, columns as text."""
    return spark.read.schema(raw_schema(table)).parquet(raw_path(source_dir, table))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All five raw Parquet extracts, keyed by table name."""
    return {t: read_raw_table(spark, source_dir, t) for t in TABLE_NAMES}


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Headed CSV export of one table, every column as text.

    ``multiline`` allows quoted line breaks (needed for review comments); it
    makes each file one split, so leave it off for tables without free text
    when files are large.
    """
    options = dict(CSV_OPTIONS, multiLine="true" if multiline else "false")
    return spark.read.options(**options).schema(raw_schema(table)).csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV in the export dialect; NULL is an empty field.

    Empty strings are quoted so they stay distinct from NULL.
    """
    (
        df.write.mode("overwrite")
        .options(
            header="true",
            quote='"',
            escape='"',
            emptyValue='""',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
