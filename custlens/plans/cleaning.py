"""Cleaning raw extracts into key-unique tables.

Each table goes through the same steps, in this order:

1. trim every column (only U+0020 spaces), blank -> NULL;
2. case-normalise and cast its typed columns leniently (bad text -> NULL);
3. apply its row rule (reviews keep scores 1 to 5 only);
4. drop rows with a NULL key part;
5. keep one row per key: the first by the remaining columns ascending,
   NULLs last.

Because the row rule and casts run before the dedupe, an invalid row never
displaces a valid one, and a key that fails its cast removes the row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.text import (
    lenient_decimal,
    lenient_integer,
    lenient_timestamp,
    trim_to_null,
)
from custlens.operators.dedupe import drop_null_keys, first_per_key
from custlens.operators.keys import with_possible_repeat
from custlens.sources.raw import RAW_COLUMNS, TABLE_NAMES, read_raw_table

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def trim_all(df: DataFrame) -> DataFrame:
    """Trim every string column in one projection; empty -> NULL."""
    strings = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({c: trim_to_null(c) for c in strings})


def _parse_customers(df: DataFrame) -> DataFrame:
    return trim_all(df).withColumns(
        {
            "customer_city": F.lower("customer_city"),
            "customer_state": F.upper("customer_state"),
        }
    )


def _parse_orders(df: DataFrame) -> DataFrame:
    df = trim_all(df)
    casts = {c: lenient_timestamp(c) for c in ORDER_TIMESTAMPS}
    casts["order_status"] = F.lower("order_status")
    return df.withColumns(casts)


def _parse_items(df: DataFrame) -> DataFrame:
    return trim_all(df).withColumns(
        {
            "order_item_id": lenient_integer("order_item_id"),
            "shipping_limit_date": lenient_timestamp("shipping_limit_date"),
            "price": lenient_decimal("price"),
            "freight_value": lenient_decimal("freight_value"),
        }
    )


def _parse_payments(df: DataFrame) -> DataFrame:
    return trim_all(df).withColumns(
        {
            "payment_sequential": lenient_integer("payment_sequential"),
            "payment_installments": lenient_integer("payment_installments"),
            "payment_value": lenient_decimal("payment_value"),
        }
    )


def _parse_reviews(df: DataFrame) -> DataFrame:
    return trim_all(df).withColumns(
        {
            "review_score": lenient_integer("review_score"),
            "review_creation_date": lenient_timestamp("review_creation_date"),
            "review_answer_timestamp": lenient_timestamp("review_answer_timestamp"),
        }
    )


def valid_review_score() -> Column:
    """Scores 1 to 5 inclusive; NULL fails."""
    return F.coalesce(F.col("review_score").between(1, 5), F.lit(False))


@dataclass(frozen=True)
class CleaningSpec:
    """How one raw extract becomes a key-unique table."""

    table: str
    keys: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    row_rule: Callable[[], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return RAW_COLUMNS[self.table]

    @property
    def tie_order(self) -> list[str]:
        """Non-key columns in schema order: they decide which repeat wins."""
        return [c for c in self.columns if c not in self.keys]

    def parsed(self, raw: DataFrame) -> DataFrame:
        """Trimmed and cast rows, before any row is dropped."""
        return self.parse(raw.select(*self.columns))

    def staged(self, raw: DataFrame) -> DataFrame:
        """Parsed rows that pass the row rule, NULL keys still present."""
        df = self.parsed(raw)
        return df.where(self.row_rule()) if self.row_rule is not None else df

    def clean(self, raw: DataFrame) -> DataFrame:
        df = drop_null_keys(self.staged(raw), list(self.keys))
        return first_per_key(df, list(self.keys), self.tie_order)

    def clean_in_place(self, raw: DataFrame) -> DataFrame:
        """The rows of ``clean``, moving only those whose key may repeat.

        For tables that are written or read whole: ``raw`` is read several times,
        but rows with a key of their own are neither shuffled nor sorted.
        """
        whole, repeats = "__raw", "__repeats"
        rows = self.parse(raw.select(*self.columns, F.struct(*self.columns).alias(whole)))
        rows = rows.where(self.row_rule()) if self.row_rule is not None else rows
        keyed = drop_null_keys(rows, list(self.keys)).select(whole, *self.keys)
        marked = with_possible_repeat(keyed, list(self.keys), repeats).select(f"{whole}.*", repeats)
        return self.staged(marked.where(~F.col(repeats))).unionByName(self.clean(marked.where(repeats)))


SPECS: dict[str, CleaningSpec] = {
    "customers": CleaningSpec("customers", ("customer_id",), _parse_customers),
    "orders": CleaningSpec("orders", ("order_id",), _parse_orders),
    "order_items": CleaningSpec("order_items", ("order_id", "order_item_id"), _parse_items),
    "order_payments": CleaningSpec(
        "order_payments", ("order_id", "payment_sequential"), _parse_payments
    ),
    "order_reviews": CleaningSpec(
        "order_reviews", ("review_id", "order_id"), _parse_reviews, valid_review_score
    ),
}

KEYS: dict[str, list[str]] = {t: list(s.keys) for t, s in SPECS.items()}


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    return SPECS[table].clean(raw)


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every raw table given, keyed by table name."""
    return {t: SPECS[t].clean(df) for t, df in raw.items()}


class CleanTables(Mapping):
    """Cleaned tables by name, each opened when it is first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._source_dir, self._open = spark, source_dir, {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._open:
            self._open[table] = SPECS[table].clean(read_raw_table(self._spark, self._source_dir, table))
        return self._open[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def read_clean_tables(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    return CleanTables(spark, source_dir)


def _clean_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return SPECS[table].clean(read_raw_table(spark, source_dir, table))

    return job


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned address row per customer_id."""
    return _clean_job("customers")(spark, source_dir)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned order per order_id, status lower-cased, times parsed."""
    return _clean_job("orders")(spark, source_dir)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned item per (order_id, order_item_id)."""
    return _clean_job("order_items")(spark, source_dir)


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned payment per (order_id, payment_sequential)."""
    return _clean_job("order_payments")(spark, source_dir)


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned review per (review_id, order_id), scores 1 to 5 only."""
    return _clean_job("order_reviews")(spark, source_dir)
