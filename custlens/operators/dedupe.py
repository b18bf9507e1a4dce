"""Keeping one row per key with a repeatable winner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    return df.dropna(subset=keys)


def winner_order(columns: list[str]) -> list[Column]:
    """Ascending on each column, NULLs last (text by code point)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first when ordered by ``order`` ascending, NULLs last.

    Planned as a filtered ``row_number`` so Spark adds a partial group limit
    before the shuffle: each map task forwards at most one row per key, so a
    key repeated many times costs no more network than a unique one.
    """
    rank = "__key_rank"
    w = Window.partitionBy(*keys).orderBy(*winner_order(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
