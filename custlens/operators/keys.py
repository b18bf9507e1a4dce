"""Composite-key expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_struct(keys: list[str]) -> Column:
    """The key columns as one struct; a NULL part still gives a value."""
    return F.struct(*[F.col(k) for k in keys])


def any_null(keys: list[str]) -> Column:
    """True when any key column is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def key_json(keys: list[str]) -> Column:
    """The key as a compact JSON object in key order, NULL parts kept."""
    return F.to_json(key_struct(keys), {"ignoreNullFields": "false"})


#: Positions of the bitmap that sorts out rows without a match; it takes 16 MB at most.
_POSITIONS = 1 << 27


def _with_possible_match(df: DataFrame, keys: DataFrame, key: str, output: str) -> DataFrame:
    """Add ``output``: false if the row's ``key`` is certainly not in ``keys``.

    Each key of ``keys`` marks a bit chosen by its hash, and the bitmap is broadcast.
    """
    position = lambda: F.pmod(F.xxhash64(key), F.lit(_POSITIONS)) + 1
    marks = keys.select(position().alias("at")).groupBy(F.bitmap_bucket_number("at").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("__bits"))
    placed = df.withColumns({"__bucket": F.bitmap_bucket_number(position()), "__bit": F.bitmap_bit_position(position())})
    byte = F.conv(F.hex(F.substring("__bits", (F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(marks), "__bucket", "left").withColumn(output, F.coalesce(marked, F.lit(False))).select(*df.columns, output)


def rows_with(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``; few others are moved.  ``keys`` is read twice, so store it."""
    rows = _with_possible_match(df, keys, key, "__maybe").where("__maybe").drop("__maybe")
    return rows.join(keys, key, "left_semi").select(*df.columns)


def rows_without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``, NULL included; few of them are moved.  Store ``keys`` and ``df``."""
    rows = _with_possible_match(df, keys, key, "__maybe")
    others = rows.where("__maybe").join(keys, key, "left_anti")
    return rows.where("not __maybe").select(*df.columns).unionByName(others.select(*df.columns))


def with_possible_repeat(df: DataFrame, keys: list[str], output: str) -> DataFrame:
    """Add ``output``: false if certainly no other row has the same ``keys``.

    Only hashes of the keys are moved.  ``df`` is read twice.
    """
    code = "__code"
    hashed = df.withColumn(code, F.xxhash64(*keys))
    repeated = hashed.groupBy(code).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(code)
    return _with_possible_match(hashed, repeated, code, output).drop(code)
