"""Column functions and the distributed tile operator on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.functions import (
    exact_ratio,
    frequency_score,
    lenient_decimal,
    lenient_integer,
    lenient_timestamp,
    rfm_segment,
    trim_to_null,
    utc_day_number,
)
from custlens.functions.numeric import cents, rounded_money
from custlens.operators import exact_ntile, first_per_key, ntile_by_value


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_trim_only_strips_spaces(spark):
    rows = one_col(spark, ["  a ", "\ta\t", " a", "   ", "", None]).select(trim_to_null("v").alias("t")).collect()
    assert [r.t for r in rows] == ["a", "\ta\t", " a", None, None, None]


def test_lenient_integer(spark):
    values = ["2", "2.0", "-3", "+4", "x", "2,0", "1e3", ".5", "2.", " 7", None, "99999999999"]
    got = [r.i for r in one_col(spark, values).select(lenient_integer("v").alias("i")).collect()]
    assert got == [2, 2, -3, 4, None, None, None, None, None, None, None, None]


def test_lenient_decimal(spark):
    values = ["129.90", "129,90", "-5.00", "1.234,56", "abc", "0.00", None]
    got = [r.d for r in one_col(spark, values).select(lenient_decimal("v").alias("d")).collect()]
    assert got == [129.9, None, -5.0, None, None, 0.0, None]


def test_lenient_timestamp(spark):
    values = [
        "2022-03-04 10:11:12",
        "2022-03-04T10:11:12",
        "2022-03-04 10:11:12.123456",
        "2022-03-04",
        "n/a",
        "31/12/2022 10:00",
        "2022-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2022-13-01",
        None,
    ]
    got = [r.t for r in one_col(spark, values).select(lenient_timestamp("v").alias("t")).collect()]
    utc = dt.timezone.utc
    expected = [
        dt.datetime(2022, 3, 4, 10, 11, 12, tzinfo=utc),
        dt.datetime(2022, 3, 4, 10, 11, 12, tzinfo=utc),
        dt.datetime(2022, 3, 4, 10, 11, 12, 123456, tzinfo=utc),
        dt.datetime(2022, 3, 4, tzinfo=utc),
    ] + [None] * 7
    assert [t.astimezone(utc) if t else None for t in got] == expected


@pytest.mark.parametrize(
    "n,d,s,expected",
    [
        (1005, 200, 2, 5.03),  # 5.025 exactly: half away from zero
        (-1005, 200, 2, -5.03),
        (1005, -200, 2, -5.03),
        (1, 3, 4, 0.3333),
        (2, 3, 4, 0.6667),
        (5, 0, 2, None),
        (None, 3, 2, None),
        (10**13, 3, 2, 3333333333333.33),  # exact while the scaled quotient stays below 2**53
    ],
)
def test_exact_ratio(spark, n, d, s, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    got = df.select(exact_ratio("n", "d", s).alias("r")).first().r
    assert got == expected


def test_utc_day_number_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 29, 23, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(utc_day_number("t").alias("d")).first().d == (dt.date(2018, 6, 29) - dt.date(1970, 1, 1)).days


def test_scoring_rules(spark):
    df = spark.createDataFrame(
        [(4, 2, 1), (3, 1, 3), (3, 1, 1), (2, 3, 4), (1, 3, 2)], "r int, f int, m int"
    )
    got = [r.s for r in df.select(rfm_segment("r", "f", "m").alias("s")).collect()]
    assert got == ["loyal", "new_high_value", "recent", "at_risk_high_value", "lapsed"]
    freq = spark.createDataFrame([(1,), (2,), (3,), (9,)], "f int")
    assert [r.x for r in freq.select(frequency_score("f").alias("x")).collect()] == [1, 2, 3, 3]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 13, 100, 257])
def test_exact_ntile_matches_builtin(spark, n):
    # Many ties on the value, NULL values and a NULL id; the id breaks ties.
    rows = [(f"p{i:04d}" if i != 3 else None, (i * 7) % 5 if i % 6 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last()]
    ours = exact_ntile(df, order, 4, "tile").select("id", "tile")
    builtin = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("tile"))
    assert sorted(ours.collect(), key=str) == sorted(builtin.collect(), key=str)


@pytest.mark.parametrize("n", [0, 3, 101])
@pytest.mark.parametrize("values", [1, 1000])
def test_tiles_by_value_match_builtin(spark, n, values):
    rows = [(f"p{i:04d}" if i != 3 else None, "ab"[i % 7 % 2], float(i * 7 % values) if i % 6 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(5)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    for within in (None, "g"):
        ours = ntile_by_value(df, "v", "id", 4, "tile", within).select("id", "tile")
        builtin = df.select("id", F.ntile(4).over(Window.partitionBy(*[within] if within else []).orderBy(*order)).alias("tile"))
        assert sorted(ours.collect(), key=str) == sorted(builtin.collect(), key=str)


def test_first_per_key_prefers_values_then_nulls_last(spark):
    rows = [("k1", "b", 2), ("k1", "a", None), ("k1", "a", 1), ("k2", None, 5), ("k2", "z", 9), ("k3", "x", 1), ("k3", "x", 1)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["s", "n"]).collect())
    assert got == [("k1", "a", 1), ("k2", "z", 9), ("k3", "x", 1)]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_a_line_break_at_the_end_makes_text_unparseable(spark, end):
    row = one_col(spark, ["5" + end]).select(lenient_integer("v"), lenient_decimal("v")).first()
    times = one_col(spark, ["2018-01-01" + end, "2018-01-01 10:00:00" + end, "2018-01-01 10:00:60"])
    assert tuple(row) == (None, None)
    assert [r[0] for r in times.select(lenient_timestamp("v")).collect()] == [None] * 3


def test_very_large_amounts_are_summed(spark):
    summed = lambda *texts: one_col(spark, list(texts)).select(cents(lenient_decimal("v")).alias("c")).agg({"c": "sum"}).first()[0]
    assert summed("1" + "0" * 20, "0.25") == 1e22
    assert math.isclose(summed("9" * 60, "0.25"), 1e62, rel_tol=1e-12)


@pytest.mark.parametrize("digits", [10, 16, 21, 30, 35, 60, 300])
def test_ratios_of_any_size(spark, digits):
    amount = float("7" * digits)
    df = spark.createDataFrame([(amount, 3, -amount)], "n double, d long, m double")
    ratio, share, back, rounded = df.select(exact_ratio("n", "d", 2), exact_ratio("n", "m", 4), exact_ratio("d", "n", 4), rounded_money("n")).first()
    assert math.isclose(ratio, amount / 3, rel_tol=1e-11) and math.isclose(rounded, amount / 100, rel_tol=1e-11)
    assert (share, back) == (-1.0, 0.0)


def test_exact_ratio_is_the_same_on_both_sides_of_64_bits(spark):
    edge = 10**14
    pairs = [(sign * n, d) for sign in (1, -1) for n in (edge - 1, edge, edge + 1, 5) for d in (8, 3 * 10**7, 10**18 - 1, 10**18, 10**18 + 1)]
    got = spark.createDataFrame(pairs, "n long, d long").select("n", "d", exact_ratio("n", "d", 4).alias("r")).collect()
    for n, d, r in got:
        assert r == (1 if n > 0 else -1) * ((2 * abs(n) * 10**4 + d) // (2 * d)) / 10**4, (n, d)
