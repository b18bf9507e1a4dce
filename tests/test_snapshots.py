"""The history of customer_360 against tables cut off at a day, and the reports made from it."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date
from custlens.operators.ranking import exact_ntile, running_totals
from custlens.plans.behaviour import DRIFT_FEATURES, feature_drift_of, segment_migration_of
from custlens.plans.cleaning import read_clean_tables
from custlens.plans.marts import Marts
from custlens.plans.snapshots import BUILD_DATE, build_dates, features_as_of, read_snapshots, snapshots_of, store_snapshots


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def known_by(tables, day: dt.date) -> dict:
    """The cleaned tables as far as they were known at the end of a day."""
    orders = tables["orders"].where(utc_date("order_purchase_timestamp") <= F.lit(day))
    reviews = tables["order_reviews"].where(utc_date("review_creation_date") <= F.lit(day))
    return {**{t: tables[t] for t in ("customers", "order_items", "order_payments")}, "orders": orders, "order_reviews": reviews}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def history(request, spark):
    tables = read_clean_tables(spark, request.getfixturevalue(request.param))
    marts = Marts(tables, share_staging=True)
    return tables, marts, snapshots_of(marts).checkpoint()


def test_each_snapshot_equals_a_build_from_what_was_known(spark, history):
    tables, marts, found = history
    dates = build_dates(marts)
    assert len(dates) > 10 and found.select(BUILD_DATE).distinct().count() == len(dates)
    for day in (dates[0], dates[len(dates) // 2], dates[-1]):
        expected = Marts(known_by(tables, day), share_staging=True).customer_360.drop("feature_generated_at")
        assert same(found.where(F.col(BUILD_DATE) == F.lit(day)).drop(BUILD_DATE), expected), day


def test_narrow_snapshots_have_the_same_scores(spark, history):
    _, marts, found = history
    narrow = snapshots_of(marts, wide=False)
    assert same(narrow, found.select(narrow.columns))


def test_one_date_is_stored_alone(spark, history, scratch):
    _, marts, found = history
    root, dates = tempfile.mkdtemp(dir=scratch), build_dates(marts)
    store_snapshots(snapshots_of(marts, dates[2:4]), root)
    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{root}/gold/customer_360_snapshots/*/*.parquet")}
    before = files()
    store_snapshots(snapshots_of(marts, [dates[5]]), root)
    store_snapshots(snapshots_of(marts, [dates[5]]), root)
    assert before.items() <= files().items()
    assert same(read_snapshots(spark, root), found.where(F.col(BUILD_DATE).isin(dates[2:4] + [dates[5]])))
    as_of = lambda day: {r[0] for r in features_as_of(spark, root, day).select(BUILD_DATE).distinct().collect()}
    assert as_of(dates[4]) == {dates[3]} == as_of(dates[3])
    assert as_of(dates[5] + dt.timedelta(1)) == {dates[5]} and as_of(dates[1]) == set()


def test_moves_between_segments(spark):
    a, b, c = (dt.date(2020, m, 28) for m in (1, 2, 3))
    rows = [(a, "x", "recent"), (b, "x", "lapsed"), (c, "x", "lapsed"), (b, "y", "recent"), (c, "y", "loyal"), (a, "z", "loyal"), (c, "z", "loyal"), (a, None, "loyal")]
    moves = segment_migration_of(spark.createDataFrame(rows, "build_date date, customer_unique_id string, rfm_segment string"))
    assert {tuple(r) for r in moves.collect()} == {
        (a, None, "recent", 1), (a, None, "loyal", 1), (b, "recent", "lapsed", 1), (b, None, "recent", 1),
        (c, "lapsed", "lapsed", 1), (c, "recent", "loyal", 1), (c, None, "loyal", 1),
    }


def test_drift_of_hand_worked_distributions(spark):
    a, b, c = (dt.date(2020, m, 28) for m in (1, 2, 3))
    rows = [(a, 1.0, 1), (a, 2.0, 1), (a, 3.0, 1), (b, 2.0, 1), (b, 3.0, None), (b, 4.0, None), (c, 9.0, None)]
    drift = feature_drift_of(spark.createDataFrame(rows, "build_date date, x double, y int"), ["x", "y"])
    # At 1, a third of the first rows lies below; from 3 on, a third of the second ones is still to come.
    assert {tuple(r) for r in drift.collect()} == {(b, "x", 0.0, 0.3333), (c, "x", 0.0, 1.0), (b, "y", 0.6667, 0.0), (c, "y", 1.0, None)}


def test_drift_watches_eighteen_features_and_ignores_size(spark, history):
    _, _, found = history
    assert len(DRIFT_FEATURES) == 18
    drift = feature_drift_of(found).where("distance is not null")
    twice = feature_drift_of(found.union(found.where(F.month(BUILD_DATE) % 2 == 0))).where("distance is not null")
    assert same(drift, twice) and drift.where("distance not between 0 and 1").isEmpty()


def test_tiles_and_totals_within_groups_match_windows(spark):
    rng = random.Random(8)
    rows = [(rng.choice("abc"), k, rng.randint(-5, 9)) for k in rng.sample(range(10_000), 700)] + [("d", 1, 1)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(5)
    tiles = exact_ntile(df, [F.col("v"), F.col("k")], 4, "tile", within="g")
    assert same(tiles.select("g", "k", "tile"), df.select("g", "k", F.ntile(4).over(Window.partitionBy("g").orderBy("v", "k")).cast("long").alias("tile")))
    sums = F.sum("v").over(Window.partitionBy("g").orderBy("k"))
    assert same(running_totals(df, ["g"], "k", ["v"]), df.select("g", "k", sums.alias("v")))
