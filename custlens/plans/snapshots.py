"""The history of customer_360: one snapshot for each month with eligible orders.

A snapshot holds what was known by the end of its build date, the last day of a
UTC month.  All snapshots are built together: orders, payments, items and
reviews are summed per person and month, running totals per person give the
state after each month that changed it, and a state is repeated for every build
date until the next change.  A person with very many orders is one short run of
months by then.

The stored history is partitioned by build date, so one date can be added or
repeated alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date, utc_day_number
from custlens.functions.numeric import money_from_cents
from custlens.functions.scoring import frequency_score, rfm_segment
from custlens.operators.ranking import ntile_by_value
from custlens.plans.marts import (
    BASKET_COLUMNS,
    CUSTOMER_360_COLUMNS,
    PAYMENT_COLUMNS,
    PERSON,
    PROFILE_COLUMNS,
    REVIEW_COLUMNS,
    RFM_COLUMNS,
    SHARE_TYPES,
    Marts,
    basket_features,
    payment_features,
    payment_measures,
    review_features,
    review_measures,
    stored,
)
from custlens.settings import lake_root
from custlens.sources.lake import layer_path, write_snapshot

BUILD_DATE = "build_date"
SNAPSHOT_COLUMNS = [BUILD_DATE] + [c for c in CUSTOMER_360_COLUMNS if c != "feature_generated_at"]

_ORDER_SUMS = ["frequency", "monetary_cents"]
_REVIEW_SUMS = ["review_count", "score_sum", "low_count", "comment_count", "comment_chars"]
_BASKET_SUMS = ["orders", "items", "items_cents", "freight_cents"]
_PAYMENT_SUMS = ["inst_sum", "inst_n", "total_cents", *[f"{t}_cents" for t in SHARE_TYPES]]


def build_dates(m: Marts) -> list[dt.date]:
    """The last day of every UTC month in which an eligible order was purchased; one row a month."""
    day = F.last_day(utc_date("order_purchase_timestamp")).alias(BUILD_DATE)
    return sorted(row[0] for row in m.staged.select(day).dropna().distinct().collect())


def _month_of(ts: Column) -> Column:
    """The build date that first covers a time, whether or not that month has one."""
    return F.last_day(utc_date(ts))


def _order_changes(m: Marts, wide: bool) -> DataFrame:
    """What each person's orders of one month add, with their items and payments."""
    orders = m.staged.where("order_purchase_timestamp is not null")
    facts = orders.join(m.order_value_cents, "order_id", "left")
    bought = F.col("order_purchase_timestamp")
    added = [
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("value_cents", F.lit(0.0))).alias("monetary_cents"),
        F.min(bought).alias("first_order_ts"),
        F.max(bought).alias("last_order_ts"),
    ]
    if wide:
        payments = m.tables["order_payments"].groupBy("order_id").agg(*payment_measures())
        facts = facts.join(m.order_basket_cents, "order_id", "left").join(payments, "order_id", "left")
        added += [
            F.max(F.struct(bought, "order_id", F.struct(*PROFILE_COLUMNS).alias("profile"))).alias("newest"),
            F.count("items_in_order").alias("orders"),
            F.sum("items_in_order").alias("items"),
            *[F.sum(c).alias(c) for c in ("items_cents", "freight_cents", *_PAYMENT_SUMS)],
            F.max("max_installments").alias("max_installments"),
        ]
    return facts.groupBy(PERSON, _month_of(bought).alias("month")).agg(*added)


def _review_changes(m: Marts) -> DataFrame:
    """What reviews add, in the month by which both the order and the review are known."""
    orders = m.staged.select("order_id", PERSON, "order_purchase_timestamp").where("order_purchase_timestamp is not null")
    reviews = m.tables["order_reviews"].where("review_creation_date is not null").join(orders, "order_id")
    known = F.greatest("order_purchase_timestamp", "review_creation_date")
    return reviews.groupBy(PERSON, _month_of(known).alias("month")).agg(*review_measures())


def _states(m: Marts, wide: bool) -> DataFrame:
    """Each person's sums after every month that changed them, and the month of the next change."""
    changes = _order_changes(m, wide)
    if wide:
        changes = changes.join(_review_changes(m).withColumnRenamed(PERSON, "reviewer").withColumnRenamed("month", "reviewed"), F.col(PERSON).eqNullSafe(F.col("reviewer")) & (F.col("month") == F.col("reviewed")), "full")
        changes = changes.withColumn(PERSON, F.when(F.col("month").isNull(), F.col("reviewer")).otherwise(F.col(PERSON)))
        changes = changes.withColumn("month", F.coalesce("month", "reviewed")).drop("reviewer", "reviewed")
    months = Window.partitionBy(PERSON).orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    sums = _ORDER_SUMS + (_REVIEW_SUMS + _BASKET_SUMS + _PAYMENT_SUMS if wide else [])
    state = {c: F.sum(c).over(so_far) for c in sums}
    state["first_order_ts"] = F.min("first_order_ts").over(so_far)
    for c in ["last_order_ts"] + (["newest", "max_installments"] if wide else []):
        state[c] = F.max(c).over(so_far)
    return changes.withColumns({**state, "until": F.lead("month").over(months)})


def _state_features(states: DataFrame, wide: bool) -> DataFrame:
    """The features that follow from a person's sums alone, whatever the build date."""
    columns = [
        PERSON,
        "month",
        "until",
        "frequency",
        "first_order_ts",
        "last_order_ts",
        "monetary_cents",
        utc_day_number("last_order_ts").alias("last_day"),
        money_from_cents("monetary_cents").alias("monetary"),
        frequency_score("frequency").alias("f_score"),
    ]
    if not wide:
        return states.select(*columns)
    profile = [F.col(f"newest.profile.{c}").alias(c) for c in PROFILE_COLUMNS]
    rows = states.select(*columns, *profile, *review_features(), *basket_features(), *payment_features())
    # As in customer_360, orders without a person have no other features.
    return rows.withColumns({c: F.when(F.col(PERSON).isNotNull(), F.col(c)) for c in PROFILE_COLUMNS + REVIEW_COLUMNS + BASKET_COLUMNS + PAYMENT_COLUMNS})


def snapshots_of(m: Marts, dates: list[dt.date] | None = None, wide: bool = True) -> DataFrame:
    """The snapshots of the given build dates (all by default), one row per date and person.

    Without ``wide`` only the RFM columns are built, from orders and payments.
    """
    every = build_dates(m)
    dates = every if dates is None else sorted(set(dates) & set(every))
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    covered = F.filter(days, lambda d: (d >= F.col("month")) & (F.col("until").isNull() | (d < F.col("until"))))
    # Stored before a state is repeated for its build dates, so that features are computed once a state.
    states = stored(_state_features(_states(m, wide), wide))
    rows = states.withColumn(BUILD_DATE, F.explode(covered)).drop("month", "until")
    ranked = ntile_by_value(rows, "last_day", PERSON, 4, "r_score", within=BUILD_DATE)
    ranked = ntile_by_value(ranked, "monetary_cents", PERSON, 4, "m_score", within=BUILD_DATE)
    # One row per build date.
    latest = rows.groupBy(BUILD_DATE).agg(F.max("last_day").alias("ref_day"))
    ranked = ranked.join(F.broadcast(latest), BUILD_DATE).withColumns(
        {
            "recency_days": (F.col("ref_day") - F.col("last_day")).cast("long"),
            "rfm_segment": rfm_segment("r_score", F.col("f_score"), "m_score"),
        }
    )
    return ranked.select(*SNAPSHOT_COLUMNS) if wide else ranked.select(BUILD_DATE, *RFM_COLUMNS)


# -- the stored history ---------------------------------------------------------

def store_snapshots(snapshots: DataFrame, root: str) -> str:
    """Write build dates into the history, each replacing its own earlier version only."""
    return write_snapshot(snapshots, root, "gold", "customer_360_snapshots", partition_by=BUILD_DATE)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, "gold", "customer_360_snapshots")).select(*SNAPSHOT_COLUMNS)


def features_as_of(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The newest stored snapshot not after ``day``; no rows if there is none."""
    stored = read_snapshots(spark, root)
    newest = stored.where(F.col(BUILD_DATE) <= F.lit(day)).agg(F.max(BUILD_DATE)).first()[0]
    return stored.where(F.col(BUILD_DATE) == F.lit(newest).cast("date"))


def customer_360_snapshots(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole history of customer_360, stored by build date and read back."""
    root = output_root or lake_root(spark)
    store_snapshots(snapshots_of(Marts.from_raw(spark, source_dir, share_staging=True)), root)
    return read_snapshots(spark, root)
