"""Gold feature marts, built from the cleaned (silver) tables.

``stg_orders`` ties every eligible order (not canceled, unavailable or
status-less) to its person (``customer_unique_id``) and address.  All marts
group on the person:

* ``customer_rfm``: recency, frequency and monetary measures, their scores
  and an RFM segment;
* ``customer_review_features``: review count, score level and comments;
* ``customer_basket_payment_features``: basket size, prices, freight,
  installments and payment-type shares;
* ``customer_360``: all of the above plus the person's latest address.

Money is aggregated in whole cents and every rounded figure uses
:func:`custlens.functions.exact_ratio`, so results do not depend on
partitioning or summation order.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import utc_day_number
from custlens.functions.numeric import cents, exact_ratio, money_from_cents, rounded_money
from custlens.functions.scoring import frequency_score, rfm_segment
from custlens.operators.ranking import ntile_by_value
from custlens.plans.cleaning import read_clean_tables
from custlens.settings import checkpoint_dir

PERSON = "customer_unique_id"
EXCLUDED_STATUSES = ["canceled", "unavailable"]
# Payment types that get a value-share column, matched case-sensitively.
SHARE_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]

RFM_COLUMNS = [
    PERSON,
    "frequency",
    "monetary",
    "first_order_ts",
    "last_order_ts",
    "recency_days",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
]
REVIEW_COLUMNS = [
    "review_count",
    "avg_review_score",
    "low_score_ratio",
    "comment_ratio",
    "avg_comment_length",
]
BASKET_COLUMNS = ["avg_basket_size", "avg_item_price", "total_freight", "freight_to_price_ratio"]
PAYMENT_COLUMNS = ["avg_installments", "max_installments"] + [f"{t}_share" for t in SHARE_TYPES]
PROFILE_COLUMNS = ["customer_city", "customer_state", "customer_zip_code_prefix"]
CUSTOMER_360_COLUMNS = (
    [PERSON]
    + PROFILE_COLUMNS
    + [
        "recency_days",
        "frequency",
        "monetary",
        "first_order_ts",
        "last_order_ts",
        "r_score",
        "f_score",
        "m_score",
        "rfm_segment",
    ]
    + REVIEW_COLUMNS
    + BASKET_COLUMNS
    + PAYMENT_COLUMNS
    + ["feature_generated_at"]
)


def stored(df: DataFrame) -> DataFrame:
    """The rows kept in the checkpoint folder, for several readers."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def eligible_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a known customer row and a usable status."""
    status = F.col("order_status")
    kept = orders.where(status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES)).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    people = customers.select("customer_id", PERSON, *PROFILE_COLUMNS)
    return kept.join(people, "customer_id", "inner").select(
        "order_id",
        PERSON,
        "order_status",
        "order_purchase_timestamp",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    )


def order_value_cents(payments: DataFrame) -> DataFrame:
    """Per order: sum of payment values in cents (NULL when all are NULL)."""
    return payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("value_cents"))


def order_basket_cents(items: DataFrame) -> DataFrame:
    """Per order: item rows, and price and freight totals in cents."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_in_order"),
        F.sum(cents("price")).alias("items_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"),
    )


def latest_profile_of(stg: DataFrame) -> DataFrame:
    """Address of each person's newest eligible order.

    Newest means greatest purchase time, NULL times losing to any time, and
    the greatest order_id breaking ties.  A partial-then-final aggregate, so
    a person with very many orders is reduced map-side before the shuffle.
    """
    newest = F.struct(
        F.col("order_purchase_timestamp").isNotNull(),
        F.col("order_purchase_timestamp"),
        F.col("order_id"),
    )
    picked = stg.groupBy(PERSON).agg(F.max_by(F.struct(*PROFILE_COLUMNS), newest).alias("p"))
    return picked.select(PERSON, *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS])


def score_recency(persons: DataFrame) -> DataFrame:
    """Add ``r_score``, the tile of ``last_day``.

    Recency descending with NULLs last is the last order day ascending, NULLs
    last, so the tiles need not wait for the reference time.
    """
    return ntile_by_value(persons, "last_day", PERSON, 4, "r_score")


def score_monetary(persons: DataFrame) -> DataFrame:
    """Add ``m_score``, the tile of ``monetary_cents``."""
    return ntile_by_value(persons, "monetary_cents", PERSON, 4, "m_score")


def with_recency_days(scored: DataFrame) -> DataFrame:
    """Add the days from ``last_day`` to the latest one of all persons."""
    ref_day = scored.agg(F.max("last_day").alias("ref_day"))
    days = (F.col("ref_day") - F.col("last_day")).cast("long")
    return scored.crossJoin(F.broadcast(ref_day)).withColumn("recency_days", days)


# Sums per person, and the features made of them; the history of customer_360 adds up the same sums.

def review_measures() -> list[Column]:
    score, message = F.col("review_score"), F.col("review_comment_message")
    return [
        F.count(F.lit(1)).alias("review_count"),
        F.sum(score).alias("score_sum"),
        F.count_if(score <= 2).alias("low_count"),
        F.count(message).alias("comment_count"),
        F.sum(F.char_length(message)).alias("comment_chars"),
    ]


def review_features() -> list[Column]:
    return [
        F.col("review_count"),
        exact_ratio("score_sum", "review_count", 2).alias("avg_review_score"),
        exact_ratio("low_count", "review_count", 4).alias("low_score_ratio"),
        exact_ratio("comment_count", "review_count", 4).alias("comment_ratio"),
        exact_ratio("comment_chars", "comment_count", 1).alias("avg_comment_length"),
    ]


def person_reviews(reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Review features per person, of key-unique reviews of these orders; a two-order review counts twice.

    Reviews are summed per order before the join, so no comment text is moved.
    """
    per_order = reviews.groupBy("order_id").agg(*review_measures())
    joined = per_order.join(stg_orders.select("order_id", PERSON), "order_id", "inner")
    sums = [F.sum(c).alias(c) for c in per_order.columns if c != "order_id"]
    return joined.groupBy(PERSON).agg(*sums).select(PERSON, *review_features())


def basket_features() -> list[Column]:
    return [
        exact_ratio("items", "orders", 2).alias("avg_basket_size"),
        exact_ratio("items_cents", F.col("items") * 100, 2).alias("avg_item_price"),
        rounded_money("freight_cents", 2).alias("total_freight"),
        exact_ratio("freight_cents", "items_cents", 4).alias("freight_to_price_ratio"),
    ]


def payment_measures() -> list[Column]:
    value, installments = cents("payment_value"), F.col("payment_installments")
    return [
        F.sum(installments).alias("inst_sum"),
        F.count(installments).alias("inst_n"),
        F.max(installments).cast("long").alias("max_installments"),
        F.sum(value).alias("total_cents"),
        *[F.sum(F.when(F.col("payment_type") == t, value).otherwise(F.lit(0))).alias(f"{t}_cents") for t in SHARE_TYPES],
    ]


def payment_features() -> list[Column]:
    return [
        exact_ratio("inst_sum", "inst_n", 2).alias("avg_installments"),
        F.col("max_installments"),
        *[exact_ratio(f"{t}_cents", "total_cents", 4).alias(f"{t}_share") for t in SHARE_TYPES],
    ]


class Marts:
    """Lazily built marts over one set of cleaned tables.

    ``tables`` maps customers, orders, order_items, order_payments and
    order_reviews to their cleaned DataFrames.  ``generated_at`` fixes the
    build time stamped on customer_360 (the clock when omitted).

    ``share_staging`` materialises stg_orders once (a checkpoint) for the
    marts that read it: worth it when several marts are built together, as
    each would otherwise redo the orders-to-customers join.
    """

    def __init__(
        self,
        tables: dict[str, DataFrame],
        generated_at: dt.datetime | None = None,
        share_staging: bool = False,
    ):
        self.tables = tables
        self.generated_at = generated_at
        self.share_staging = share_staging

    @classmethod
    def from_raw(cls, spark: SparkSession, source_dir: str, **kwargs) -> Marts:
        return cls(read_clean_tables(spark, source_dir), **kwargs)

    # -- staging -----------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return eligible_orders(self.tables["orders"], self.tables["customers"])

    @cached_property
    def staged(self) -> DataFrame:
        """stg_orders as read by the marts; materialised when shared."""
        if not self.share_staging:
            return self.stg_orders
        return stored(self.stg_orders)

    @cached_property
    def order_value_cents(self) -> DataFrame:
        return order_value_cents(self.tables["order_payments"])

    @cached_property
    def order_value(self) -> DataFrame:
        return self.order_value_cents.select(
            "order_id", money_from_cents("value_cents").alias("order_value")
        )

    @cached_property
    def order_basket_cents(self) -> DataFrame:
        return order_basket_cents(self.tables["order_items"])

    @cached_property
    def order_basket(self) -> DataFrame:
        return self.order_basket_cents.select(
            "order_id",
            "items_in_order",
            money_from_cents("items_cents").alias("items_value"),
            money_from_cents("freight_cents").alias("freight_value"),
        )

    @cached_property
    def reference_timestamp(self) -> DataFrame:
        return self.stg_orders.agg(F.max("order_purchase_timestamp").alias("ref_ts"))

    # -- RFM ---------------------------------------------------------------
    @cached_property
    def person_orders(self) -> DataFrame:
        """Per person: order count, total value in cents, first and last order."""
        valued = self.staged.select(PERSON, "order_id", "order_purchase_timestamp").join(
            self.order_value_cents, "order_id", "left"
        )
        # order_id is unique in stg_orders (key-unique orders joined to
        # key-unique customers), so counting rows counts distinct orders.
        return valued.groupBy(PERSON).agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.coalesce(F.col("value_cents"), F.lit(0))).alias("monetary_cents"),
            F.min("order_purchase_timestamp").alias("first_order_ts"),
            F.max("order_purchase_timestamp").alias("last_order_ts"),
        )

    @cached_property
    def persons(self) -> DataFrame:
        """Every person with an eligible order."""
        return self.staged.select(PERSON).distinct()

    @cached_property
    def person_value(self) -> DataFrame:
        """Monetary value per person, without any score."""
        return self.person_orders.select(PERSON, money_from_cents("monetary_cents").alias("monetary"))

    @cached_property
    def person_value_and_recency(self) -> DataFrame:
        """Monetary value and recency per person, without any score."""
        last_day = utc_day_number("last_order_ts")
        ref_day = self.staged.agg(utc_day_number(F.max("order_purchase_timestamp")).alias("ref_day"))
        return self.person_orders.crossJoin(F.broadcast(ref_day)).select(
            PERSON,
            money_from_cents("monetary_cents").alias("monetary"),
            (F.col("ref_day") - last_day).cast("long").alias("recency_days"),
        )

    @cached_property
    def rfm_scored(self) -> DataFrame:
        """Person measures with both tile scores (materialised)."""
        persons = self.person_orders.withColumn("last_day", utc_day_number("last_order_ts"))
        return score_monetary(score_recency(stored(persons)))

    @cached_property
    def recency_quartiles(self) -> DataFrame:
        """Recency and its tile per person; reads no payments."""
        last = self.staged.groupBy(PERSON).agg(F.max("order_purchase_timestamp").alias("last_order_ts"))
        scored = score_recency(stored(last.select(PERSON, utc_day_number("last_order_ts").alias("last_day"))))
        return with_recency_days(scored).select(PERSON, "recency_days", "r_score")

    @cached_property
    def monetary_quartiles(self) -> DataFrame:
        """Monetary value and its tile per person."""
        scored = score_monetary(stored(self.person_orders.select(PERSON, "monetary_cents")))
        return scored.select(PERSON, money_from_cents("monetary_cents").alias("monetary"), "m_score")

    @cached_property
    def customer_rfm(self) -> DataFrame:
        return with_recency_days(self.rfm_scored).select(
            PERSON,
            "frequency",
            money_from_cents("monetary_cents").alias("monetary"),
            "first_order_ts",
            "last_order_ts",
            "recency_days",
            "r_score",
            frequency_score("frequency").alias("f_score"),
            "m_score",
            rfm_segment("r_score", frequency_score("frequency"), "m_score").alias("rfm_segment"),
        )

    # -- reviews -----------------------------------------------------------
    @cached_property
    def eligible_reviews(self) -> DataFrame:
        """Reviews joined to eligible orders; a two-order review counts twice."""
        return self.tables["order_reviews"].join(
            self.staged.select("order_id", PERSON), "order_id", "inner"
        )

    @cached_property
    def customer_review_features(self) -> DataFrame:
        return person_reviews(self.tables["order_reviews"], self.staged)

    # -- basket and payments ----------------------------------------------
    @cached_property
    def person_basket_features(self) -> DataFrame:
        baskets = self.order_basket_cents.join(
            self.staged.select("order_id", PERSON), "order_id", "inner"
        )
        agg = baskets.groupBy(PERSON).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items_in_order").alias("items"),
            F.sum("items_cents").alias("items_cents"),
            F.sum("freight_cents").alias("freight_cents"),
        )
        return agg.select(PERSON, *basket_features())

    @cached_property
    def eligible_payments(self) -> DataFrame:
        return self.tables["order_payments"].join(
            self.staged.select("order_id", PERSON), "order_id", "inner"
        )

    @cached_property
    def person_payment_features(self) -> DataFrame:
        return self.eligible_payments.groupBy(PERSON).agg(*payment_measures()).select(PERSON, *payment_features())

    @cached_property
    def customer_basket_payment_features(self) -> DataFrame:
        # Joining by name coalesces the key; a NULL person never matches, so it
        # can appear once per side.
        merged = self.person_basket_features.join(self.person_payment_features, PERSON, "full")
        return merged.select(PERSON, *BASKET_COLUMNS, *PAYMENT_COLUMNS)

    # -- wide table ---------------------------------------------------------
    @cached_property
    def latest_profile(self) -> DataFrame:
        return latest_profile_of(self.staged)

    def build_time(self) -> Column:
        if self.generated_at is None:
            return F.current_timestamp()
        return F.lit(self.generated_at).cast("timestamp")

    @cached_property
    def customer_360(self) -> DataFrame:
        return assemble_customer_360(
            self.customer_rfm,
            self.latest_profile,
            self.customer_review_features,
            self.customer_basket_payment_features,
            self.build_time(),
        )


def assemble_customer_360(
    rfm: DataFrame,
    profile: DataFrame,
    reviews: DataFrame,
    basket_payment: DataFrame,
    build_time: Column,
) -> DataFrame:
    """The wide table: RFM rows left-joined to the other person-level tables.

    All four inputs are keyed by person, so after the first shuffle the
    spine stays hash-partitioned on the person and later joins only move the
    right-hand sides.
    """
    wide = (
        rfm.join(profile, PERSON, "left")
        .join(reviews, PERSON, "left")
        .join(basket_payment, PERSON, "left")
        .withColumn("feature_generated_at", build_time)
    )
    return wide.select(*CUSTOMER_360_COLUMNS)


# -- jobs over raw extracts ----------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible orders with person and address."""
    return Marts.from_raw(spark, source_dir).stg_orders


def order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment total of every order that has payments."""
    return Marts.from_raw(spark, source_dir).order_value


def order_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows, price total and freight total of every order with items."""
    return Marts.from_raw(spark, source_dir).order_basket


def reference_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest purchase time among eligible orders, the anchor for recency."""
    return Marts.from_raw(spark, source_dir).reference_timestamp


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM measures, scores and segment per person."""
    return Marts.from_raw(spark, source_dir).customer_rfm


def recency_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's recency and equal-count recency tile."""
    return Marts.from_raw(spark, source_dir).recency_quartiles


def monetary_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's monetary value and equal-count monetary tile."""
    return Marts.from_raw(spark, source_dir).monetary_quartiles


def person_basket_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket size, item price and freight per person."""
    return Marts.from_raw(spark, source_dir).person_basket_features


def person_payment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments and payment-type shares per person."""
    return Marts.from_raw(spark, source_dir).person_payment_features


def customer_review_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, score level and comment behaviour per person."""
    return Marts.from_raw(spark, source_dir).customer_review_features


def customer_basket_payment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket and payment features merged per person."""
    return Marts.from_raw(spark, source_dir, share_staging=True).customer_basket_payment_features


def latest_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, state and zip prefix of each person's newest eligible order."""
    return Marts.from_raw(spark, source_dir).latest_profile


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide one-row-per-person feature table."""
    return Marts.from_raw(spark, source_dir, share_staging=True).customer_360
