"""Dashboard and analysis reports over the marts.

Every report reads the cleaned tables or the marts and is one or two
aggregations; rounded figures use exact integer arithmetic
(:func:`custlens.functions.exact_ratio`).  Approximate reports use Spark's
HyperLogLog++ and Greenwald-Khanna sketches, which merge map-side and never
gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import utc_day_number, utc_month_start
from custlens.functions.numeric import cents, exact_ratio, rounded_money
from custlens.plans.marts import PERSON, Marts

TOP_CUSTOMERS = 100
QUANTILES = [0.25, 0.5, 0.75]


def _sum_cents(c: str) -> Column:
    return F.sum(cents(c))


# -- from person-level columns, of customer_360 or of the marts that hold them -----------------------------------------------------------

def kpi_summary_of(persons: DataFrame) -> DataFrame:
    """Customers, total revenue and the unweighted mean review score."""
    return persons.agg(
        F.count_distinct(PERSON).alias("customers"),
        rounded_money(_sum_cents("monetary")).alias("total_revenue"),
        exact_ratio(_sum_cents("avg_review_score"), F.count("avg_review_score") * 100, 2).alias(
            "avg_review_score"
        ),
    )


def revenue_by_state_of(persons: DataFrame) -> DataFrame:
    """Revenue per latest state, highest first."""
    by_state = persons.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_money(_sum_cents("monetary")).alias("revenue"),
    )
    return by_state.orderBy(F.col("revenue").desc(), F.col("customer_state").asc_nulls_last())


def segment_summary_of(persons: DataFrame) -> DataFrame:
    return persons.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_money(_sum_cents("monetary")).alias("revenue"),
        exact_ratio(F.sum("recency_days"), F.count("recency_days"), 2).alias("avg_recency_days"),
        exact_ratio(F.sum("frequency"), F.count("frequency"), 2).alias("avg_frequency"),
        exact_ratio(_sum_cents("avg_review_score"), F.count("avg_review_score") * 100, 2).alias(
            "avg_review_score"
        ),
    )


def state_segment_counts_of(persons: DataFrame) -> DataFrame:
    return persons.groupBy("customer_state", "rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


def top_customers_of(persons: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` persons with the highest monetary value, ties by id.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of ``n`` rows per partition, so only the winners move.
    """
    top = (
        persons.where(F.col(PERSON).isNotNull())
        .select(PERSON, "monetary", "frequency", "rfm_segment", "customer_state")
        .orderBy(F.col("monetary").desc(), F.col(PERSON).asc())
        .limit(n)
    )
    # At most n rows remain, so a global window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("monetary").desc(), F.col(PERSON).asc()))
    return top.select(
        rank.cast("long").alias("rank"), PERSON, "monetary", "frequency", "rfm_segment", "customer_state"
    )


def review_score_by_state_of(persons: DataFrame) -> DataFrame:
    return persons.groupBy("customer_state").agg(
        F.count("avg_review_score").alias("reviewers"),
        exact_ratio(_sum_cents("avg_review_score"), F.count("avg_review_score") * 100, 2).alias(
            "avg_review_score"
        ),
    )


# -- from the cleaned tables -----------------------------------------------------

def person_identity_map_of(customers: DataFrame) -> DataFrame:
    """How many address rows, states, cities and zips each person spans."""
    return (
        customers.where(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).alias("customer_ids"),
            F.count_distinct("customer_state").alias("states"),
            F.count_distinct("customer_city").alias("cities"),
            F.count_distinct("customer_zip_code_prefix").alias("zips"),
        )
    )


def revenue_reconciliation_of(m: Marts) -> DataFrame:
    """Total monetary against total payments on eligible orders."""
    eligible = m.stg_orders.select("order_id")
    paid = (
        m.tables["order_payments"]
        .join(eligible, "order_id", "left_semi")
        .agg(_sum_cents("payment_value").alias("p"))
    )
    persons = m.person_orders.agg(F.sum("monetary_cents").alias("m"))
    both = paid.crossJoin(persons)
    return both.select(
        rounded_money("p").alias("payments_total"),
        rounded_money("m").alias("monetary_total"),
        rounded_money(F.coalesce(F.col("m"), F.lit(0)) - F.coalesce(F.col("p"), F.lit(0))).alias(
            "difference"
        ),
    )


def payment_type_summary_of(m: Marts) -> DataFrame:
    inst = F.col("payment_installments")
    return m.eligible_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        rounded_money(_sum_cents("payment_value")).alias("total_value"),
        exact_ratio(F.sum(inst), F.count(inst), 2).alias("avg_installments"),
    )


def review_score_distribution_of(m: Marts) -> DataFrame:
    per_score = m.eligible_reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_comment_message").alias("with_comment"),
    )
    # At most five score rows: the all-rows window is tiny.
    total = F.sum("reviews").over(Window.partitionBy())
    return per_score.select(
        "review_score", "reviews", "with_comment", exact_ratio("reviews", total, 4).alias("share")
    )


def monthly_revenue_of(m: Marts) -> DataFrame:
    """Per UTC month: eligible orders, revenue, active and first-time persons.

    First-time persons come from a per-person aggregate counted by month, so
    no order row is joined to its person (a person with very many orders
    would otherwise skew that join).
    """
    orders = (
        m.stg_orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(PERSON, "order_id", utc_month_start("order_purchase_timestamp").alias("month"))
        .join(m.order_value_cents, "order_id", "left")
    )
    monthly = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_money(F.sum(F.coalesce(F.col("value_cents"), F.lit(0)))).alias("revenue"),
        F.count_distinct(PERSON).alias("persons"),
    )
    firsts = (
        m.person_orders.where(F.col(PERSON).isNotNull() & F.col("first_order_ts").isNotNull())
        .groupBy(utc_month_start("first_order_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_persons"))
    )
    return monthly.join(firsts, "month", "left").select(
        "month", "orders", "revenue", "persons", F.coalesce("new_persons", F.lit(0)).alias("new_persons")
    )


def unpaid_eligible_orders_of(m: Marts) -> DataFrame:
    return m.stg_orders.join(m.tables["order_payments"], "order_id", "left_anti").select(
        "order_id", PERSON, "order_status"
    )


def orders_without_items_of(m: Marts) -> DataFrame:
    return m.stg_orders.join(m.tables["order_items"], "order_id", "left_anti").select(
        "order_id", PERSON, "order_status"
    )


def unmatched_reviews_of(m: Marts) -> DataFrame:
    """Reviews no feature uses: unknown order, or an order that is not eligible."""
    unused = m.tables["order_reviews"].select("review_id", "order_id").join(
        m.stg_orders.select("order_id"), "order_id", "left_anti"
    )
    known = m.tables["orders"]
    flagged = unused.join(
        known.select("order_id", F.lit(True).alias("known")), "order_id", "left"
    )
    return flagged.select(
        "review_id",
        "order_id",
        F.when(F.col("known"), F.lit("not_eligible")).otherwise(F.lit("no_order")).alias("reason"),
    )


def multi_order_reviews_of(m: Marts) -> DataFrame:
    reviews = m.tables["order_reviews"].select("review_id", "order_id")
    with_person = reviews.join(m.stg_orders.select("order_id", PERSON), "order_id", "left")
    per_review = with_person.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(PERSON).alias("persons"),
    )
    return per_review.where(F.col("orders") >= 2)


def delivery_performance_of(m: Marts) -> DataFrame:
    """Late deliveries per UTC purchase month and order state.

    Delivered eligible orders with both a delivery date and an estimate
    count; an order is late when its UTC delivery day is after the UTC day
    of its estimate.
    """
    dates = m.tables["orders"].select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    delivered = (
        m.stg_orders.where(
            (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        )
        .select("order_id", "customer_state", utc_month_start("order_purchase_timestamp").alias("month"))
        .join(dates, "order_id")
        .where(
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
    )
    days_late = utc_day_number("order_delivered_customer_date") - utc_day_number(
        "order_estimated_delivery_date"
    )
    per_group = delivered.groupBy("month", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(days_late > 0).alias("late_orders"),
        F.sum(F.when(days_late > 0, days_late)).alias("late_days"),
    )
    return per_group.select(
        "month",
        "customer_state",
        "delivered_orders",
        "late_orders",
        exact_ratio("late_orders", "delivered_orders", 4).alias("late_share"),
        exact_ratio("late_days", "late_orders", 2).alias("avg_days_late"),
    )


def seller_concentration_of(m: Marts, n: int = 20) -> DataFrame:
    """The ``n`` sellers with the most item revenue on eligible orders.

    Revenue is the sum of item prices; the share is of all item revenue on
    eligible orders, and the cumulative share runs down the ranking.  Seller
    totals are partial aggregates, so a seller holding a large share of item
    rows is reduced map-side.
    """
    items = m.tables["order_items"].join(m.staged.select("order_id"), "order_id", "left_semi")
    sellers = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(cents("price")).alias("revenue_cents")
    )
    total = items.agg(F.sum(cents("price")).alias("total_cents"))
    order = [F.col("revenue_cents").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    top = sellers.orderBy(*order).limit(n)
    # At most n rows remain, so the running window over them is cheap.
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "seller_id",
        "items",
        rounded_money("revenue_cents").alias("revenue"),
        exact_ratio("revenue_cents", "total_cents", 4).alias("revenue_share"),
        exact_ratio(F.sum("revenue_cents").over(running), "total_cents", 4).alias("cumulative_share"),
    )
    return ranked


# -- approximate ---------------------------------------------------------------

def approx_person_count_of(m: Marts, rsd: float = 0.005) -> DataFrame:
    return m.stg_orders.agg(F.approx_count_distinct(PERSON, rsd).alias("persons"))


def approx_persons_by_state_of(m: Marts, rsd: float = 0.01) -> DataFrame:
    return m.stg_orders.groupBy("customer_state").agg(
        F.approx_count_distinct(PERSON, rsd).alias("persons")
    )


def approx_monetary_quantiles_of(m: Marts, accuracy: int = 10_000) -> DataFrame:
    """Quartile boundaries of person monetary value (rank error 1/accuracy)."""
    monetary = F.col("monetary_cents")
    sketch = m.person_orders.agg(
        F.percentile_approx(monetary, QUANTILES, accuracy).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("c"))).alias("z")).select(
        F.col("z.q").alias("q"), (F.col("z.c").cast("double") / F.lit(100.0)).alias("monetary_at_q")
    )


# -- jobs over raw extracts ----------------------------------------------------------

def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: customers, revenue, mean review score."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return kpi_summary_of(m.person_value.join(m.customer_review_features, PERSON, "left"))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per person's latest state, highest first."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return revenue_by_state_of(m.person_value.join(m.latest_profile, PERSON, "left"))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, revenue, recency, frequency and review level per RFM segment."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return segment_summary_of(m.customer_rfm.join(m.customer_review_features, PERSON, "left"))


def state_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per state and segment."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return state_segment_counts_of(m.customer_rfm.join(m.latest_profile, PERSON, "left"))


def top_customers_by_monetary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 persons with the highest monetary value."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return top_customers_of(m.customer_rfm.join(m.latest_profile, PERSON, "left"))


def review_score_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean person-level review score per latest state."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return review_score_by_state_of(m.persons.join(m.latest_profile, PERSON, "left").join(m.customer_review_features, PERSON, "left"))


def person_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows, states, cities and zips per person."""
    return person_identity_map_of(Marts.from_raw(spark, source_dir).tables["customers"])


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total monetary versus payments on eligible orders."""
    return revenue_reconciliation_of(Marts.from_raw(spark, source_dir, share_staging=True))


def payment_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment channel mix on eligible orders."""
    return payment_type_summary_of(Marts.from_raw(spark, source_dir))


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores on eligible orders with comment counts and shares."""
    return review_score_distribution_of(Marts.from_raw(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, revenue, active and first-time persons."""
    return monthly_revenue_of(Marts.from_raw(spark, source_dir, share_staging=True))


def unpaid_eligible_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible orders with no payment row."""
    return unpaid_eligible_orders_of(Marts.from_raw(spark, source_dir))


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible orders with no item row."""
    return orders_without_items_of(Marts.from_raw(spark, source_dir))


def unmatched_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned reviews that no feature uses, with the reason."""
    return unmatched_reviews_of(Marts.from_raw(spark, source_dir))


def multi_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews covering two or more orders."""
    return multi_order_reviews_of(Marts.from_raw(spark, source_dir))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived late, per month and state."""
    return delivery_performance_of(Marts.from_raw(spark, source_dir))


def seller_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 sellers with the most item revenue, with revenue shares."""
    return seller_concentration_of(Marts.from_raw(spark, source_dir))


def approx_person_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons with an eligible order."""
    return approx_person_count_of(Marts.from_raw(spark, source_dir))


def approx_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons per order state."""
    return approx_persons_by_state_of(Marts.from_raw(spark, source_dir))


def approx_monetary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quartile boundaries of person monetary value."""
    return approx_monetary_quantiles_of(Marts.from_raw(spark, source_dir))
