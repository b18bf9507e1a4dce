"""How persons behave over time: labels for churn models, retention, drift and complaints.

Persons and days are summed before anything is compared, so a person with very
many orders takes no more room than the days or months of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date, utc_month_start
from custlens.functions.numeric import exact_ratio, rounded_money
from custlens.operators.ranking import running_totals
from custlens.plans.marts import PERSON, Marts
from custlens.plans.snapshots import BUILD_DATE, SNAPSHOT_COLUMNS, build_dates, snapshots_of

#: Churn labels look so many days ahead.
HORIZON_DAYS = 90
#: Features whose distribution is watched.
DRIFT_FEATURES = [
    c
    for c in SNAPSHOT_COLUMNS
    if c not in (BUILD_DATE, PERSON, "first_order_ts", "last_order_ts", "r_score", "f_score", "m_score", "rfm_segment")
    and not c.startswith("customer_")
]


def _person_spending(m: Marts, period: Column | None = None, name: str = "day") -> DataFrame:
    """Orders and their value per known person and UTC day, or another ``period``."""
    known = m.staged.where(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    period = utc_date("order_purchase_timestamp") if period is None else period
    return known.join(m.order_value_cents, "order_id", "left").groupBy(PERSON, period.alias(name)).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("value_cents", F.lit(0.0))).alias("cents")
    )


def churn_labels_of(m: Marts, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What each person of a snapshot bought in the ``horizon`` days after it.

    Only build dates whose following days have all been observed count.  A day
    lies ahead of few build dates, as these are a month apart, so purchases are
    summed by person and day and then given to each of these dates.
    """
    days = _person_spending(m).checkpoint()
    observed = m.staged.agg(F.max(utc_date("order_purchase_timestamp"))).first()[0]
    dates = [d for d in build_dates(m) if (observed - d).days >= horizon]
    every = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    ahead = F.filter(every, lambda d: (F.col("day") > d) & (F.col("day") <= F.date_add(d, horizon)))
    bought = days.select(PERSON, "orders", "cents", F.explode(ahead).alias(BUILD_DATE)).groupBy(PERSON, BUILD_DATE).agg(F.sum("orders").alias("n"), F.sum("cents").alias("cents"))
    since = days.groupBy(PERSON).agg(F.min("day").alias("first_day"))
    persons = since.select(PERSON, F.explode(F.filter(every, lambda d: d >= F.col("first_day"))).alias(BUILD_DATE))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return persons.join(bought, [PERSON, BUILD_DATE], "left").select(
        BUILD_DATE, PERSON, n.alias("orders_ahead"), rounded_money(F.coalesce("cents", F.lit(0.0))).alias("revenue_ahead"), (n == 0).alias("churned")
    )


def cohort_retention_of(m: Marts) -> DataFrame:
    """Who of each month's new persons bought in later months, and for how much."""
    months = _person_spending(m, utc_month_start("order_purchase_timestamp"), "month")
    # A person has few months.
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    number = F.round(F.months_between("month", "cohort_month")).cast("long")
    rows = months.groupBy("cohort_month", number.alias("month_number")).agg(F.count("*").alias("persons"), F.sum("cents").alias("cents"))
    # Everyone buys in the cohort's own month; a cohort has one row a month.
    everyone = F.max("persons").over(Window.partitionBy("cohort_month"))
    return rows.select("cohort_month", "month_number", "persons", exact_ratio("persons", everyone, 4).alias("retention"), rounded_money("cents").alias("revenue"))


def segment_migration_of(snapshots: DataFrame) -> DataFrame:
    """How many persons moved from one RFM segment to another between neighbouring snapshots.

    Persons who weren't in the snapshot before come from a NULL segment.
    """
    dates = snapshots.select(BUILD_DATE).distinct()
    # One row a snapshot.
    dates = dates.withColumn("before", F.lag(BUILD_DATE).over(Window.orderBy(BUILD_DATE)))
    rows = snapshots.where(F.col(PERSON).isNotNull()).join(F.broadcast(dates), BUILD_DATE)
    history = Window.partitionBy(PERSON).orderBy(BUILD_DATE)
    stayed = F.lag(BUILD_DATE).over(history) == F.col("before")
    moves = rows.select(BUILD_DATE, F.when(stayed, F.lag("rfm_segment").over(history)).alias("from_segment"), F.col("rfm_segment").alias("to_segment"))
    return moves.groupBy(BUILD_DATE, "from_segment", "to_segment").agg(F.count("*").alias("persons"))


def feature_drift_of(snapshots: DataFrame, features: list[str] = DRIFT_FEATURES) -> DataFrame:
    """How far the distribution of each feature moved since the snapshot before.

    ``distance`` is the greatest difference between the two cumulative
    distributions, from the number of rows with each value.  Features are
    numbered while values are counted, as there are very many of these.
    """
    values = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("value")) for i, c in enumerate(features)])
    counts = snapshots.select(BUILD_DATE, F.inline(values)).groupBy(BUILD_DATE, "feature", "value").agg(F.count("*").alias("n")).checkpoint()
    sizes = counts.groupBy(BUILD_DATE, "feature").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("known"))
    # One row for each snapshot and feature.
    order = Window.partitionBy("feature").orderBy(BUILD_DATE)
    sizes = sizes.withColumns({"known_before": F.lag("known").over(order), "next_date": F.lead(BUILD_DATE).over(order)}).checkpoint()

    present = counts.where("value is not null")
    following = present.join(F.broadcast(sizes.select(BUILD_DATE, "feature", "next_date")), [BUILD_DATE, "feature"]).where("next_date is not null")
    both = present.select(BUILD_DATE, "feature", "value", "n", F.lit(0).cast("long").alias("n_before")).union(
        following.select("next_date", "feature", "value", F.lit(0).cast("long"), "n")
    )
    both = both.groupBy(BUILD_DATE, "feature", "value").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    sums = running_totals(both, [BUILD_DATE, "feature"], "value", ["n", "n_before"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    gap = lambda number: F.abs(number("n") * number("known_before") - number("n_before") * number("known"))
    # Products of two counts below 3 billion fit 64 bits.
    short = F.greatest("known", "known_before") < 3 * 10**9
    largest = F.coalesce(F.max(F.when(short, gap(F.col))).cast("decimal(38,0)"), F.max(F.when(~short, gap(wide))))
    gaps = sums.join(F.broadcast(sizes.select(BUILD_DATE, "feature", "known", "known_before")), [BUILD_DATE, "feature"]).groupBy(BUILD_DATE, "feature").agg(largest.alias("gap"))
    rows = sizes.where("known_before is not null").join(gaps, [BUILD_DATE, "feature"], "left")
    distance = F.when((F.col("known") > 0) & (F.col("known_before") > 0), exact_ratio("gap", wide("known") * wide("known_before"), 4))
    name = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("feature") + 1)
    return rows.select(BUILD_DATE, name.alias("feature"), exact_ratio(F.col("rows") - F.col("known"), "rows", 4).alias("null_share"), distance.alias("distance"))


def delivery_lateness_quantiles_of(m: Marts) -> DataFrame:
    """Median and 90th percentile of days late per state, from the number of orders for each day."""
    times = m.tables["orders"].select("order_id", utc_date("order_delivered_customer_date").alias("came"), utc_date("order_estimated_delivery_date").alias("due"))
    orders = m.staged.select("order_id", "customer_state").join(times.dropna(), "order_id")
    days = orders.groupBy("customer_state", F.datediff("came", "due").cast("long").alias("late")).agg(F.count("*").alias("n"))
    # A state has one row for each number of days.
    state = Window.partitionBy("customer_state")
    so_far = F.sum("n").over(state.orderBy("late").rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumns({"so_far": so_far, "orders": F.sum("n").over(state)})
    reached = lambda percent: F.min(F.when(100 * F.col("so_far") >= percent * F.col("orders"), F.col("late")))
    return days.groupBy("customer_state").agg(F.max("orders").alias("orders"), reached(50).alias("median_days_late"), reached(90).alias("p90_days_late"))


def complaint_words_of(reviews: DataFrame) -> DataFrame:
    """How often each word of review comments goes with a low score, once a comment."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    rows = reviews.where("review_comment_message is not null").select("review_score", F.explode(words).alias("word"))
    counted = rows.groupBy("word").agg(F.count("*").alias("reviews"), F.count_if(F.col("review_score") <= 2).alias("low_reviews"))
    return counted.select("word", "reviews", "low_reviews", exact_ratio("low_reviews", "reviews", 4).alias("low_share"))


def review_response_times_of(reviews: DataFrame) -> DataFrame:
    """Days from a review to its answer, per score and month."""
    rows = reviews.where("review_creation_date is not null").select(
        "review_score", utc_month_start("review_creation_date").alias("month"), F.datediff(utc_date("review_answer_timestamp"), utc_date("review_creation_date")).alias("days")
    )
    counted = rows.groupBy("review_score", "month").agg(
        F.count("*").alias("reviews"), F.count("days").alias("answered"), F.sum("days").alias("days"), F.count_if(F.col("days") <= 7).alias("soon")
    )
    return counted.select(
        "review_score", "month", "reviews", "answered", exact_ratio("days", "answered", 2).alias("avg_days"), exact_ratio("soon", "reviews", 4).alias("within_week_share")
    )


# -- jobs over raw extracts -------------------------------------------------------

def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases in the 90 days after each snapshot, per person."""
    return churn_labels_of(Marts.from_raw(spark, source_dir, share_staging=True))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later purchases of each month's new persons."""
    return cohort_retention_of(Marts.from_raw(spark, source_dir))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between RFM segments from snapshot to snapshot."""
    return segment_migration_of(snapshots_of(Marts.from_raw(spark, source_dir, share_staging=True), wide=False))


def feature_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each feature's distribution from that of the snapshot before."""
    return feature_drift_of(snapshots_of(Marts.from_raw(spark, source_dir, share_staging=True)))


def delivery_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of days late per state."""
    return delivery_lateness_quantiles_of(Marts.from_raw(spark, source_dir))


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review comments with their share of low scores."""
    return complaint_words_of(Marts.from_raw(spark, source_dir).tables["order_reviews"])


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to answer reviews per score and month."""
    return review_response_times_of(Marts.from_raw(spark, source_dir).tables["order_reviews"])
