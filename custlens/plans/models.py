"""Models on the feature tables, trained and scored with Spark ML.

* ``review_sentiment_classifier``: flags low-score reviews (score <= 2) from
  the comment text, giving the review sentiment the dashboard reports.
  The presence of words and word pairs is hashed into a fixed-size space
  (no vocabulary pass over the data) and fed to logistic regression.
* ``churn_propensity_model``: the chance that a person places no eligible
  order in the next ``horizon_days``.  Features are customer_360 rebuilt as
  of a cutoff ``horizon_days`` before the reference time; the label is
  whether the person ordered after the cutoff.  The fitted model then scores
  the current customer_360.
* ``customer_feature_clusters``: k-means groups of persons on standardised
  RFM, review and basket features.

All three are distributed estimators (L-BFGS and k-means|| run as
aggregations over partitions); only model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import utc_day_number
from custlens.plans.cleaning import read_clean_tables
from custlens.plans.marts import PERSON, Marts, stored
from custlens.settings import checkpoint_dir
from custlens.sources.named import in_parallel

SEED = 7
# Review ids ending in one of these hex digits are held out from training.
HELD_OUT_SUFFIXES = ["0", "1", "2"]


# -- review sentiment -------------------------------------------------------------

def review_texts(reviews: DataFrame) -> DataFrame:
    """Reviews with a comment: normalised text and the low-score label."""
    text = F.lower(F.trim(F.col("review_comment_message")))
    return reviews.where(F.col("review_comment_message").isNotNull()).select(
        "review_id",
        "order_id",
        text.alias("text"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
    )


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Word and word-pair presence, hashed, into logistic regression.

    Presence (not counts) of hashed terms keeps the input a fixed-size
    sparse vector whatever the vocabulary; the model sees no raw text.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="tokens", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__")
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True)
    lr = LogisticRegression(maxIter=50, regParam=0.02)
    return Pipeline(stages=[tokens, pairs, terms, hashed, lr])


def held_out(review_id: Column) -> Column:
    return F.lower(F.substring(review_id, -1, 1)).isin(*HELD_OUT_SUFFIXES)


def classify_review_sentiment(reviews: DataFrame) -> DataFrame:
    """Fit on reviews not held out; score the held-out ones."""
    texts = review_texts(reviews)
    model = sentiment_pipeline().fit(texts.where(~held_out(F.col("review_id"))))
    scored = model.transform(texts.where(held_out(F.col("review_id"))))
    p_low = vector_to_array("probability")[1]
    return scored.select(
        "review_id", "order_id", p_low.alias("p_low"), (p_low >= 0.5).alias("predicted_low")
    )


# -- churn propensity --------------------------------------------------------------

CHURN_FEATURES = [
    "recency_days",
    "frequency",
    "log_monetary",
    "r_score",
    "f_score",
    "m_score",
    "has_reviews",
    "review_count",
    "avg_review_score",
    "low_score_ratio",
    "comment_ratio",
    "has_basket",
    "avg_basket_size",
    "log_item_price",
    "freight_to_price_ratio",
    "has_payments",
    "avg_installments",
    "credit_card_share",
    "boleto_share",
    "voucher_share",
    "debit_card_share",
]


def churn_features(c360: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Numeric model inputs from customer_360; absent feature groups become 0 plus a flag.

    ``keep`` names customer_360 columns to carry through unchanged, as
    ``shown_<name>``.
    """
    f = F.col
    return c360.where(f(PERSON).isNotNull()).select(
        PERSON,
        *[f(c).alias(f"shown_{c}") for c in keep or []],
        F.coalesce(f("recency_days"), F.lit(0)).cast("double").alias("recency_days"),
        f("frequency").cast("double").alias("frequency"),
        F.log1p(F.greatest(f("monetary"), F.lit(0.0))).alias("log_monetary"),
        f("r_score").cast("double").alias("r_score"),
        f("f_score").cast("double").alias("f_score"),
        f("m_score").cast("double").alias("m_score"),
        f("review_count").isNotNull().cast("double").alias("has_reviews"),
        F.coalesce(f("review_count"), F.lit(0)).cast("double").alias("review_count"),
        F.coalesce(f("avg_review_score"), F.lit(0.0)).alias("avg_review_score"),
        F.coalesce(f("low_score_ratio"), F.lit(0.0)).alias("low_score_ratio"),
        F.coalesce(f("comment_ratio"), F.lit(0.0)).alias("comment_ratio"),
        f("avg_basket_size").isNotNull().cast("double").alias("has_basket"),
        F.coalesce(f("avg_basket_size"), F.lit(0.0)).alias("avg_basket_size"),
        F.log1p(F.greatest(F.coalesce(f("avg_item_price"), F.lit(0.0)), F.lit(0.0))).alias("log_item_price"),
        F.coalesce(f("freight_to_price_ratio"), F.lit(0.0)).alias("freight_to_price_ratio"),
        f("avg_installments").isNotNull().cast("double").alias("has_payments"),
        F.coalesce(f("avg_installments"), F.lit(0.0)).alias("avg_installments"),
        *[F.coalesce(f(c), F.lit(0.0)).alias(c) for c in ["credit_card_share", "boleto_share", "voucher_share", "debit_card_share"]],
    )


def as_of(tables: dict[str, DataFrame], cutoff_day: int) -> dict[str, DataFrame]:
    """Cleaned tables as they stood at the end of UTC day ``cutoff_day``.

    Orders purchased later (or with no purchase time) and reviews created
    later are left out; items and payments follow their orders through the
    eligibility join.
    """
    orders = tables["orders"].where(utc_day_number("order_purchase_timestamp") <= cutoff_day)
    reviews = tables["order_reviews"].where(utc_day_number("review_creation_date") <= cutoff_day)
    return {**tables, "orders": orders, "order_reviews": reviews}


def churn_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(maxIter=100, regParam=0.01)
    return Pipeline(stages=[assemble, scale, lr])


def fit_churn_model(tables: dict[str, DataFrame], horizon_days: int = 90) -> tuple[PipelineModel | None, DataFrame | None]:
    """Fit on features as of the cutoff; label = no eligible order after it.

    Returns the model and the labelled training frame, or None for both when no
    person has an order old enough to learn from.
    """
    current = Marts(tables, share_staging=True)
    ref_day = current.stg_orders.agg(F.max(utc_day_number("order_purchase_timestamp")).alias("d")).first()["d"]
    if ref_day is None:
        return None, None
    cutoff = int(ref_day) - horizon_days
    past = Marts(as_of(tables, cutoff), generated_at=dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), share_staging=True)
    later = (
        current.stg_orders.where(utc_day_number("order_purchase_timestamp") > cutoff)
        .where(F.col(PERSON).isNotNull())
        .select(PERSON)
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    labelled = churn_features(past.customer_360).join(later, PERSON, "left").withColumn(
        "label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)
    )
    checkpoint_dir(labelled.sparkSession)
    labelled = labelled.checkpoint()  # the scaler and the model both read it
    if labelled.isEmpty():
        return None, None
    return churn_pipeline().fit(labelled), labelled


def held_out_churn_auc(tables: dict[str, DataFrame], horizon_days: int = 90, buckets: int = 5) -> float:
    """Area under the ROC curve on persons the model did not train on.

    Persons are split by a hash of their id: one bucket in ``buckets`` is
    held out, the rest train the same pipeline.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    _, labelled = fit_churn_model(tables, horizon_days)
    bucket = F.pmod(F.xxhash64(PERSON), F.lit(buckets))
    model = churn_pipeline().fit(labelled.where(bucket != 0))
    scored = model.transform(labelled.where(bucket == 0))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def score_churn(model: PipelineModel, c360: DataFrame) -> DataFrame:
    scored = model.transform(churn_features(c360))
    p = vector_to_array("probability")[1]
    return scored.select(PERSON, p.alias("churn_probability"), (p >= 0.5).alias("predicted_churn"))


# -- clusters ---------------------------------------------------------------------------

CLUSTER_FEATURES = [
    "recency_days",
    "frequency",
    "log_monetary",
    "has_reviews",
    "avg_review_score",
    "low_score_ratio",
    "has_basket",
    "avg_basket_size",
    "log_item_price",
    "avg_installments",
    "credit_card_share",
    "boleto_share",
    "voucher_share",
]


def cluster_pipeline(k: int = 5) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, maxIter=40, featuresCol="features", predictionCol="cluster"),
        ]
    )


def cluster_persons(c360: DataFrame, k: int = 5) -> DataFrame:
    """k-means cluster of every non-NULL person on standardised features."""
    shown = ["recency_days", "frequency", "monetary", "avg_review_score", "avg_basket_size"]
    checkpoint_dir(c360.sparkSession)
    features = churn_features(c360, keep=shown).checkpoint()  # read for scaling, clustering and assignment
    assigned = cluster_pipeline(k).fit(features).transform(features)
    return assigned.select(
        PERSON,
        F.col("cluster").cast("int").alias("cluster"),
        *[F.col(f"shown_{c}").alias(c) for c in shown],
    )


# -- jobs over raw extracts ----------------------------------------------------------

def review_sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted low-score probability for held-out reviews with comments."""
    return classify_review_sentiment(read_clean_tables(spark, source_dir)["order_reviews"])


def churn_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's chance of placing no order in the next 90 days; no rows when there is nothing to learn from."""
    # Cleaned once for the features of the cutoff and those of today.
    tables = in_parallel({t: (lambda df=df: stored(df)) for t, df in read_clean_tables(spark, source_dir).items()})
    model, _ = fit_churn_model(tables)
    if model is None:
        return spark.createDataFrame([], f"{PERSON} string, churn_probability double, predicted_churn boolean")
    return score_churn(model, Marts(tables, share_staging=True).customer_360)


def customer_feature_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural cluster of each person."""
    return cluster_persons(Marts.from_raw(spark, source_dir, share_staging=True).customer_360)
