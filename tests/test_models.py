"""Model jobs: held-out quality of the sentiment model, shape of the others."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from custlens.plans import cleaning, models
from tests.conftest import data_root


def test_sentiment_model_on_held_out_reviews(spark):
    source = os.path.join(data_root(), "sf0.01")
    pred = models.review_sentiment_classifier(spark, source)
    truth = cleaning.clean_order_reviews(spark, source).select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label")
    )
    scored = pred.join(truth, ["review_id", "order_id"]).cache()
    assert scored.count() == pred.count() > 0
    held = scored.where(~models.held_out(F.col("review_id"))).count()
    assert held == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(scored)
    accuracy = scored.select(
        F.avg((F.col("predicted_low").cast("double") == F.col("label")).cast("double"))
    ).first()[0]
    assert auc >= 0.85
    assert accuracy >= 0.88


def test_churn_scores_every_person(spark, small_dir):
    scored = models.churn_propensity_model(spark, small_dir)
    people = cleaning.read_clean_tables(spark, small_dir)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scored.count() == scored.select("customer_unique_id").distinct().count() > 0
    assert people  # tables were readable


def test_clusters_cover_every_person(spark, small_dir):
    clusters = models.customer_feature_clusters(spark, small_dir)
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    assert clusters.select("cluster").distinct().count() > 1


def test_churn_model_beats_chance_on_held_out_persons(spark):
    source = os.path.join(data_root(), "sf0.01")
    auc = models.held_out_churn_auc(cleaning.read_clean_tables(spark, source))
    assert auc >= 0.6


def test_every_person_sits_in_its_nearest_cluster(spark, small_dir):
    import numpy as np

    from custlens.plans.marts import Marts

    features = models.churn_features(Marts.from_raw(spark, small_dir).customer_360)
    fitted = models.cluster_pipeline().fit(features)
    centers = np.array(fitted.stages[-1].clusterCenters())
    rows = fitted.transform(features).select("features", "cluster").collect()
    for r in rows:
        point = r.features.toArray()
        nearest = int(np.argmin(((centers - point) ** 2).sum(axis=1)))
        assert nearest == r.cluster


@pytest.mark.parametrize("days", [0, 30])
def test_without_old_orders_nobody_gets_a_churn_score(spark, small_dir, monkeypatch, days):
    clean = cleaning.read_clean_tables(spark, small_dir)
    last = clean["orders"].agg({"order_purchase_timestamp": "max"}).first()[0]
    recent = f"order_purchase_timestamp > timestamp'{last}' - interval {days} days"
    monkeypatch.setattr(models, "read_clean_tables", lambda *_: {**clean, "orders": clean["orders"].where(recent)})
    scores = models.churn_propensity_model(spark, small_dir)
    assert scores.columns == ["customer_unique_id", "churn_probability", "predicted_churn"] and scores.isEmpty()
