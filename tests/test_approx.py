"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from custlens.plans import reports
from custlens.plans.marts import PERSON, Marts


def test_person_count_within_two_percent(spark, mid_dir):
    m = Marts.from_raw(spark, mid_dir)
    exact = m.stg_orders.where(F.col(PERSON).isNotNull()).select(PERSON).distinct().count()
    estimate = reports.approx_person_count_of(m).first().persons
    assert abs(estimate - exact) <= 0.02 * exact


def test_persons_by_state_within_tolerance(spark, mid_dir):
    m = Marts.from_raw(spark, mid_dir)
    exact = {
        r.customer_state: r.n
        for r in m.stg_orders.groupBy("customer_state").agg(F.count_distinct(PERSON).alias("n")).collect()
    }
    for r in reports.approx_persons_by_state_of(m).collect():
        want = exact[r.customer_state]
        allowed = 0.05 * want if want >= 1000 else 50
        assert abs(r.persons - want) <= allowed, r.customer_state


def test_monetary_quantiles_within_one_percent_rank(spark, mid_dir):
    m = Marts.from_raw(spark, mid_dir)
    values = sorted(r.monetary for r in m.customer_rfm.select("monetary").collect())
    n = len(values)
    for r in reports.approx_monetary_quantiles_of(m).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.monetary_at_q]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n
