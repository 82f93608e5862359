"""Sketch-based queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from arrmotion.plans import revenue_jobs as RJ
from conftest import data_dir


def test_active_customer_estimate(spark):
    base = data_dir("sf0.01")
    mr = RJ.monthly_revenue(spark, base).where((F.col("mrr") != 0) & F.col("customer_level_1").isNotNull())
    exact = {
        (r.month_roll, r.entity_key): r.n
        for r in mr.groupBy("month_roll", "entity_key").agg(F.countDistinct("customer_level_1").alias("n")).collect()
    }
    got = {(r.month_roll, r.entity_key): r.active_customers for r in RJ.approx_active_customers(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_arr_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    mr = RJ.monthly_revenue(spark, base).where(F.col("customer_level_1").isNotNull())
    per = mr.groupBy("month_roll", "customer_level_1").agg(F.sum("arr").alias("a")).where(F.col("a") != 0)
    values = {}
    for r in per.collect():
        values.setdefault(r.month_roll, []).append(float(r.a))
    for r in RJ.approx_arr_quantiles(spark, base).collect():
        vs = sorted(values[r.month_roll])
        n = len(vs)
        assert r.customers == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
