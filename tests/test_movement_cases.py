"""Hand-worked movement cases on small inputs built here, plus invariants.

Every case is its own parent customer, billed 10 per active month (ARR 120
for Recurring). The customers, products and amounts are made up for the
test. Expected LM buckets were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrmotion.plans.model import RevenueModel
from arrmotion.sources.tables import SCHEMAS

D = dt.date
LOAD = dt.datetime(2027, 1, 1)


def months(year, *ms):
    return [D(year, m, 1) for m in ms]


def build(spark, lines, customers, products):
    fact_rows = []
    for i, (key, cust, prod, typ, month, rev) in enumerate(lines):
        fact_rows.append((i + 1, key, cust, prod, "E1", None, typ, month, Decimal(rev), Decimal("1.00"), LOAD))
    fact = spark.createDataFrame(fact_rows, SCHEMAS["fact_revenue"])
    dc = spark.createDataFrame([(k, n, "SMB", LOAD) for k, n in customers], SCHEMAS["dim_customer"])
    dp = spark.createDataFrame([(k, f, f + " line") for k, f in products], SCHEMAS["dim_product"])
    cal = spark.createDataFrame(
        [(D(y, m, 1), f"{y}-{m:02d}", y < 2026) for y in range(2023, 2027) for m in range(1, 13)],
        SCHEMAS["dim_calendar"],
    )
    nr = spark.createDataFrame([], SCHEMAS["non_recurring_revenue"])
    return RevenueModel(fact, dc, dp, cal, nr, materialise=False)


@pytest.fixture(scope="module")
def model(spark):
    lines = []
    # A: gaps of 2 and 4 months
    lines += [("A1", 1, "P1", "Recurring", m, "10") for m in months(2024, 1, 2, 5, 10)]
    # B: gap of 1 month
    lines += [("B1", 2, "P1", "Recurring", m, "10") for m in months(2024, 1, 2, 4)]
    # C: gap of 3 months
    lines += [("C1", 3, "P1", "Recurring", m, "10") for m in months(2024, 1, 2, 6)]
    # D: a second product family from March to May
    lines += [("D1", 4, "P1", "Recurring", m, "10") for m in months(2024, *range(1, 13))]
    lines += [("D2", 4, "P2", "Recurring", m, "10") for m in months(2024, 3, 4, 5)]
    # E: price changes
    lines += [("E1", 5, "P1", "Recurring", D(2024, 1, 1), "10"), ("E1", 5, "P1", "Recurring", D(2024, 2, 1), "15"),
              ("E1", 5, "P1", "Recurring", D(2024, 3, 1), "5")]
    # F: trailing-sum type, January only
    lines += [("F1", 6, "P1", "Re-occurring", D(2024, 1, 1), "10")]
    # G: fiscal-year edge, March 2023 to April 2024
    lines += [("G1", 7, "P1", "Recurring", m, "10") for m in months(2023, *range(3, 13)) + months(2024, 1, 2, 3, 4)]
    customers = [(i, f"Parent {c}") for i, c in enumerate("ABCDEFG", start=1)]
    products = [("P1", "Family one"), ("P2", "Family two")]
    return build(spark, lines, customers, products)


def lm_buckets(model, parent):
    rows = model.rows.where(F.col("customer_level_1") == parent).collect()
    out = {}
    for r in rows:
        for b in ("delta_customer_new", "delta_customer_churn", "deactivation", "Intermittent_churn", "reactivation",
                  "winback", "delta_cross_sell", "delta_downgrade", "delta_upsell", "delta_downsell"):
            v = r[f"lm_{b}"]
            if v != 0:
                out.setdefault((r.month_roll, r.revenue_key), {})[b] = float(v)
    return out


def test_gaps_of_two_and_four(model):
    got = lm_buckets(model, "Parent A")
    assert got == {
        (D(2024, 1, 1), "A1"): {"delta_customer_new": 120},
        (D(2024, 3, 1), "A1"): {"deactivation": -120},
        (D(2024, 5, 1), "A1"): {"reactivation": 120},
        (D(2024, 6, 1), "A1"): {"Intermittent_churn": -120},
        (D(2024, 10, 1), "A1"): {"winback": 120},
        (D(2024, 11, 1), "A1"): {"delta_customer_churn": -120},
    }
    helpers = {r.month_roll: r.deactivation_helper for r in model.customer_months.collect()
               if r.customer_level_1 == "Parent A"}
    assert helpers[D(2024, 4, 1)] == 1


def test_gap_of_one(model):
    assert lm_buckets(model, "Parent B") == {
        (D(2024, 1, 1), "B1"): {"delta_customer_new": 120},
        (D(2024, 3, 1), "B1"): {"delta_downsell": -120},
        (D(2024, 4, 1), "B1"): {"delta_upsell": 120},
        (D(2024, 5, 1), "B1"): {"delta_customer_churn": -120},
    }


def test_gap_of_three(model):
    assert lm_buckets(model, "Parent C") == {
        (D(2024, 1, 1), "C1"): {"delta_customer_new": 120},
        (D(2024, 3, 1), "C1"): {"delta_downsell": -120},
        (D(2024, 6, 1), "C1"): {"delta_upsell": 120},
        (D(2024, 7, 1), "C1"): {"delta_customer_churn": -120},
    }


def test_second_family_cross_sell_and_downgrade(model):
    assert lm_buckets(model, "Parent D") == {
        (D(2024, 1, 1), "D1"): {"delta_customer_new": 120},
        (D(2024, 3, 1), "D2"): {"delta_cross_sell": 120},
        (D(2024, 6, 1), "D2"): {"delta_downgrade": -120},
        (D(2025, 1, 1), "D1"): {"delta_customer_churn": -120},
    }


def test_price_changes(model):
    assert lm_buckets(model, "Parent E") == {
        (D(2024, 1, 1), "E1"): {"delta_customer_new": 120},
        (D(2024, 2, 1), "E1"): {"delta_upsell": 60},
        (D(2024, 3, 1), "E1"): {"delta_downsell": -120},
        (D(2024, 4, 1), "E1"): {"delta_customer_churn": -60},
    }


def test_trailing_sum_type(model):
    arr = {r.month_roll: float(r.arr) for r in model.monthly_revenue().where("monthly_revenue_key = 'F1'").collect()}
    assert all(arr[D(2024, m, 1)] == 10 for m in range(1, 13))
    assert arr[D(2025, 1, 1)] == 0
    assert lm_buckets(model, "Parent F") == {
        (D(2024, 1, 1), "F1"): {"delta_customer_new": 10},
        (D(2024, 2, 1), "F1"): {"delta_customer_churn": -10},
    }


def test_types_of_one_subscription_and_missing_types(spark):
    """10 of one type and 7 of another in a month are annualised apart; a line without type keeps its customer's cohort."""
    lines = [("S1", 1, "P1", "Recurring", D(2024, 1, 1), "10"), ("S1", 1, "P1", "Re-occurring", D(2024, 1, 1), "7"), ("S2", 1, "P1", None, D(2024, 2, 1), "4")]
    model = build(spark, lines, [(1, "Parent")], [("P1", "Family")])
    arr = {(r.revenue_type, r.month_roll.month): int(r.arr) for r in model.monthly_revenue().filter("year(month_roll) = 2024").collect()}
    assert [arr[kind, m] for kind in ("Recurring", "Re-occurring") for m in (1, 2)] == [120, 0, 7, 7]
    assert arr[None, 2] == 4
    cohorts = model.rpt_revenue().filter("revenue_type IS NULL").select("customer_cohort").distinct().collect()
    assert [r[0] for r in cohorts] == [D(2024, 1, 1)]
    assert model.customer_lifecycle_events().filter("customer_lifecycle_events_key = 'S2' AND ltm_customer_new_flag = 1").count() == 11


def test_fiscal_year_edge(model):
    rows = {r.month_roll: r for r in model.period_rows.where("revenue_key = 'G1'").collect()}
    assert rows[D(2024, 3, 1)].ytd_helper == 12 and rows[D(2024, 4, 1)].ytd_helper == 1
    assert float(rows[D(2024, 3, 1)].arr_ytd) == 120  # ARR of March 2023
    assert float(rows[D(2024, 4, 1)].arr_ytd) == 120  # ARR of March 2024
    assert float(rows[D(2023, 4, 1)].arr_ytd) == 120  # ARR of March 2023


def test_buckets_tie_out_for_recurring(model):
    assert model.bridge_tie_out().where("revenue_type = 'Recurring'").count() == 0


def test_closed_calendar_has_no_future_churn(spark, model):
    m = RevenueModel(model.fact, model.dim_customer, model.dim_product, model.dim_calendar, closed_only=True,
                     materialise=False)
    last = m.monthly_revenue().agg(F.max("month_roll")).first()[0]
    assert last <= D(2025, 12, 1)


def test_bridge_grr_nrr_and_markers(model):
    b = model.rpt_revenue_bridge().collect()
    for r in b:
        assert r.grr == r.bop_arr + r.customer_churn + r.product_churn + r.downsell + r.deactivation + r.Intermittent_churn
        assert r.nrr == r.bop_arr + r.customer_churn + r.product_churn + r.downsell + r.upsell + r.cross_sell
    for r in model.customer_months.collect():
        assert r.deactivation_helper + r.intermittent_churn_helper <= 1


def test_price_volume_bridge_parts_sum_to_buckets(model):
    for r in model.rpt_revenue_bridge(price_volume=True).collect():
        assert abs(r.upsell_price + r.upsell_volume - float(r.upsell)) < 1e-6
        assert abs(r.downsell_price + r.downsell_volume - float(r.downsell)) < 1e-6


def test_price_and_volume_flags(model):
    """E pays 10, 15 and 5 a month for one seat: first all volume, then price alone."""
    rows = model.period_price_volume().where("period_revenue_key = 'E1' AND month_roll BETWEEN '2024-01-01' AND '2024-05-01'")
    got = {
        r.month_roll.month: (r.abs_price_lm_delta, r.percentage_price_change_lm, r.price_change_lm, r.volume_change_lm)
        for r in rows.collect()
    }
    assert got == {
        1: (0.0, 0.0, 0, 1), 2: (60.0, 1.0, 1, 0), 3: (-120.0, 1.0, 1, 0), 4: (0.0, 0.0, 0, 1), 5: (0.0, None, 0, 0),
    }


def test_calendar_from_lines_and_options(spark, model):
    no_cal = RevenueModel(model.fact, model.dim_customer, model.dim_product, None, materialise=False)
    months_no_cal = {r.month_roll for r in no_cal.monthly_revenue().collect()}
    assert min(months_no_cal) == D(2023, 3, 1) and max(months_no_cal) == D(2025, 12, 1)
    legacy = build(spark, [("L1", 9, "P1", "1", D(2024, 1, 1), "10")], [(9, "Parent L")], [("P1", "Family one")])
    relabelled = RevenueModel(legacy.fact, legacy.dim_customer, legacy.dim_product, legacy.dim_calendar,
                              legacy.non_recurring, materialise=False, legacy_type_as_recurring=True)
    assert legacy.rpt_revenue_bridge().count() == 0
    assert relabelled.rpt_revenue_bridge().where("period_type = 'lm'").count() > 0
    by_key = RevenueModel(model.fact, model.dim_customer, model.dim_product, model.dim_calendar,
                          materialise=False, ytd_by_subscription=True)
    rows = {r.month_roll: float(r.arr_ytd) for r in by_key.period_rows.where("revenue_key = 'G1'").collect()}
    assert rows[D(2024, 4, 1)] == 120


def test_months_of_a_family_are_not_shuffled_one_by_one(model):
    """Subscriptions and families move as one row each, not as a row a month."""
    plan = model.rows._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert moved and not [keys for keys in moved if "customer_level_1" in keys and "month_roll" in keys]


def test_families_of_many_lines_are_spread_over_tasks(spark, monkeypatch):
    """Rows of packed months are small in a shuffle and large in memory, so their number of tasks follows the lines."""
    monkeypatch.setattr("arrmotion.functions.sizing.LINES_PER_TASK", 2)
    lines = [(f"S{i}", i, "P1", "Recurring", D(2024, 1, 1), "10") for i in range(10)]
    made = build(spark, lines, [(i, f"Parent {i}") for i in range(10)], [("P1", "F1")])
    assert made.all_customer_months.rdd.getNumPartitions() == 5
