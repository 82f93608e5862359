"""Account loss risk: rows and outcomes against a plain loop, separation of later losses, and no view of the future."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from arrmotion.operators.account_risk import account_loss_risk, account_months
from arrmotion.plans import revenue_jobs as RJ
from conftest import data_dir

SCHEMA = "customer_level_1 string, month_roll date, mrr bigint"


def number(month):
    return month.year * 12 + month.month


def month(n):
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_outcomes_and_separation(spark, scale):
    base = data_dir(scale)
    paid = defaultdict(set)
    for r in RJ.monthly_revenue(spark, base).filter("mrr != 0 AND customer_level_1 IS NOT NULL").select("customer_level_1", "month_roll").distinct().collect():
        paid[r.customer_level_1].add(number(r.month_roll))
    latest = max(max(months) for months in paid.values())
    want = {
        (name, at): None if at > latest - 3 else int(not months & {at + 1, at + 2, at + 3})
        for name, months in paid.items() for at in months if at >= latest - 14
    }
    found = RJ.account_loss_risk(spark, base).collect()
    assert len(found) == len(want) and {(r.customer_level_1, number(r.month_roll)): r.lost for r in found} == want
    assert all(0 <= r.score <= 1 for r in found)
    lost, kept = ([r.score for r in found if r.lost == outcome] for outcome in (1, 0))
    assert len(lost) >= 10
    assert sum((a > b) + (a == b) / 2 for a in lost for b in kept) >= 0.7 * len(lost) * len(kept)


def test_later_amounts_change_no_score(spark):
    rows = [(f"parent {i}", month(n), 100 + 7 * i + n) for i in range(40) for n in range(60 if i % 3 else 10 + i)]
    seen = month(50)
    changed = [(name, at, amount * 9 if at > seen else amount) for name, at, amount in rows]
    scores = [
        {(r.customer_level_1, r.month_roll): r.score for r in account_loss_risk(account_months(spark.createDataFrame(found, SCHEMA))).collect() if r.month_roll <= seen}
        for found in (rows, changed)
    ]
    assert scores[0] and scores[0] == pytest.approx(scores[1])


def test_little_to_learn_from(spark):
    assert account_loss_risk(account_months(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [("one", month(0), 5), ("one", month(1), -5), ("two", month(1), 0), (None, month(2), 5)]
    found = account_loss_risk(account_months(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {tuple(r) for r in found} == {("one", month(0), 0.5, None), ("one", month(1), 0.5, None)}
