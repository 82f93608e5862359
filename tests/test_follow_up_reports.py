"""Embedding worklist, KPI restatement and two-level revenue report against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from arrmotion.plans import retrieval_jobs as TJ
from arrmotion.plans import revenue_jobs as RJ
from arrmotion.plans.model import RevenueModel
from conftest import data_dir


def months_later(month, n):
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embedding_worklist(spark, scale):
    base = data_dir(scale)
    changed = {r["path"]: r["modified_at"] for r in pq.read_table(f"{base}/sql_files.parquet").to_pylist()}
    vectors = defaultdict(list)
    for r in pq.read_table(f"{base}/block_vectors.parquet").to_pylist():
        vectors[r["path"], r["block"]].append(r["embedded_at"] if r["embedding"] is not None and len(r["embedding"]) == 64 else None)
    want, unembedded = set(), set()
    for r in TJ.sql_index_load(spark, base).collect():
        own = vectors.get((r.path, r.block))
        usable = [t for t in own or () if t is not None]
        reason = "missing" if own is None else "invalid" if not usable else "outdated" if max(usable) < changed[r.path] else None
        if reason:
            want.add((r.block_id, r.path, r.block, r.search_text, reason))
        if r.embedding is None:
            unembedded.add(r.block_id)
    found = [tuple(r) for r in TJ.embedding_worklist(spark, base).collect()]
    assert len(found) == len(want) and set(found) == want
    assert {r[0] for r in found if r[4] != "outdated"} == unembedded


def test_two_level_revenue_report(spark):
    base = data_dir("odd")
    grid = RevenueModel.from_folder(spark, base).arr_grid.collect()
    paid = defaultdict(lambda: defaultdict(int))
    active = defaultdict(set)
    for r in grid:
        pair = (r.customer_level_1, r.customer_level_2)
        paid[pair][r.month_roll] += r.mrr
        if r.mrr != 0:
            active[pair].add(r.month_roll)
    want = []
    for r in grid:
        pair, month = (r.customer_level_1, r.customer_level_2), r.month_roll
        cohort = tenure = None
        value = new = churned = 0
        if None not in pair and active[pair]:
            cohort, churn = min(active[pair]), months_later(max(active[pair]), 1)
            tenure = (month.year - cohort.year) * 12 + month.month - cohort.month
            value = sum(v for m, v in paid[pair].items() if m <= month) if month <= churn else 0
            new, churned = int(month == cohort), int(month == churn)
        want.append((r.revenue_key, r.revenue_type, month, *pair, r.mrr, cohort, tenure, value, new, churned))
    report = RJ.two_level_rpt_revenue(spark, base)
    assert report.columns[:5] == ["revenue_key", "customer_key", "customer_level_1", "customer_level_2", "product_key"]
    found = report.select(
        "revenue_key", "revenue_type", "month_roll", "customer_level_1", "customer_level_2", "mrr", "customer_cohort",
        "customer_tenure", "cltv", "is_customer_new", "is_customer_churn",
    ).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == set(want)
