"""Guards and audits on the odd tables, stream restarts and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from arrmotion.plans import retrieval_jobs as TJ
from arrmotion.plans import revenue_jobs as RJ
from arrmotion.sources.tables import MissingColumnsError, conform, read_table
from conftest import data_dir


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "line_id bigint")
    with pytest.raises(MissingColumnsError):
        conform(df, "fact_revenue")


def test_intake_reasons_follow_rule_order(spark):
    base = data_dir("odd")
    rows = RJ.fact_intake(spark, base).collect()
    fact = {r["line_id"]: r for r in pq.read_table(f"{base}/fact_revenue.parquet").to_pylist()}
    assert len(rows) == len(fact)
    for r in rows:
        if r.month is None:
            assert r.reason == "null_month"
        elif r.month.day != 1:
            assert r.reason == "not_first_of_month"
        elif r.revenue is None:
            assert r.reason == "null_revenue"
        assert r.accepted == (r.reason is None)


def test_guards_on_odd_tables(spark):
    base = data_dir("odd")
    fact = pq.read_table(f"{base}/fact_revenue.parquet").to_pylist()
    latest = {}
    for r in fact:
        if r["line_id"] not in latest or r["loaded_at"] > latest[r["line_id"]]["loaded_at"]:
            latest[r["line_id"]] = r
    bad_months = {k for k, r in latest.items() if r["month"] is None or r["month"].day != 1}
    assert {r.line_id for r in RJ.guard_fact_months(spark, base).collect()} == bad_months
    versions = {}
    for r in fact:
        versions.setdefault(r["line_id"], set()).add(r["loaded_at"])
    assert {r.line_id for r in RJ.restated_lines(spark, base).collect()} == {k for k, v in versions.items() if len(v) > 1}
    assert RJ.guard_dims_unique(spark, base).count() == 0
    assert RJ.guard_calendar_unique(spark, base).count() == 0


def test_vector_quality_counts(spark):
    base = data_dir("odd")
    got = {r.problem: r.rows for r in TJ.vector_quality(spark, base).collect()}
    rows = pq.read_table(f"{base}/block_vectors.parquet").to_pylist()
    assert got["null_embedding"] == sum(r["embedding"] is None for r in rows)
    assert got["wrong_length"] == sum(r["embedding"] is not None and len(r["embedding"]) != 64 for r in rows)
    keys = [(r["path"], r["block"], r["embedded_at"], tuple(r["embedding"] or ())) for r in rows]
    assert got["repeat"] == len(keys) - len(set(keys))


def _split_table(src_base, name, dst_base, cut_col, cut):
    """Copy one table into two part files (before and after ``cut``) to feed a stream in two steps."""
    t = pq.read_table(f"{src_base}/{name}.parquet")
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder)
    rows = t.to_pylist()
    first = [r for r in rows if r[cut_col] <= cut]
    second = [r for r in rows if r[cut_col] > cut]
    import pyarrow as pa

    pq.write_table(pa.Table.from_pylist(first, schema=t.schema), os.path.join(folder, "part-0.parquet"))
    return folder, pa.Table.from_pylist(second, schema=t.schema)
