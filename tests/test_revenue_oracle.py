"""Every revenue query against its DuckDB statement (naive joins, no shared code)."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from arrmotion.operators.reports import BRIDGE_COLUMNS
from arrmotion.plans import movement_checks as MC
from arrmotion.plans import revenue_jobs as RJ
from arrmotion.plans.model import REVENUE_TABLES
from compare import assert_same
from conftest import data_dir

CHECKED = sorted(
    name[: -len("_SQL")].lower() for name in dir(MC) if name.endswith("_SQL") and hasattr(RJ, name[: -len("_SQL")].lower())
)


def test_every_check_has_a_job():
    assert len(CHECKED) >= 40


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, name, scale):
    base = data_dir(scale)
    assert_same(getattr(RJ, name)(spark, base), getattr(MC, f"{name.upper()}_SQL"), base)


def test_two_level_bridge(spark):
    """The bridge over tables in which each pair of levels is one level, plus the levels of each row's keys."""
    base = data_dir("odd")
    pair = "SELECT * REPLACE ({0}_level_1 || chr(1) || {0}_level_2 AS {0}_level_1) FROM {{table}}"
    found = RJ.two_level_bridge(spark, base)
    assert_same(found.select(*BRIDGE_COLUMNS), MC.RPT_REVENUE_BRIDGE_SQL, base, views={"dim_customer": pair.format("customer"), "dim_product": pair.format("product")})
    own = {r["customer_key"]: (r["customer_level_1"], r["customer_level_2"]) for r in pq.read_table(f"{base}/dim_customer.parquet").to_pylist()}
    families = {r["product_key"]: (r["product_level_1"], r["product_level_2"]) for r in pq.read_table(f"{base}/dim_product.parquet").to_pylist()}
    for r in found.select("customer_key", "product_key", *found.columns[-4:]).distinct().collect():
        assert tuple(r)[2:] == own.get(r.customer_key, (None, None)) + families.get(r.product_key, (None, None))


def test_price_and_volume_parts_of_the_bridge(spark):
    for r in RJ.price_volume_bridge(spark, data_dir("sf0.001")).filter("upsell != 0 OR downsell != 0").limit(500).collect():
        assert r.upsell_price + r.upsell_volume == pytest.approx(float(r.upsell)) and r.downsell_price + r.downsell_volume == pytest.approx(float(r.downsell))


def test_reports_follow_their_tables(spark, tmp_path):
    for name in (*REVENUE_TABLES, "non_recurring_revenue"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path)
    before = RJ.rpt_revenue(spark, str(tmp_path)).count()
    fact = pq.read_table(tmp_path / "fact_revenue.parquet")
    (tmp_path / "fact_revenue.parquet").chmod(0o644)
    pq.write_table(fact.slice(0, len(fact) // 2), tmp_path / "fact_revenue.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert RJ.rpt_revenue(spark, str(tmp_path)).count() < before
