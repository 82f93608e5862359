"""Revenue movement jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls; each returns a lazy
DataFrame over the Parquet tables in ``base`` (``fact_revenue``,
``dim_customer``, ``dim_product``, ``dim_calendar``, ``non_recurring_revenue``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrmotion.functions.storage import written
from arrmotion.operators import analytics as A
from arrmotion.operators import guards as G
from arrmotion.operators import monthly as MO
from arrmotion.operators.account_risk import account_loss_risk as _account_loss_risk
from arrmotion.operators.account_risk import account_months
from arrmotion.operators.intake import fact_intake as _fact_intake
from arrmotion.operators.movement import contract_at_levels
from arrmotion.operators.reconciliation import revenue_reconciliation as _revenue_reconciliation
from arrmotion.plans.model import RevenueModel
from arrmotion.sources.tables import read_table


def _model(spark: SparkSession, base: str, **kw) -> RevenueModel:
    return RevenueModel.shared(spark, base, **kw)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---- intake and monthly layer ------------------------------------------------

def fact_intake(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each line with accepted / reason from the intake rules."""
    return _fact_intake(_t(spark, base, "fact_revenue"), _t(spark, base, "dim_customer"), _t(spark, base, "dim_product"))


def date_joins(spark: SparkSession, base: str) -> DataFrame:
    return MO.date_joins(_t(spark, base, "fact_revenue"), _t(spark, base, "dim_customer"), _t(spark, base, "dim_product"))


def segment_bounds(spark: SparkSession, base: str) -> DataFrame:
    return MO.segment_bounds(_t(spark, base, "fact_revenue"))


def date_scaffolding(spark: SparkSession, base: str) -> DataFrame:
    return MO.date_scaffolding(_t(spark, base, "fact_revenue"), _t(spark, base, "dim_calendar"))


def aggregated_revenue(spark: SparkSession, base: str) -> DataFrame:
    grid = _model(spark, base).arr_grid
    return grid.select(
        "revenue_key", "customer_key", "customer_level_1", "product_key", "product_level_1", "entity_key",
        "other_key", "revenue_type", "month_roll", "mrr", "volume",
    )


def fiscal_offset(spark: SparkSession, base: str) -> DataFrame:
    return MO.fiscal_offset(_t(spark, base, "dim_calendar"))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("monthly_revenue")


def arr_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue on closed calendar months only."""
    return _model(spark, base, closed_only=True).monthly_revenue()


# ---- contracts and period layer -------------------------------------------

def customer_contract(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_contract


def customer_product_contract(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_product_contract


def product_churn_month(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_product_contract.select(
        "customer_level_1", "product_level_1", F.col("product_churn_month").alias("churn_month")
    )


def two_level_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Customer contracts at (parent account, segment) grain."""
    return contract_at_levels(_model(spark, base).arr_grid, ("customer_level_1", "customer_level_2"))


def two_level_rpt_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The revenue report with the pair of parent account and segment as the customer, written as a table."""
    return _model(spark, base).table("two_level_rpt_revenue")


def revenue_lags(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).revenue_lags()


def ytd_lag(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).ytd_lag()


def volume_lags(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).volume_lags()


def delta_by_period(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).delta_by_period()


def product_delta_sums(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).product_delta_sums()


def period_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("period_revenue")


# ---- lifecycle and movement events -------------------------------------------

def customer_lifecycle_events(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_lifecycle_events()


def customer_product_lifecycle_events(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_product_lifecycle_events()


def product_grew(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).product_grew()


def ranked_product(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).ranked_product()


def customer_month_totals(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_month_totals()


def nonzero_neighbors_lm(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).nonzero_neighbors("lm")


def nonzero_neighbors_l3m(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).nonzero_neighbors("l3m")


def nonzero_neighbors_ltm(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).nonzero_neighbors("ltm")


def nonzero_neighbors_ytd(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).nonzero_neighbors("ytd")


def gap_helpers(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).gap_helpers()


def customer_product_revenue_events(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_product_revenue_events()


def delta_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("delta_revenue")


def price_volume_effects(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).price_volume_effects()


def period_price_volume(spark: SparkSession, base: str) -> DataFrame:
    """Period revenue with price and volume columns, written as a table for later layers."""
    return _model(spark, base).table("period_price_volume")


def price_volume_split(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).price_volume_split()


def bridge_tie_out(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).bridge_tie_out()


def non_recurring_default(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, with_non_recurring=False).non_recurring_default()


# ---- reports -----------------------------------------------------------------

def rpt_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("rpt_revenue")


def rpt_revenue_bridge(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("rpt_revenue_bridge")


def two_level_bridge(spark: SparkSession, base: str) -> DataFrame:
    """The ARR bridge with the second customer and product levels in every layer."""
    return _model(spark, base).table("two_level_bridge")


def price_volume_bridge(spark: SparkSession, base: str) -> DataFrame:
    """The ARR bridge with upsell and downsell split into price and volume parts."""
    return _model(spark, base).rpt_revenue_bridge(price_volume=True)


def rpt_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).table("rpt_waterfall")


def waterfall_extra_kpis(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).rpt_waterfall(extra_kpis=True)


def retention_rates(spark: SparkSession, base: str) -> DataFrame:
    return A.retention_rates(_model(spark, base).table("rpt_revenue_bridge"))


def kpi_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return A.kpi_monthly_totals(_model(spark, base).table("rpt_waterfall"))


def kpi_restatement(spark: SparkSession, base: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """How lines loaded from ``since`` on changed the KPI totals of months reported before.

    A month counts as reported two months after its first day.
    """
    before, now = RevenueModel.from_folder(spark, base), _model(spark, base)
    before.fact = before.fact.where(F.col("loaded_at") < F.lit(since).cast(before.fact.schema["loaded_at"].dataType))
    due = F.add_months("month_roll", 2).cast("timestamp") <= F.lit(since).cast("timestamp")
    totals = [A.kpi_monthly_totals(m.rpt_waterfall().where(due)) for m in (before, now)]
    return A.kpi_changes(*totals)


def cohort_retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return A.cohort_retention_matrix(m.rpt_revenue(with_level=True))


def customer_movement_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.customer_movement_summary(_model(spark, base).table("rpt_revenue_bridge"))


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    return A.top_movers(_model(spark, base).table("rpt_waterfall"))


def segment_bridge(spark: SparkSession, base: str) -> DataFrame:
    """ARR bridge per customer segment and legal entity, for segment dashboards."""
    return A.segment_bridge(_model(spark, base).table("rpt_revenue_bridge"), _t(spark, base, "dim_customer"))


def arr_rollup(spark: SparkSession, base: str) -> DataFrame:
    return A.arr_rollup(_model(spark, base).table("monthly_revenue"))


def approx_active_customers(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_active_customers(_model(spark, base).table("monthly_revenue"))


def approx_arr_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_arr_quantiles(_model(spark, base).table("monthly_revenue"))


def account_loss_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk of each paying parent account to stop within three months, for account teams."""
    months = account_months(_model(spark, base).table("monthly_revenue"))
    return _account_loss_risk(written(months, "account-months"))


# ---- guards and audits -------------------------------------------------------

def guard_calendar_unique(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_calendar_unique(_t(spark, base, "dim_calendar"))


def guard_fact_months(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_fact_months(_t(spark, base, "fact_revenue"))


def guard_key_month_unique(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_key_month_unique(_t(spark, base, "fact_revenue"), _t(spark, base, "dim_customer"))


def guard_customer_product_month(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_customer_product_month(_t(spark, base, "fact_revenue"))


def guard_unmapped_dims(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_unmapped_dims(
        _t(spark, base, "fact_revenue"), _t(spark, base, "dim_customer"), _t(spark, base, "dim_product")
    )


def guard_dims_unique(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_dims_unique(_t(spark, base, "dim_customer"), _t(spark, base, "dim_product"))


def late_lines(spark: SparkSession, base: str) -> DataFrame:
    return G.late_lines(_t(spark, base, "fact_revenue"))


def restated_lines(spark: SparkSession, base: str) -> DataFrame:
    return G.restated_lines(_t(spark, base, "fact_revenue"))


def revenue_type_audit(spark: SparkSession, base: str) -> DataFrame:
    return G.revenue_type_audit(_t(spark, base, "fact_revenue"))


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """How much billed revenue reaches the ARR bridge per month and legal entity, and where the rest stops."""
    m = _model(spark, base)
    return _revenue_reconciliation(m.fact, m.dim_calendar, m.table("monthly_revenue"), m.table("rpt_revenue_bridge"))
