"""DuckDB statements of the movement layers, used to check the Spark plans.

Each constant is a complete query over the raw tables (registered as views
under their table names). They share the layer definitions of
``movement_layers.sql`` and differ only in the final SELECT.
"""

from __future__ import annotations

from pathlib import Path

LAYERS = (Path(__file__).with_name("movement_layers.sql")).read_text()


def _q(final_select: str) -> str:
    return "WITH " + LAYERS + "\n" + final_select


P4 = ("lm", "l3m", "ltm", "ytd")

DATE_JOINS_SQL = _q("SELECT * FROM dj")
SEGMENT_BOUNDS_SQL = _q(
    "SELECT revenue_key, revenue_type, s AS segment_start_month, e AS segment_end_month FROM seg"
)
DATE_SCAFFOLDING_SQL = _q("SELECT revenue_key, revenue_type, month_roll, mrr AS revenue, volume FROM agg")
AGGREGATED_REVENUE_SQL = _q(
    "SELECT revenue_key, customer_key, customer_level_1, product_key, product_level_1, entity_key, other_key, "
    "revenue_type, month_roll, mrr, volume FROM agg"
)
FISCAL_OFFSET_SQL = _q(
    "SELECT month_roll, CAST(month(month_roll - INTERVAL 3 MONTH) AS INTEGER) AS ytd_helper, "
    "CAST(year(month_roll + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year FROM cal"
)
MONTHLY_REVENUE_SQL = _q(
    "SELECT revenue_key AS monthly_revenue_key, customer_key, entity_key, customer_level_1, product_key, "
    "product_level_1, other_key, revenue_type, month_roll, arr, mrr, volume, ytd_helper FROM mr"
)
CUSTOMER_CONTRACT_SQL = _q("SELECT * FROM cc")
CUSTOMER_PRODUCT_CONTRACT_SQL = _q("SELECT * FROM cpc")
PRODUCT_CHURN_MONTH_SQL = _q(
    "SELECT customer_level_1, product_level_1, product_churn_month AS churn_month FROM cpc"
)
TWO_LEVEL_HIERARCHY_SQL = _q(
    "SELECT customer_level_1, customer_level_2, min(month_roll) AS customer_join_month, "
    "max(month_roll) AS customer_end_month, CAST(max(month_roll) + INTERVAL 1 MONTH AS DATE) AS customer_churn_month "
    "FROM mr WHERE mrr <> 0 GROUP BY customer_level_1, customer_level_2"
)
REVENUE_LAGS_SQL = _q(
    "SELECT revenue_key AS monthly_revenue_key, month_roll, arr, arr_lm, arr_l3m, arr_ltm FROM lagged"
)
YTD_LAG_SQL = _q("SELECT revenue_key AS monthly_revenue_key, month_roll, ytd_helper, arr_ytd FROM lagged")
VOLUME_LAGS_SQL = _q(
    "SELECT revenue_key AS monthly_revenue_key, month_roll, volume, volume_lm, volume_l3m, volume_ltm, volume_ytd "
    "FROM lagged"
)
DELTA_BY_PERIOD_SQL = _q(
    "SELECT revenue_key AS monthly_revenue_key, month_roll, arr_lm_delta, arr_l3m_delta, arr_ltm_delta, "
    "arr_ytd_delta FROM deltas"
)
PRODUCT_DELTA_SUMS_SQL = _q("SELECT * FROM pds")
PERIOD_REVENUE_SQL = _q(
    "SELECT revenue_key AS period_revenue_key, customer_key, customer_level_1, product_key, product_level_1, "
    "entity_key, other_key, month_roll, revenue_type, mrr, arr, volume, arr_lm, arr_l3m, arr_ltm, arr_ytd, "
    "arr_lm_delta, arr_l3m_delta, arr_ltm_delta, arr_ytd_delta, sum_arr_lm_delta, sum_arr_l3m_delta, "
    "sum_arr_ltm_delta, sum_arr_ytd_delta FROM pr"
)
_CUSTOMER_FLAGS = ", ".join(f"{p}_customer_{k}_flag" for p in P4 for k in ("new", "churn", "existing"))
_PRODUCT_FLAGS = ", ".join(f"{p}_product_{k}_flag" for p in P4 for k in ("churn", "existing"))
CUSTOMER_LIFECYCLE_EVENTS_SQL = _q(
    f"SELECT revenue_key AS customer_lifecycle_events_key, customer_level_1, month_roll, {_CUSTOMER_FLAGS} FROM cle"
)
CUSTOMER_PRODUCT_LIFECYCLE_EVENTS_SQL = _q(
    "SELECT revenue_key AS customer_product_lifecycle_events_key, customer_level_1, product_level_1, month_roll, "
    f"{_PRODUCT_FLAGS} FROM cple"
)
PRODUCT_GREW_SQL = _q(
    "SELECT revenue_key AS period_revenue_key, month_roll, "
    + ", ".join(
        f"CASE WHEN sum_arr_{p}_delta > 0 THEN 1 ELSE 0 END AS {p}_product_grew, "
        f"CASE WHEN sum_arr_{p}_delta < 0 THEN 1 ELSE 0 END AS {p}_product_declined"
        for p in P4
    )
    + " FROM pr"
)
RANKED_PRODUCT_SQL = _q(
    "SELECT revenue_key AS period_revenue_key, month_roll, "
    + ", ".join(
        f"r_{p}_cross AS {p}_cross_sell_flag, r_{p}_up AS {p}_upsell_flag, r_{p}_down AS {p}_downsell_flag"
        for p in P4
    )
    + " FROM rp"
)
CUSTOMER_MONTH_TOTALS_SQL = _q(
    "SELECT customer_level_1, month_roll, total_arr, total_arr_l3m, total_arr_ltm, total_arr_ytd, any_nonzero_arr "
    "FROM cmt"
)
NONZERO_NEIGHBORS_LM_SQL = _q("SELECT customer_level_1, month_roll, prev_nonzero_month, next_nonzero_month FROM nb")
NONZERO_NEIGHBORS_L3M_SQL = _q(
    "SELECT customer_level_1, month_roll, prev_nonzero_month_l3m, next_nonzero_month_l3m FROM nb"
)
NONZERO_NEIGHBORS_LTM_SQL = _q(
    "SELECT customer_level_1, month_roll, prev_nonzero_month_ltm, next_nonzero_month_ltm FROM nb"
)
NONZERO_NEIGHBORS_YTD_SQL = _q(
    "SELECT customer_level_1, month_roll, prev_nonzero_month_ytd, next_nonzero_month_ytd FROM nb"
)
GAP_HELPERS_SQL = _q("SELECT * FROM gh")
_RANKED = ", ".join(f"{p}_{k}_flag" for p in P4 for k in ("cross_sell", "upsell", "downsell"))
CUSTOMER_PRODUCT_REVENUE_EVENTS_SQL = _q(
    "SELECT revenue_key AS customer_product_revenue_events_key, customer_key, customer_level_1, product_key, "
    "product_level_1, entity_key, other_key, month_roll, revenue_type, winback_helper, deactivation_helper, "
    "reactivation_helper, intermittent_churn_helper, l3m_reactivation_helper, l3m_winback_helper, "
    "ltm_reactivation_helper, ltm_winback_helper, ytd_reactivation_helper, ytd_winback_helper, "
    f"{_RANKED} FROM cpre"
)
_BUCKETS = (
    "delta_customer_new", "delta_customer_churn", "deactivation", "Intermittent_churn", "reactivation", "winback",
    "delta_cross_sell", "delta_downgrade", "delta_upsell", "delta_downsell",
)
_BUCKET_COLS = ", ".join(f"{p}_{b}" for p in P4 for b in _BUCKETS)
DELTA_REVENUE_SQL = _q(f"SELECT revenue_key AS delta_revenue_key, month_roll, {_BUCKET_COLS} FROM dr")
RPT_REVENUE_SQL = _q(
    "SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll, arr, mrr, "
    "customer_cohort, customer_tenure, cltv, volume, is_customer_new, is_customer_churn FROM rpt"
)
RPT_REVENUE_BRIDGE_SQL = _q("SELECT * FROM bridge")
RPT_WATERFALL_SQL = _q("SELECT * FROM waterfall")
WATERFALL_EXTRA_KPIS_SQL = _q(
    "SELECT * FROM waterfall UNION ALL "
    + " UNION ALL ".join(
        f"SELECT snowball_key, customer_key, product_key, entity_key, other_key, month_roll, period_type, '{k}', "
        f"{k}, revenue_type FROM bridge WHERE {k} IS NOT NULL AND {k} <> 0"
        for k in ("deactivation", "Intermittent_churn", "reactivation", "winback")
    )
)
NON_RECURRING_DEFAULT_SQL = _q(
    "SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll, arr, arr_ltm, "
    "ltm_delta_cross_sell AS cross_sell, ltm_delta_customer_new AS new_customer FROM dr "
    "WHERE revenue_type = 'Non-Recurring'"
)
BRIDGE_TIE_OUT_SQL = _q(
    " UNION ALL ".join(
        f"SELECT * FROM (SELECT revenue_key AS delta_revenue_key, month_roll, '{p}' AS period_type, revenue_type, "
        f"CAST(arr - arr_{p} - (" + " + ".join(f"{p}_{b}" for b in _BUCKETS) + ") AS DECIMAL(38,2)) AS gap "
        "FROM dr) WHERE gap <> 0"
        for p in P4
    )
)
RETENTION_RATES_SQL = _q(
    "SELECT month_roll, period_type, sum(bop_arr) AS bop, sum(grr) AS grr, sum(nrr) AS nrr, "
    "CASE WHEN sum(bop_arr) = 0 THEN NULL ELSE CAST(sum(grr) AS DOUBLE) / CAST(sum(bop_arr) AS DOUBLE) END AS grr_rate, "
    "CASE WHEN sum(bop_arr) = 0 THEN NULL ELSE CAST(sum(nrr) AS DOUBLE) / CAST(sum(bop_arr) AS DOUBLE) END AS nrr_rate "
    "FROM bridge WHERE period_type IN ('lm', 'l3m', 'ltm', 'ytd') GROUP BY month_roll, period_type"
)
KPI_MONTHLY_TOTALS_SQL = _q(
    "SELECT month_roll, period_type, entity_key, kpi, sum(kpi_value) AS kpi_value, count(*) AS row_count "
    "FROM waterfall GROUP BY month_roll, period_type, entity_key, kpi"
)
COHORT_RETENTION_MATRIX_SQL = _q(
    "SELECT customer_cohort, customer_tenure, sum(mrr) AS mrr, "
    "count(DISTINCT CASE WHEN mrr <> 0 THEN customer_level_1 END) AS active_customers "
    "FROM rpt WHERE customer_cohort IS NOT NULL AND customer_tenure >= 0 GROUP BY customer_cohort, customer_tenure"
)
CUSTOMER_MOVEMENT_SUMMARY_SQL = _q(
    "SELECT customer_key, period_type, sum(new_customer) AS new_customer, sum(customer_churn) AS customer_churn, "
    "sum(product_churn) AS product_churn, sum(deactivation) AS deactivation, "
    "sum(Intermittent_churn) AS Intermittent_churn, sum(reactivation) AS reactivation, sum(winback) AS winback, "
    "sum(cross_sell) AS cross_sell, sum(upsell) AS upsell, sum(downsell) AS downsell, "
    "count(DISTINCT CASE WHEN eop_arr <> 0 THEN month_roll END) AS months "
    "FROM bridge GROUP BY customer_key, period_type"
)
TOP_MOVERS_SQL = _q(
    "SELECT month_roll, kpi, CAST(rnk AS INTEGER) AS rank, customer_key, total FROM ("
    " SELECT month_roll, kpi, customer_key, total,"
    " row_number() OVER (PARTITION BY month_roll, kpi ORDER BY abs(total) DESC, customer_key ASC) AS rnk"
    " FROM (SELECT month_roll, kpi, customer_key, sum(kpi_value) AS total FROM waterfall"
    "  WHERE period_type = 'lm' AND kpi IN ('new_customer', 'customer_churn', 'cross_sell', 'product_churn',"
    "  'upsell', 'downsell') GROUP BY month_roll, kpi, customer_key)"
    ") WHERE rnk <= 10"
)
ARR_ROLLUP_SQL = _q(
    "SELECT month_roll, 'entity_family' AS grouping_level, entity_key, product_level_1, sum(arr) AS arr, "
    "sum(mrr) AS mrr FROM mr GROUP BY month_roll, entity_key, product_level_1 "
    "UNION ALL SELECT month_roll, 'entity', entity_key, NULL, sum(arr), sum(mrr) FROM mr GROUP BY month_roll, entity_key "
    "UNION ALL SELECT month_roll, 'total', NULL, NULL, sum(arr), sum(mrr) FROM mr GROUP BY month_roll"
)
_PV = []
for _p in P4:
    _PV.append(
        f"CASE WHEN v <> 0 AND v_{_p} <> 0 THEN (a / v - a_{_p} / v_{_p}) * v ELSE 0 END AS {_p}_price_effect, "
        f"CASE WHEN v <> 0 AND v_{_p} <> 0 THEN (v - v_{_p}) * a_{_p} / v_{_p} ELSE s_{_p} END AS {_p}_volume_effect, "
        f"CASE WHEN s_{_p} <> 0 THEN (CASE WHEN v <> 0 AND v_{_p} <> 0 THEN (a / v - a_{_p} / v_{_p}) * v ELSE 0 END)"
        f" / s_{_p} END AS {_p}_price_share"
    )
_PV_AGG = (
    "SELECT customer_level_1, product_level_1, revenue_type, month_roll, CAST(sum(arr) AS DOUBLE) AS a, "
    "CAST(sum(volume) AS DOUBLE) AS v, "
    + ", ".join(
        f"CAST(sum(arr_{p}) AS DOUBLE) AS a_{p}, CAST(sum(volume_{p}) AS DOUBLE) AS v_{p}, "
        f"CAST(sum(arr_{p}_delta) AS DOUBLE) AS s_{p}"
        for p in P4
    )
    + " FROM deltas GROUP BY customer_level_1, product_level_1, revenue_type, month_roll"
)
PRICE_VOLUME_EFFECTS_SQL = _q(
    "SELECT customer_level_1, product_level_1, revenue_type, month_roll, " + ", ".join(_PV) + f" FROM ({_PV_AGG})"
)
PRICE_VOLUME_SPLIT_SQL = _q(
    "SELECT d.revenue_key AS delta_revenue_key, d.month_roll, "
    + ", ".join(
        f"CAST(d.{p}_delta_{k} AS DOUBLE) * coalesce(e.{p}_price_share, 0) AS {p}_delta_price_{k}, "
        f"CAST(d.{p}_delta_{k} AS DOUBLE) * (1 - coalesce(e.{p}_price_share, 0)) AS {p}_delta_volume_{k}"
        for p in P4
        for k in ("upsell", "downsell")
    )
    + " FROM dr d LEFT JOIN (SELECT customer_level_1, product_level_1, revenue_type, month_roll, "
    + ", ".join(_PV)
    + f" FROM ({_PV_AGG})) e ON e.customer_level_1 = d.customer_level_1 AND e.product_level_1 = d.product_level_1 "
    "AND e.revenue_type = d.revenue_type AND e.month_roll = d.month_roll"
)
_SEG = (
    "bop_arr", "new_customer", "cross_sell", "upsell", "reactivation", "winback", "downsell", "product_churn",
    "customer_churn", "deactivation", "Intermittent_churn", "eop_arr", "grr", "nrr",
)
SEGMENT_BRIDGE_SQL = _q(
    "SELECT b.month_roll, b.period_type, c.customer_level_2, b.entity_key, "
    + ", ".join(f"CAST(sum(b.{m}) AS DECIMAL(38,2)) AS {m}" for m in _SEG)
    + ", count(*) AS rows FROM bridge b LEFT JOIN dim_customer c ON c.customer_key = b.customer_key "
    "GROUP BY b.month_roll, b.period_type, c.customer_level_2, b.entity_key"
)

REVENUE_RECONCILIATION_SQL = _q("""
SELECT CAST(date_trunc('month', l.month) AS DATE) AS month, l.entity_key,
  CASE WHEN l.month IS NULL THEN 'null_month'
       WHEN day(l.month) <> 1 THEN 'not_first_of_month'
       WHEN coalesce(l.revenue, 0) = 0 THEN 'no_revenue'
       WHEN EXISTS (SELECT 1 FROM bridge b WHERE b.period_type = 'lm' AND b.snowball_key = l.revenue_key
                    AND b.revenue_type = l.revenue_type AND b.month_roll = l.month) THEN 'in_bridge'
       WHEN l.revenue_type NOT IN ('Recurring', 'Re-occurring') THEN 'type_left_out'
       WHEN l.month NOT IN (SELECT month_roll FROM cal) THEN 'not_in_calendar'
       WHEN m.customer_level_1 IS NULL THEN 'no_parent'
       WHEN m.product_level_1 IS NULL THEN 'no_family'
       ELSE 'other' END AS outcome,
  count(*) AS lines, CAST(sum(coalesce(l.revenue, 0)) AS DECIMAL(38,2)) AS revenue
FROM cur l
LEFT JOIN mr m ON m.revenue_key = l.revenue_key AND m.revenue_type = l.revenue_type AND m.month_roll = l.month
GROUP BY ALL""")
