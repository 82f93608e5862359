-- Movement layers written plainly for DuckDB, as an independent statement of what
-- the Spark plans compute: range join to the calendar, self-joins for lags and
-- nearest non-zero months, and one UNION ALL branch per bridge period and KPI.
-- This file is the body of a WITH clause; each check appends its final SELECT.
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM fact_revenue
  ) WHERE rn = 1
),
valid AS (
  SELECT * FROM cur
  WHERE month IS NOT NULL AND day(month) = 1 AND revenue IS NOT NULL AND revenue <> 0
),
dj AS (
  SELECT v.line_id, v.revenue_key, v.customer_key, c.customer_level_1, v.product_key, p.product_level_1,
         v.entity_key, v.other_key, v.revenue_type, v.month, v.revenue, v.volume
  FROM valid v
  LEFT JOIN dim_customer c ON c.customer_key = v.customer_key
  LEFT JOIN dim_product p ON p.product_key = v.product_key
),
seg AS (
  SELECT revenue_key, revenue_type, min(month) AS s, max(month) AS e,
         max(customer_key) AS customer_key, max(product_key) AS product_key,
         max(entity_key) AS entity_key, max(other_key) AS other_key
  FROM valid GROUP BY revenue_key, revenue_type
),
cal AS (SELECT DISTINCT month_roll FROM dim_calendar WHERE month_roll IS NOT NULL),
grid AS (
  SELECT g.*, c.month_roll, cu.customer_level_1, cu.customer_level_2, pr.product_level_1
  FROM seg g
  JOIN cal c ON c.month_roll >= g.s AND c.month_roll <= CAST(g.e + INTERVAL 12 MONTH AS DATE)
  LEFT JOIN dim_customer cu ON cu.customer_key = g.customer_key
  LEFT JOIN dim_product pr ON pr.product_key = g.product_key
),
msum AS (
  SELECT revenue_key, revenue_type, month, sum(revenue) AS rev, sum(volume) AS vol
  FROM valid GROUP BY revenue_key, revenue_type, month
),
agg AS (
  SELECT g.revenue_key, g.customer_key, g.customer_level_1, g.customer_level_2, g.product_key, g.product_level_1,
         g.entity_key, g.other_key, g.revenue_type, g.month_roll,
         CAST(coalesce(m.rev, 0) AS DECIMAL(38,2)) AS mrr, CAST(coalesce(m.vol, 0) AS DECIMAL(38,2)) AS volume
  FROM grid g
  LEFT JOIN msum m ON m.revenue_key = g.revenue_key AND m.revenue_type = g.revenue_type AND m.month = g.month_roll
),
trail AS (
  SELECT a.revenue_key, a.revenue_type, a.month_roll, sum(b.mrr) AS t12
  FROM agg a JOIN agg b
    ON b.revenue_key = a.revenue_key
   AND b.revenue_type = a.revenue_type
   AND b.month_roll <= a.month_roll
   AND b.month_roll >= CAST(a.month_roll - INTERVAL 11 MONTH AS DATE)
  GROUP BY a.revenue_key, a.revenue_type, a.month_roll
),
mr AS (
  SELECT a.*,
         CAST(CASE WHEN a.revenue_type IN ('1', 'Recurring') THEN a.mrr * 12 ELSE t.t12 END AS DECIMAL(38,2)) AS arr,
         CAST(month(a.month_roll - INTERVAL 3 MONTH) AS INTEGER) AS ytd_helper
  FROM agg a JOIN trail t USING (revenue_key, revenue_type, month_roll)
),
by_key_month AS (
  SELECT revenue_key, month_roll, sum(arr) AS arr, sum(volume) AS volume FROM mr GROUP BY revenue_key, month_roll
),
by_pair_month AS (
  SELECT customer_key, product_key, month_roll, sum(arr) AS arr, sum(volume) AS volume
  FROM mr GROUP BY customer_key, product_key, month_roll
),
lagged AS (
  SELECT a.*,
    CAST(coalesce(l1.arr, 0) AS DECIMAL(38,2)) AS arr_lm,
    CAST(coalesce(l3.arr, 0) AS DECIMAL(38,2)) AS arr_l3m,
    CAST(coalesce(l12.arr, 0) AS DECIMAL(38,2)) AS arr_ltm,
    CAST(coalesce(y.arr, 0) AS DECIMAL(38,2)) AS arr_ytd,
    CAST(coalesce(l1.volume, 0) AS DECIMAL(38,2)) AS volume_lm,
    CAST(coalesce(l3.volume, 0) AS DECIMAL(38,2)) AS volume_l3m,
    CAST(coalesce(l12.volume, 0) AS DECIMAL(38,2)) AS volume_ltm,
    CAST(coalesce(y.volume, 0) AS DECIMAL(38,2)) AS volume_ytd
  FROM mr a
  LEFT JOIN by_key_month l1 ON l1.revenue_key = a.revenue_key AND l1.month_roll = CAST(a.month_roll - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN by_key_month l3 ON l3.revenue_key = a.revenue_key AND l3.month_roll = CAST(a.month_roll - INTERVAL 3 MONTH AS DATE)
  LEFT JOIN by_key_month l12 ON l12.revenue_key = a.revenue_key AND l12.month_roll = CAST(a.month_roll - INTERVAL 12 MONTH AS DATE)
  LEFT JOIN by_pair_month y ON y.customer_key = a.customer_key AND y.product_key = a.product_key
        AND y.month_roll = CAST(a.month_roll - to_months(a.ytd_helper) AS DATE)
),
deltas AS (
  SELECT *,
    CAST(arr - arr_lm AS DECIMAL(38,2)) AS arr_lm_delta,
    CAST(arr - arr_l3m AS DECIMAL(38,2)) AS arr_l3m_delta,
    CAST(arr - arr_ltm AS DECIMAL(38,2)) AS arr_ltm_delta,
    CAST(arr - arr_ytd AS DECIMAL(38,2)) AS arr_ytd_delta
  FROM lagged
),
pds AS (
  SELECT customer_level_1, product_level_1, revenue_type, month_roll,
    CAST(sum(arr_lm_delta) AS DECIMAL(38,2)) AS sum_arr_lm_delta,
    CAST(sum(arr_l3m_delta) AS DECIMAL(38,2)) AS sum_arr_l3m_delta,
    CAST(sum(arr_ltm_delta) AS DECIMAL(38,2)) AS sum_arr_ltm_delta,
    CAST(sum(arr_ytd_delta) AS DECIMAL(38,2)) AS sum_arr_ytd_delta
  FROM deltas GROUP BY customer_level_1, product_level_1, revenue_type, month_roll
),
pr AS (
  SELECT d.*, s.sum_arr_lm_delta, s.sum_arr_l3m_delta, s.sum_arr_ltm_delta, s.sum_arr_ytd_delta
  FROM deltas d
  LEFT JOIN pds s ON s.customer_level_1 = d.customer_level_1 AND s.product_level_1 = d.product_level_1
       AND s.revenue_type = d.revenue_type AND s.month_roll = d.month_roll
),
cc AS (
  SELECT customer_level_1, min(month_roll) AS customer_join_month, max(month_roll) AS customer_end_month,
         CAST(max(month_roll) + INTERVAL 1 MONTH AS DATE) AS customer_churn_month
  FROM mr WHERE mrr <> 0 GROUP BY customer_level_1
),
cpc AS (
  SELECT customer_level_1, product_level_1, min(month_roll) AS product_start_month,
         max(month_roll) AS product_end_month,
         CAST(max(month_roll) + INTERVAL 1 MONTH AS DATE) AS product_churn_month
  FROM mr WHERE mrr <> 0 GROUP BY customer_level_1, product_level_1
),
cle_base AS (
  SELECT m.revenue_key, m.customer_level_1, m.product_level_1, m.month_roll, m.ytd_helper,
    c.customer_join_month, c.customer_churn_month,
    (year(m.month_roll) * 12 + month(m.month_roll)) - (year(c.customer_join_month) * 12 + month(c.customer_join_month)) AS jd,
    (year(m.month_roll) * 12 + month(m.month_roll)) - (year(c.customer_churn_month) * 12 + month(c.customer_churn_month)) AS cd
  FROM mr m JOIN cc c ON c.customer_level_1 = m.customer_level_1
),
cle AS (
  SELECT revenue_key, customer_level_1, product_level_1, month_roll, ytd_helper,
    CASE WHEN month_roll = customer_join_month THEN 1 ELSE 0 END AS lm_customer_new_flag,
    CASE WHEN month_roll = customer_churn_month THEN 1 ELSE 0 END AS lm_customer_churn_flag,
    CASE WHEN month_roll > customer_join_month AND month_roll < customer_churn_month THEN 1 ELSE 0 END AS lm_customer_existing_flag,
    CASE WHEN jd < 3 THEN 1 ELSE 0 END AS l3m_customer_new_flag,
    CASE WHEN cd >= 0 AND cd < 3 THEN 1 ELSE 0 END AS l3m_customer_churn_flag,
    CASE WHEN jd >= 3 AND month_roll < customer_churn_month THEN 1 ELSE 0 END AS l3m_customer_existing_flag,
    CASE WHEN jd < 12 THEN 1 ELSE 0 END AS ltm_customer_new_flag,
    CASE WHEN cd >= 0 AND cd < 12 THEN 1 ELSE 0 END AS ltm_customer_churn_flag,
    CASE WHEN jd >= 12 AND month_roll < customer_churn_month THEN 1 ELSE 0 END AS ltm_customer_existing_flag,
    CASE WHEN jd < ytd_helper THEN 1 ELSE 0 END AS ytd_customer_new_flag,
    CASE WHEN cd >= 0 AND cd < ytd_helper THEN 1 ELSE 0 END AS ytd_customer_churn_flag,
    CASE WHEN jd >= ytd_helper AND month_roll < customer_churn_month THEN 1 ELSE 0 END AS ytd_customer_existing_flag
  FROM cle_base
),
cple_base AS (
  SELECT e.*, p.product_start_month, p.product_churn_month,
    (year(e.month_roll) * 12 + month(e.month_roll)) - (year(p.product_start_month) * 12 + month(p.product_start_month)) AS sd,
    (year(e.month_roll) * 12 + month(e.month_roll)) - (year(p.product_churn_month) * 12 + month(p.product_churn_month)) AS pcd
  FROM cle e JOIN cpc p ON p.customer_level_1 = e.customer_level_1 AND p.product_level_1 = e.product_level_1
),
cple AS (
  SELECT *,
    CASE WHEN lm_customer_existing_flag = 1 AND month_roll = product_churn_month THEN 1 ELSE 0 END AS lm_product_churn_flag,
    CASE WHEN lm_customer_existing_flag = 1 AND month_roll > product_start_month AND month_roll < product_churn_month THEN 1 ELSE 0 END AS lm_product_existing_flag,
    CASE WHEN l3m_customer_existing_flag = 1 AND pcd >= 0 AND pcd < 3 THEN 1 ELSE 0 END AS l3m_product_churn_flag,
    CASE WHEN l3m_customer_existing_flag = 1 AND sd >= 3 AND month_roll < product_churn_month THEN 1 ELSE 0 END AS l3m_product_existing_flag,
    CASE WHEN ltm_customer_existing_flag = 1 AND pcd >= 0 AND pcd < 12 THEN 1 ELSE 0 END AS ltm_product_churn_flag,
    CASE WHEN ltm_customer_existing_flag = 1 AND sd >= 12 AND month_roll < product_churn_month THEN 1 ELSE 0 END AS ltm_product_existing_flag,
    CASE WHEN ytd_customer_existing_flag = 1 AND pcd >= 0 AND pcd < ytd_helper THEN 1 ELSE 0 END AS ytd_product_churn_flag,
    CASE WHEN ytd_customer_existing_flag = 1 AND sd >= ytd_helper AND month_roll < product_churn_month THEN 1 ELSE 0 END AS ytd_product_existing_flag
  FROM cple_base
),
ev AS (
  SELECT p.*, e.lm_customer_new_flag, e.lm_customer_churn_flag, e.lm_customer_existing_flag,
    e.l3m_customer_new_flag, e.l3m_customer_churn_flag, e.l3m_customer_existing_flag,
    e.ltm_customer_new_flag, e.ltm_customer_churn_flag, e.ltm_customer_existing_flag,
    e.ytd_customer_new_flag, e.ytd_customer_churn_flag, e.ytd_customer_existing_flag,
    e.lm_product_churn_flag, e.lm_product_existing_flag, e.l3m_product_churn_flag, e.l3m_product_existing_flag,
    e.ltm_product_churn_flag, e.ltm_product_existing_flag, e.ytd_product_churn_flag, e.ytd_product_existing_flag,
    e.product_start_month
  FROM pr p JOIN cple e ON e.revenue_key = p.revenue_key AND e.month_roll = p.month_roll
),
cmt AS (
  SELECT customer_level_1, month_roll,
    CAST(sum(arr) AS DECIMAL(38,2)) AS total_arr, CAST(sum(arr_l3m) AS DECIMAL(38,2)) AS total_arr_l3m,
    CAST(sum(arr_ltm) AS DECIMAL(38,2)) AS total_arr_ltm, CAST(sum(arr_ytd) AS DECIMAL(38,2)) AS total_arr_ytd,
    max(CASE WHEN arr <> 0 THEN 1 ELSE 0 END) AS any_nonzero_arr,
    max(lm_customer_new_flag) AS lm_new, max(l3m_customer_new_flag) AS l3m_new,
    max(ltm_customer_new_flag) AS ltm_new, max(ytd_customer_new_flag) AS ytd_new
  FROM ev GROUP BY customer_level_1, month_roll
),
nb AS (
  SELECT c.customer_level_1, c.month_roll,
    (SELECT max(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll < c.month_roll AND x.arr <> 0) AS prev_nonzero_month,
    CASE WHEN c.lm_new = 1 THEN NULL ELSE (SELECT min(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll > c.month_roll AND x.arr <> 0) END AS next_nonzero_month,
    (SELECT max(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll < c.month_roll AND x.arr_l3m <> 0) AS prev_nonzero_month_l3m,
    CASE WHEN c.l3m_new = 1 THEN NULL ELSE (SELECT min(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll > c.month_roll AND x.arr_l3m <> 0) END AS next_nonzero_month_l3m,
    (SELECT max(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll < c.month_roll AND x.arr_ltm <> 0) AS prev_nonzero_month_ltm,
    CASE WHEN c.ltm_new = 1 THEN NULL ELSE (SELECT min(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll > c.month_roll AND x.arr_ltm <> 0) END AS next_nonzero_month_ltm,
    (SELECT max(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll < c.month_roll AND x.arr_ytd <> 0) AS prev_nonzero_month_ytd,
    CASE WHEN c.ytd_new = 1 THEN NULL ELSE (SELECT min(x.month_roll) FROM ev x WHERE x.customer_level_1 = c.customer_level_1 AND x.month_roll > c.month_roll AND x.arr_ytd <> 0) END AS next_nonzero_month_ytd
  FROM cmt c
),
gh_base AS (
  SELECT n.*, t.total_arr, t.total_arr_l3m, t.total_arr_ltm, t.total_arr_ytd,
    (year(n.next_nonzero_month) * 12 + month(n.next_nonzero_month)) - (year(n.prev_nonzero_month) * 12 + month(n.prev_nonzero_month)) AS d_pn,
    (year(n.month_roll) * 12 + month(n.month_roll)) - (year(n.prev_nonzero_month) * 12 + month(n.prev_nonzero_month)) AS d_pm,
    (year(n.next_nonzero_month_l3m) * 12 + month(n.next_nonzero_month_l3m)) - (year(n.prev_nonzero_month_l3m) * 12 + month(n.prev_nonzero_month_l3m)) AS d_l3m,
    (year(n.next_nonzero_month_ltm) * 12 + month(n.next_nonzero_month_ltm)) - (year(n.prev_nonzero_month_ltm) * 12 + month(n.prev_nonzero_month_ltm)) AS d_ltm,
    (year(n.next_nonzero_month_ytd) * 12 + month(n.next_nonzero_month_ytd)) - (year(n.prev_nonzero_month_ytd) * 12 + month(n.prev_nonzero_month_ytd)) AS d_ytd
  FROM nb n JOIN cmt t USING (customer_level_1, month_roll)
),
gh AS (
  SELECT customer_level_1, month_roll,
    CASE WHEN total_arr = 0 AND d_pn = 3 THEN 1 ELSE 0 END AS deactivation_helper,
    CASE WHEN total_arr <> 0 AND d_pm = 3 THEN 1 ELSE 0 END AS reactivation_helper,
    CASE WHEN total_arr = 0 AND d_pn >= 5 THEN 1 ELSE 0 END AS intermittent_churn_helper,
    CASE WHEN total_arr <> 0 AND d_pm >= 5 THEN 1 ELSE 0 END AS winback_helper,
    CASE WHEN total_arr <> 0 AND total_arr_l3m = 0 AND d_l3m = 3 THEN 1 ELSE 0 END AS l3m_reactivation_helper,
    CASE WHEN total_arr <> 0 AND total_arr_l3m = 0 AND d_l3m >= 5 THEN 1 ELSE 0 END AS l3m_winback_helper,
    CASE WHEN total_arr <> 0 AND total_arr_ltm = 0 AND d_ltm = 3 THEN 1 ELSE 0 END AS ltm_reactivation_helper,
    CASE WHEN total_arr <> 0 AND total_arr_ltm = 0 AND d_ltm >= 5 THEN 1 ELSE 0 END AS ltm_winback_helper,
    CASE WHEN total_arr <> 0 AND total_arr_ytd = 0 AND d_ytd = 3 THEN 1 ELSE 0 END AS ytd_reactivation_helper,
    CASE WHEN total_arr <> 0 AND total_arr_ytd = 0 AND d_ytd >= 5 THEN 1 ELSE 0 END AS ytd_winback_helper
  FROM gh_base
),
rp AS (
  SELECT e.*,
    CASE WHEN lm_customer_existing_flag = 1 AND product_start_month = month_roll THEN 1 ELSE 0 END AS r_lm_cross,
    CASE WHEN l3m_customer_existing_flag = 1 AND l3m_product_existing_flag = 0 THEN 1 ELSE 0 END AS r_l3m_cross,
    CASE WHEN ltm_customer_existing_flag = 1 AND ltm_product_existing_flag = 0 THEN 1 ELSE 0 END AS r_ltm_cross,
    CASE WHEN ytd_customer_existing_flag = 1 AND ytd_product_existing_flag = 0 THEN 1 ELSE 0 END AS r_ytd_cross,
    CASE WHEN coalesce(sum_arr_lm_delta, 0) > 0 AND lm_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_lm_up,
    CASE WHEN coalesce(sum_arr_lm_delta, 0) < 0 AND lm_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_lm_down,
    CASE WHEN coalesce(sum_arr_l3m_delta, 0) > 0 AND l3m_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_l3m_up,
    CASE WHEN coalesce(sum_arr_l3m_delta, 0) < 0 AND l3m_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_l3m_down,
    CASE WHEN coalesce(sum_arr_ltm_delta, 0) > 0 AND ltm_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_ltm_up,
    CASE WHEN coalesce(sum_arr_ltm_delta, 0) < 0 AND ltm_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_ltm_down,
    CASE WHEN coalesce(sum_arr_ytd_delta, 0) > 0 AND ytd_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_ytd_up,
    CASE WHEN coalesce(sum_arr_ytd_delta, 0) < 0 AND ytd_product_existing_flag = 1 THEN 1 ELSE 0 END AS r_ytd_down
  FROM ev e
),
cpre AS (
  SELECT r.*, g.deactivation_helper, g.reactivation_helper, g.intermittent_churn_helper, g.winback_helper,
    g.l3m_reactivation_helper, g.l3m_winback_helper, g.ltm_reactivation_helper, g.ltm_winback_helper,
    g.ytd_reactivation_helper, g.ytd_winback_helper,
    CASE WHEN g.winback_helper = 0 AND g.deactivation_helper = 0 AND g.reactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_lm_cross ELSE 0 END AS lm_cross_sell_flag,
    CASE WHEN g.winback_helper = 0 AND g.deactivation_helper = 0 AND g.reactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_lm_up ELSE 0 END AS lm_upsell_flag,
    CASE WHEN g.winback_helper = 0 AND g.deactivation_helper = 0 AND g.reactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_lm_down ELSE 0 END AS lm_downsell_flag,
    CASE WHEN g.l3m_winback_helper = 0 AND g.l3m_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_l3m_cross ELSE 0 END AS l3m_cross_sell_flag,
    CASE WHEN g.l3m_winback_helper = 0 AND g.l3m_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_l3m_up ELSE 0 END AS l3m_upsell_flag,
    CASE WHEN g.l3m_winback_helper = 0 AND g.l3m_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_l3m_down ELSE 0 END AS l3m_downsell_flag,
    CASE WHEN g.ltm_winback_helper = 0 AND g.ltm_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ltm_cross ELSE 0 END AS ltm_cross_sell_flag,
    CASE WHEN g.ltm_winback_helper = 0 AND g.ltm_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ltm_up ELSE 0 END AS ltm_upsell_flag,
    CASE WHEN g.ltm_winback_helper = 0 AND g.ltm_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ltm_down ELSE 0 END AS ltm_downsell_flag,
    CASE WHEN g.ytd_winback_helper = 0 AND g.ytd_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ytd_cross ELSE 0 END AS ytd_cross_sell_flag,
    CASE WHEN g.ytd_winback_helper = 0 AND g.ytd_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ytd_up ELSE 0 END AS ytd_upsell_flag,
    CASE WHEN g.ytd_winback_helper = 0 AND g.ytd_reactivation_helper = 0 AND g.deactivation_helper = 0 AND g.intermittent_churn_helper = 0 THEN r_ytd_down ELSE 0 END AS ytd_downsell_flag
  FROM rp r JOIN gh g ON g.customer_level_1 = r.customer_level_1 AND g.month_roll = r.month_roll
),
dr AS (
  SELECT c.*,
    CAST(CASE WHEN lm_customer_new_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_customer_new,
    CAST(CASE WHEN lm_customer_churn_flag = 1 THEN -arr_lm ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_customer_churn,
    CAST(CASE WHEN deactivation_helper = 1 THEN -arr_lm ELSE 0 END AS DECIMAL(38,2)) AS lm_deactivation,
    CAST(CASE WHEN intermittent_churn_helper = 1 THEN -arr_lm ELSE 0 END AS DECIMAL(38,2)) AS lm_Intermittent_churn,
    CAST(CASE WHEN reactivation_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS lm_reactivation,
    CAST(CASE WHEN winback_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS lm_winback,
    CAST(CASE WHEN lm_cross_sell_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_cross_sell,
    CAST(CASE WHEN deactivation_helper = 0 AND intermittent_churn_helper = 0 AND lm_product_churn_flag = 1 THEN -arr_lm ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_downgrade,
    CAST(CASE WHEN lm_upsell_flag = 1 THEN arr_lm_delta ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_upsell,
    CAST(CASE WHEN lm_downsell_flag = 1 THEN arr_lm_delta ELSE 0 END AS DECIMAL(38,2)) AS lm_delta_downsell,
    CAST(CASE WHEN l3m_customer_new_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_customer_new,
    CAST(CASE WHEN l3m_customer_churn_flag = 1 THEN -arr_l3m ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_customer_churn,
    CAST(CASE WHEN deactivation_helper = 1 THEN -arr_l3m ELSE 0 END AS DECIMAL(38,2)) AS l3m_deactivation,
    CAST(CASE WHEN intermittent_churn_helper = 1 THEN -arr_l3m ELSE 0 END AS DECIMAL(38,2)) AS l3m_Intermittent_churn,
    CAST(CASE WHEN l3m_reactivation_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS l3m_reactivation,
    CAST(CASE WHEN l3m_winback_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS l3m_winback,
    CAST(CASE WHEN l3m_cross_sell_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_cross_sell,
    CAST(CASE WHEN deactivation_helper = 0 AND intermittent_churn_helper = 0 AND l3m_product_churn_flag = 1 THEN -arr_l3m ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_downgrade,
    CAST(CASE WHEN l3m_upsell_flag = 1 THEN arr_l3m_delta ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_upsell,
    CAST(CASE WHEN l3m_downsell_flag = 1 THEN arr_l3m_delta ELSE 0 END AS DECIMAL(38,2)) AS l3m_delta_downsell,
    CAST(CASE WHEN ltm_customer_new_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_customer_new,
    CAST(CASE WHEN ltm_customer_churn_flag = 1 THEN -arr_ltm ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_customer_churn,
    CAST(CASE WHEN deactivation_helper = 1 THEN -arr_ltm ELSE 0 END AS DECIMAL(38,2)) AS ltm_deactivation,
    CAST(CASE WHEN intermittent_churn_helper = 1 THEN -arr_ltm ELSE 0 END AS DECIMAL(38,2)) AS ltm_Intermittent_churn,
    CAST(CASE WHEN ltm_reactivation_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ltm_reactivation,
    CAST(CASE WHEN ltm_winback_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ltm_winback,
    CAST(CASE WHEN ltm_cross_sell_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_cross_sell,
    CAST(CASE WHEN deactivation_helper = 0 AND intermittent_churn_helper = 0 AND ltm_product_churn_flag = 1 THEN -arr_ltm ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_downgrade,
    CAST(CASE WHEN ltm_upsell_flag = 1 THEN arr_ltm_delta ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_upsell,
    CAST(CASE WHEN ltm_downsell_flag = 1 THEN arr_ltm_delta ELSE 0 END AS DECIMAL(38,2)) AS ltm_delta_downsell,
    CAST(CASE WHEN ytd_customer_new_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_customer_new,
    CAST(CASE WHEN ytd_customer_churn_flag = 1 THEN -arr_ytd ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_customer_churn,
    CAST(CASE WHEN deactivation_helper = 1 THEN -arr_ytd ELSE 0 END AS DECIMAL(38,2)) AS ytd_deactivation,
    CAST(CASE WHEN intermittent_churn_helper = 1 THEN -arr_ytd ELSE 0 END AS DECIMAL(38,2)) AS ytd_Intermittent_churn,
    CAST(CASE WHEN ytd_reactivation_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ytd_reactivation,
    CAST(CASE WHEN ytd_winback_helper = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ytd_winback,
    CAST(CASE WHEN ytd_cross_sell_flag = 1 THEN arr ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_cross_sell,
    CAST(CASE WHEN deactivation_helper = 0 AND intermittent_churn_helper = 0 AND ytd_product_churn_flag = 1 THEN -arr_ytd ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_downgrade,
    CAST(CASE WHEN ytd_upsell_flag = 1 THEN arr_ytd_delta ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_upsell,
    CAST(CASE WHEN ytd_downsell_flag = 1 THEN arr_ytd_delta ELSE 0 END AS DECIMAL(38,2)) AS ytd_delta_downsell
  FROM cpre c
),
br_rec AS (
  SELECT * FROM dr WHERE revenue_type IN ('Recurring', 'Re-occurring')
),
bridge_raw AS (
  SELECT revenue_key AS snowball_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll,
    'lm' AS period_type, arr_lm AS bop_arr, lm_delta_customer_churn AS customer_churn, lm_delta_downgrade AS product_churn,
    lm_deactivation AS deactivation, lm_Intermittent_churn AS Intermittent_churn, lm_delta_downsell AS downsell,
    lm_delta_upsell AS upsell, lm_delta_cross_sell AS cross_sell, lm_delta_customer_new AS new_customer,
    lm_reactivation AS reactivation, lm_winback AS winback, arr AS eop_arr, volume
  FROM br_rec
  UNION ALL
  SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll,
    'l3m', arr_l3m, l3m_delta_customer_churn, l3m_delta_downgrade, l3m_deactivation, l3m_Intermittent_churn,
    l3m_delta_downsell, l3m_delta_upsell, l3m_delta_cross_sell, l3m_delta_customer_new, l3m_reactivation,
    l3m_winback, arr, volume
  FROM br_rec
  UNION ALL
  SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll,
    'ltm', arr_ltm, ltm_delta_customer_churn, ltm_delta_downgrade, ltm_deactivation, ltm_Intermittent_churn,
    ltm_delta_downsell, ltm_delta_upsell, ltm_delta_cross_sell, ltm_delta_customer_new, ltm_reactivation,
    ltm_winback, arr, volume
  FROM br_rec
  UNION ALL
  SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll,
    'ytd', arr_ytd, ytd_delta_customer_churn, ytd_delta_downgrade, ytd_deactivation, ytd_Intermittent_churn,
    ytd_delta_downsell, ytd_delta_upsell, ytd_delta_cross_sell, ytd_delta_customer_new, ytd_reactivation,
    ytd_winback, arr, volume
  FROM br_rec
  UNION ALL
  SELECT revenue_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll,
    'ltm', arr_ltm, 0, 0, 0, 0, 0, 0, cross_sell, new_customer, 0, 0, arr, 0
  FROM non_recurring_revenue
),
bridge AS (
  SELECT snowball_key, customer_key, product_key, entity_key, other_key, revenue_type, month_roll, period_type,
    CAST(bop_arr AS DECIMAL(38,2)) AS bop_arr, CAST(customer_churn AS DECIMAL(38,2)) AS customer_churn,
    CAST(product_churn AS DECIMAL(38,2)) AS product_churn, CAST(deactivation AS DECIMAL(38,2)) AS deactivation,
    CAST(Intermittent_churn AS DECIMAL(38,2)) AS Intermittent_churn, CAST(downsell AS DECIMAL(38,2)) AS downsell,
    CAST(bop_arr + customer_churn + product_churn + downsell + deactivation + Intermittent_churn AS DECIMAL(38,2)) AS grr,
    CAST(upsell AS DECIMAL(38,2)) AS upsell, CAST(cross_sell AS DECIMAL(38,2)) AS cross_sell,
    CAST(bop_arr + customer_churn + product_churn + downsell + upsell + cross_sell AS DECIMAL(38,2)) AS nrr,
    CAST(new_customer AS DECIMAL(38,2)) AS new_customer, CAST(reactivation AS DECIMAL(38,2)) AS reactivation,
    CAST(winback AS DECIMAL(38,2)) AS winback, CAST(eop_arr AS DECIMAL(38,2)) AS eop_arr,
    CAST(volume AS DECIMAL(38,2)) AS volume
  FROM bridge_raw
),
wf_raw AS (
  SELECT *, 'ltm_recurring_revenue' AS kpi, eop_arr AS kpi_value FROM bridge WHERE revenue_type = 'Recurring'
  UNION ALL SELECT *, 'ltm_re-occurring_revenue', eop_arr FROM bridge WHERE revenue_type = 'Re-occurring'
  UNION ALL SELECT *, 'ltm_non_recurring_revenue', eop_arr FROM bridge WHERE revenue_type = 'Non-Recurring'
  UNION ALL SELECT *, 'Total_ltm_revenue', eop_arr FROM bridge
  UNION ALL SELECT *, 'eop_arr', eop_arr FROM bridge
  UNION ALL SELECT *, 'bop_arr', bop_arr FROM bridge
  UNION ALL SELECT *, 'customer_churn', customer_churn FROM bridge
  UNION ALL SELECT *, 'new_customer', new_customer FROM bridge
  UNION ALL SELECT *, 'cross_sell', cross_sell FROM bridge
  UNION ALL SELECT *, 'product_churn', product_churn FROM bridge
  UNION ALL SELECT *, 'upsell', upsell FROM bridge
  UNION ALL SELECT *, 'downsell', downsell FROM bridge
  UNION ALL SELECT *, 'grr', grr FROM bridge
  UNION ALL SELECT *, 'nrr', nrr FROM bridge
),
waterfall AS (
  SELECT snowball_key AS waterfall_key, customer_key, product_key, entity_key, other_key, month_roll, period_type,
         kpi, CAST(kpi_value AS DECIMAL(38,2)) AS kpi_value, revenue_type
  FROM wf_raw WHERE kpi_value IS NOT NULL AND kpi_value <> 0
),
cum AS (
  SELECT a.customer_level_1, a.month_roll, sum(b.mrr) AS cltv_sum
  FROM (SELECT DISTINCT customer_level_1, month_roll FROM mr WHERE customer_level_1 IS NOT NULL) a
  JOIN mr b ON b.customer_level_1 = a.customer_level_1 AND b.month_roll <= a.month_roll
  GROUP BY a.customer_level_1, a.month_roll
),
rpt AS (
  SELECT m.revenue_key, m.customer_key, m.product_key, m.entity_key, m.other_key, m.revenue_type, m.month_roll,
    m.arr, m.mrr, c.customer_join_month AS customer_cohort,
    CAST((year(m.month_roll) * 12 + month(m.month_roll)) - (year(c.customer_join_month) * 12 + month(c.customer_join_month)) AS INTEGER) AS customer_tenure,
    CAST(CASE WHEN c.customer_join_month IS NOT NULL AND m.month_roll <= c.customer_churn_month THEN u.cltv_sum ELSE 0 END AS DECIMAL(38,2)) AS cltv,
    m.volume,
    CASE WHEN m.month_roll = c.customer_join_month THEN 1 ELSE 0 END AS is_customer_new,
    CASE WHEN m.month_roll = c.customer_churn_month THEN 1 ELSE 0 END AS is_customer_churn,
    m.customer_level_1
  FROM mr m
  LEFT JOIN cc c ON c.customer_level_1 = m.customer_level_1
  LEFT JOIN cum u ON u.customer_level_1 = m.customer_level_1 AND u.month_roll = m.month_roll
)
