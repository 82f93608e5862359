"""DuckDB statements of the intake step, guards and audits, used to check the Spark jobs.

Each is a complete query over the raw tables registered as views under their
table names.
"""

_CURRENT = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM fact_revenue
  ) WHERE rn = 1
),
valid AS (
  SELECT * FROM cur WHERE month IS NOT NULL AND day(month) = 1 AND revenue IS NOT NULL AND revenue <> 0
)
"""

FACT_INTAKE_SQL = _CURRENT + """
SELECT c.line_id, c.loaded_at, c.revenue_key, c.month, c.revenue,
  CASE WHEN c.month IS NULL OR day(c.month) <> 1 OR c.revenue IS NULL OR c.product_key IS NULL
       OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = c.customer_key)
       OR NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = c.product_key)
       THEN false ELSE true END AS accepted,
  CASE WHEN c.month IS NULL THEN 'null_month'
       WHEN day(c.month) <> 1 THEN 'not_first_of_month'
       WHEN c.revenue IS NULL THEN 'null_revenue'
       WHEN c.product_key IS NULL THEN 'null_product'
       WHEN NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = c.customer_key) THEN 'unknown_customer'
       WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = c.product_key) THEN 'unknown_product'
  END AS reason
FROM cur c
"""

GUARD_CALENDAR_UNIQUE_SQL = """
SELECT month_roll, count(*) AS copies,
  CASE WHEN count(*) > 1 THEN 'duplicate' WHEN month_roll IS NULL THEN 'null' ELSE 'not_first_of_month' END AS problem
FROM dim_calendar GROUP BY month_roll
HAVING count(*) > 1 OR month_roll IS NULL OR day(month_roll) <> 1
"""

GUARD_FACT_MONTHS_SQL = _CURRENT + """
SELECT line_id, revenue_key, month, CASE WHEN month IS NULL THEN 'null_month' ELSE 'not_first_of_month' END AS problem
FROM cur WHERE month IS NULL OR day(month) <> 1
"""

GUARD_KEY_MONTH_UNIQUE_SQL = _CURRENT + """
, lv AS (
  SELECT v.*, d.customer_level_1 FROM valid v LEFT JOIN dim_customer d ON d.customer_key = v.customer_key
)
SELECT revenue_key, n_types, n_customers, n_levels FROM (
  SELECT revenue_key,
    count(DISTINCT revenue_type) + max(CASE WHEN revenue_type IS NULL THEN 1 ELSE 0 END) AS n_types,
    count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS n_customers,
    count(DISTINCT product_key) + max(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END) AS n_products,
    count(DISTINCT entity_key) + max(CASE WHEN entity_key IS NULL THEN 1 ELSE 0 END) AS n_entities,
    count(DISTINCT other_key) + max(CASE WHEN other_key IS NULL THEN 1 ELSE 0 END) AS n_others,
    count(DISTINCT customer_level_1) + max(CASE WHEN customer_level_1 IS NULL THEN 1 ELSE 0 END) AS n_levels
  FROM lv GROUP BY revenue_key
) WHERE n_types > 1 OR n_customers > 1 OR n_products > 1 OR n_entities > 1 OR n_others > 1 OR n_levels > 1
"""

GUARD_CUSTOMER_PRODUCT_MONTH_SQL = _CURRENT + """
SELECT customer_key, product_key, month, count(DISTINCT revenue_key) AS n_keys
FROM valid WHERE product_key IS NOT NULL
GROUP BY customer_key, product_key, month HAVING count(DISTINCT revenue_key) > 1
"""

GUARD_UNMAPPED_DIMS_SQL = _CURRENT + """
SELECT 'customer' AS dimension, CAST(v.customer_key AS VARCHAR) AS key_value,
  CASE WHEN max(CASE WHEN d.customer_key IS NULL THEN 1 ELSE 0 END) = 1 THEN 'missing' ELSE 'null_level' END AS problem,
  count(*) AS lines, CAST(sum(v.revenue) AS DECIMAL(38,2)) AS revenue
FROM valid v LEFT JOIN dim_customer d ON d.customer_key = v.customer_key
GROUP BY v.customer_key HAVING max(CASE WHEN d.customer_level_1 IS NULL THEN 1 ELSE 0 END) = 1
UNION ALL
SELECT 'product', v.product_key,
  CASE WHEN max(CASE WHEN p.product_key IS NULL THEN 1 ELSE 0 END) = 1 THEN 'missing' ELSE 'null_level' END,
  count(*), CAST(sum(v.revenue) AS DECIMAL(38,2))
FROM valid v LEFT JOIN dim_product p ON p.product_key = v.product_key
GROUP BY v.product_key HAVING max(CASE WHEN p.product_level_1 IS NULL THEN 1 ELSE 0 END) = 1
"""

GUARD_DIMS_UNIQUE_SQL = """
SELECT 'customer' AS dimension, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS copies
FROM dim_customer GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'product', product_key, count(*) FROM dim_product GROUP BY product_key HAVING count(*) > 1
"""

LATE_LINES_SQL = _CURRENT + """
SELECT month, count(*) AS late_lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS late_revenue,
  CAST(max(date_diff('day', date_trunc('month', month), CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM cur
WHERE month IS NOT NULL AND loaded_at >= CAST(date_trunc('month', month) + INTERVAL 2 MONTH AS TIMESTAMP)
GROUP BY month
"""

RESTATED_LINES_SQL = """
WITH v AS (SELECT DISTINCT line_id, loaded_at, revenue FROM fact_revenue),
o AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) AS first_rn,
            row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS last_rn,
            count(*) OVER (PARTITION BY line_id) AS versions
  FROM v
)
SELECT f.line_id, f.versions, f.revenue AS first_revenue, l.revenue AS latest_revenue,
  CAST(l.revenue - f.revenue AS DECIMAL(38,2)) AS change
FROM o f JOIN o l ON l.line_id = f.line_id AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.versions >= 2
"""

REVENUE_TYPE_AUDIT_SQL = _CURRENT + """
SELECT revenue_type, count(*) AS lines,
  CASE WHEN revenue_type IN ('1', 'Recurring') THEN 'times_12' ELSE 'trailing_12' END AS arr_rule,
  coalesce(revenue_type IN ('Recurring', 'Re-occurring'), false) AS in_bridge,
  coalesce(revenue_type IN ('1', 'Recurring', 'Re-occurring', 'Non-Recurring'), false) AS known
FROM cur GROUP BY revenue_type
"""
