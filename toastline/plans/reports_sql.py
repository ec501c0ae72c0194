"""Reference SQL (DuckDB dialect) for the metric reports, built on the model expressions."""

from toastline.plans.models_sql import MART_CTES

W = f"WITH {MART_CTES}"

REVENUE_METRICS_EXPORT_SQL = W + """
SELECT ordered_at AS metric_time,
       CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS DECIMAL(26,2)) AS food_revenue,
       CAST(sum(CASE WHEN is_drink_item = 1 THEN product_price ELSE 0 END) AS DECIMAL(26,2)) AS drink_revenue
FROM silver_order_items GROUP BY 1
"""

ORDER_METRICS_EXPORT_SQL = W + """
SELECT ordered_at AS metric_time, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN customer_order_number = 1 THEN 1 END) AS BIGINT) AS new_customer_orders,
       CAST(sum(order_total) AS DECIMAL(26,2)) AS order_total,
       CAST(sum(CASE WHEN is_food_order = 1 THEN 1 END) AS BIGINT) AS food_orders,
       CAST(sum(CASE WHEN is_drink_order = 1 THEN 1 END) AS BIGINT) AS drink_orders
FROM silver_orders GROUP BY 1
"""

CUSTOMER_ORDER_METRICS_EXPORT_SQL = W + """
SELECT customer_id, CAST(sum(count_lifetime_orders) AS BIGINT) AS count_lifetime_orders,
       CAST(sum(lifetime_spend_pretax) AS DECIMAL(26,2)) AS lifetime_spend_pretax,
       CAST(sum(lifetime_spend_pretax) AS DOUBLE) / nullif(CAST(sum(count_lifetime_orders) AS DOUBLE), 0)
         AS average_order_value
FROM gold_customers GROUP BY 1
"""

ORDER_COST_BY_DAY_SQL = W + """
SELECT ordered_at AS metric_time, CAST(sum(order_cost) AS DECIMAL(38,2)) AS order_cost
FROM silver_orders GROUP BY 1
"""

MEDIAN_REVENUE_BY_MONTH_SQL = W + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
       median(CAST(product_price * 100 AS BIGINT)) / 100.0 AS median_revenue
FROM silver_order_items WHERE ordered_at IS NOT NULL GROUP BY 1
"""

REVENUE_MIX_PCT_BY_DAY_SQL = W + """
SELECT ordered_at AS metric_time,
       CAST(sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS DOUBLE)
         / nullif(CAST(sum(product_price) AS DOUBLE), 0) AS food_revenue_pct,
       CAST(sum(CASE WHEN is_drink_item = 1 THEN product_price ELSE 0 END) AS DOUBLE)
         / nullif(CAST(sum(product_price) AS DOUBLE), 0) AS drink_revenue_pct
FROM silver_order_items GROUP BY 1
"""

REVENUE_GROWTH_MOM_SQL = W + """,
monthly AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
         CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue
  FROM silver_order_items WHERE ordered_at IS NOT NULL GROUP BY 1)
SELECT c.metric_time, c.revenue, p.revenue AS revenue_prev_month,
       CAST((c.revenue - p.revenue) * 100 AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS revenue_growth_mom
FROM monthly c LEFT JOIN monthly p ON p.metric_time = CAST(c.metric_time - INTERVAL 1 MONTH AS DATE)
"""

ORDER_GROSS_PROFIT_BY_MONTH_SQL = W + """,
rev AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
               CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue FROM silver_order_items GROUP BY 1),
cost AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
                CAST(sum(order_cost) AS DECIMAL(38,2)) AS order_cost FROM silver_orders GROUP BY 1)
SELECT coalesce(rev.metric_time, cost.metric_time) AS metric_time, rev.revenue, cost.order_cost,
       CAST(rev.revenue - cost.order_cost AS DECIMAL(38,2)) AS order_gross_profit
FROM rev FULL JOIN cost ON rev.metric_time IS NOT DISTINCT FROM cost.metric_time
"""

CUMULATIVE_REVENUE_BY_DAY_SQL = W + """,
daily AS (SELECT ordered_at AS d, sum(product_price) AS revenue
          FROM silver_order_items WHERE ordered_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS metric_time FROM daily)
SELECT cal.metric_time,
       CAST((SELECT sum(revenue) FROM daily WHERE d <= cal.metric_time) AS DECIMAL(38,2)) AS cumulative_revenue
FROM cal
"""

DAILY_REVENUE_CALENDAR_FILLED_SQL = W + """,
daily AS (SELECT ordered_at AS d, sum(product_price) AS revenue, count(*) AS items
          FROM silver_order_items WHERE ordered_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS metric_time FROM daily)
SELECT cal.metric_time, CAST(daily.revenue AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(daily.items, 0) AS BIGINT) AS items
FROM cal LEFT JOIN daily ON daily.d = cal.metric_time
"""

LARGE_ORDERS_BY_DAY_SQL = W + """
SELECT ordered_at AS metric_time, CAST(sum(CASE WHEN order_total >= 20 THEN 1 END) AS BIGINT) AS large_orders
FROM silver_orders GROUP BY 1
"""

TAX_PAID_BY_MONTH_SQL = W + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, location_id,
       CAST(sum(tax_paid) AS DECIMAL(26,2)) AS tax_paid
FROM bronze_orders GROUP BY 1, 2
"""

CUSTOMERS_BY_TYPE_SQL = W + """
SELECT customer_type, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(count_lifetime_orders) AS BIGINT) AS count_lifetime_orders,
       CAST(sum(lifetime_spend) AS DECIMAL(36,2)) AS lifetime_spend
FROM gold_customers GROUP BY 1
"""

AVERAGE_TAX_RATE_SQL = W + """
SELECT avg(tax_rate) AS average_tax_rate, CAST(count(*) AS BIGINT) AS store_rows,
       CAST(count(tax_rate) AS BIGINT) AS rated_rows
FROM bronze_locations
"""

LIFETIME_VALUE_BY_COHORT_SQL = W + """
SELECT CAST(date_trunc('month', first_ordered_at) AS DATE) AS metric_time,
       CAST(sum(lifetime_spend_pretax) AS DECIMAL(36,2)) AS lifetime_spend_pretax,
       CAST(sum(count_lifetime_orders) AS BIGINT) AS count_lifetime_orders,
       CAST(sum(lifetime_spend_pretax) AS DOUBLE) / nullif(CAST(sum(count_lifetime_orders) AS DOUBLE), 0)
         AS average_order_value
FROM gold_customers GROUP BY 1
"""

ORDER_METRICS_BY_GRAIN_SQL = W + """,
g AS (SELECT unnest(['week', 'month', 'quarter', 'year']) AS grain)
SELECT g.grain, CAST(date_trunc(g.grain, o.ordered_at) AS DATE) AS metric_time,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.order_total) AS DECIMAL(26,2)) AS order_total,
       CAST(sum(CASE WHEN o.customer_order_number = 1 THEN 1 END) AS BIGINT) AS new_customer_orders,
       CAST(sum(CASE WHEN o.order_total >= 20 THEN 1 END) AS BIGINT) AS large_orders
FROM silver_orders o CROSS JOIN g WHERE o.ordered_at IS NOT NULL GROUP BY 1, 2
"""

ENRICHED_CTE = """,
order_items_enriched AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.ordered_at, i.product_price, i.is_food_item,
         i.is_drink_item, o.customer_id, o.location_id, g.customer_type, l.location_name, l.tax_rate
  FROM silver_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN gold_customers g ON o.customer_id = g.customer_id
  LEFT JOIN bronze_locations l ON o.location_id = l.location_id)
"""

ORDER_ITEMS_ENRICHED_SQL = W + ENRICHED_CTE + "SELECT * FROM order_items_enriched"

REVENUE_BY_LOCATION_MONTH_SQL = W + ENRICHED_CTE + """
SELECT location_id, location_name, CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
       CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS DECIMAL(26,2)) AS food_revenue,
       CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS DOUBLE)
         / nullif(CAST(sum(product_price) AS DOUBLE), 0) AS food_revenue_pct
FROM order_items_enriched GROUP BY 1, 2, 3
"""

REVENUE_BY_PRODUCT_TYPE_YEAR_SQL = W + """
SELECT p.product_type, CAST(year(i.ordered_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(i.product_price) AS DECIMAL(26,2)) AS revenue,
       median(CAST(i.product_price * 100 AS BIGINT)) / 100.0 AS median_price
FROM silver_order_items i LEFT JOIN bronze_products p ON i.product_id = p.product_id
GROUP BY 1, 2
"""

ORDERS_BY_CUSTOMER_TYPE_MONTH_SQL = W + """
SELECT g.customer_type, CAST(date_trunc('month', o.ordered_at) AS DATE) AS metric_time,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.order_total) AS DECIMAL(26,2)) AS order_total,
       CAST(sum(CASE WHEN o.customer_order_number = 1 THEN 1 END) AS BIGINT) AS first_orders
FROM silver_orders o LEFT JOIN gold_customers g ON o.customer_id = g.customer_id
GROUP BY 1, 2
"""

SUPPLY_COST_BY_MONTH_SQL = W + """
SELECT CAST(date_trunc('month', i.ordered_at) AS DATE) AS metric_time, s.supply_id,
       CAST(count(*) AS BIGINT) AS units_used, CAST(sum(s.supply_cost) AS DECIMAL(38,2)) AS supply_cost
FROM (SELECT order_item_id, min(product_id) AS product_id, min(ordered_at) AS ordered_at FROM silver_order_items
      WHERE ordered_at IS NOT NULL AND product_id IS NOT NULL GROUP BY 1) i
JOIN bronze_supplies s ON s.product_id = i.product_id
GROUP BY 1, 2
"""

CUMULATIVE_REVENUE_BY_STORE_SQL = W + """,
daily AS (SELECT o.location_id, i.ordered_at AS d, sum(i.product_price) AS revenue
          FROM silver_order_items i JOIN silver_orders o ON o.order_id = i.order_id
          WHERE o.location_id IS NOT NULL AND i.ordered_at IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT location_id, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM daily), INTERVAL 1 DAY)) AS DATE)
               AS metric_time FROM daily GROUP BY 1)
SELECT location_id, metric_time, CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY location_id ORDER BY metric_time)
       AS DECIMAL(38,2)) AS cumulative_revenue
FROM cal LEFT JOIN (SELECT location_id, d AS metric_time, revenue FROM daily) USING (location_id, metric_time)
"""
