"""Reference SQL (DuckDB dialect) for the business analyses."""

from toastline.plans.models_sql import BRONZE_CTES, MART_CTES

W = f"WITH {MART_CTES}"

STORE_MONTHLY_SCORECARD_SQL = W + """
SELECT location_id, CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_total) AS DECIMAL(26,2)) AS order_total,
       CAST(sum(order_items_subtotal) AS DECIMAL(36,2)) AS item_revenue,
       CAST(sum(order_cost) AS DECIMAL(38,2)) AS order_cost,
       CAST(sum(order_items_subtotal) - sum(order_cost) AS DECIMAL(38,2)) AS gross_profit,
       CAST(sum(CASE WHEN customer_order_number = 1 THEN 1 ELSE 0 END) AS BIGINT) AS new_customer_orders,
       CAST(sum(order_total) AS DOUBLE) / count(*) AS average_order_value
FROM silver_orders WHERE location_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = W + """,
per AS (SELECT product_id, max(product_name) AS product_name, CAST(count(*) AS BIGINT) AS units,
               CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue,
               CAST(sum(supply_cost) AS DECIMAL(36,2)) AS supply_cost
        FROM silver_order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, product_name, units, revenue, supply_cost,
       CAST(revenue - supply_cost AS DECIMAL(37,2)) AS margin,
       CAST(revenue - supply_cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS margin_pct,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM per
"""

TOP_PRODUCTS_BY_MONTH_SQL = W + """,
per AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, product_id,
               CAST(count(*) AS BIGINT) AS units, CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue
        FROM silver_order_items WHERE ordered_at IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY metric_time ORDER BY units DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM r WHERE rank <= 5
"""

CUSTOMER_COHORT_RETENTION_SQL = W + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS m FROM silver_orders
      WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3, s.cohort_size
"""

CUSTOMER_RFM_SEGMENTS_SQL = W + """,
per AS (SELECT customer_id, CAST(DATE '2027-01-01' - max(ordered_at) AS INTEGER) AS recency_days,
               CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
               CAST(coalesce(sum(order_total), 0) AS DECIMAL(26,2)) AS monetary
        FROM silver_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
FROM per, n
"""

BASKET_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku FROM raw_items WHERE order_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
ps AS (SELECT sku, count(*) AS c FROM b GROUP BY sku),
pr AS (SELECT x.sku AS product_a, y.sku AS product_b, count(*) AS t FROM b x JOIN b y
       ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT pr.product_a, pr.product_b, CAST(pr.t AS BIGINT) AS orders_together, pr.t / n.n AS support,
       pr.t / pa.c AS confidence_a_b, pr.t / pb.c AS confidence_b_a,
       (pr.t / n.n) / ((pa.c / n.n) * (pb.c / n.n)) AS lift
FROM pr JOIN ps pa ON pa.sku = pr.product_a JOIN ps pb ON pb.sku = pr.product_b, n
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""WITH {BRONZE_CTES},
d AS (SELECT DISTINCT customer_id, ordered_at AS d FROM bronze_orders
      WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
g AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_days,
       CAST(max(d) - min(d) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

STORE_ROLLING_7DAY_REVENUE_SQL = f"""WITH {BRONZE_CTES},
o AS (SELECT location_id, ordered_at AS d, order_total FROM bronze_orders
      WHERE location_id IS NOT NULL AND ordered_at IS NOT NULL),
b AS (SELECT location_id, min(d) AS f, max(d) AS l FROM o GROUP BY 1),
cal AS (SELECT location_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS metric_time FROM b)
SELECT cal.location_id, cal.metric_time,
       CAST(count(o.d) AS BIGINT) AS orders_7d,
       CAST(coalesce(sum(o.order_total), 0) AS DECIMAL(26,2)) AS order_total_7d
FROM cal LEFT JOIN o ON o.location_id = cal.location_id AND o.d BETWEEN cal.metric_time - 6 AND cal.metric_time
GROUP BY 1, 2
"""

STORE_FIRST_90_DAYS_SQL = f"""WITH {BRONZE_CTES},
s AS (SELECT DISTINCT * FROM bronze_locations)
SELECT s.location_id, s.location_name, s.opened_date, CAST(count(o.order_id) AS BIGINT) AS orders,
       CAST(sum(o.order_total) AS DECIMAL(26,2)) AS order_total
FROM s LEFT JOIN bronze_orders o ON o.location_id = s.location_id
  AND o.ordered_at BETWEEN s.opened_date AND s.opened_date + 89
GROUP BY s.location_id, s.location_name, s.opened_date, s.tax_rate
"""

PERISHABLE_COST_SHARE_SQL = """
WITH per AS (SELECT sku, sum(cost) AS c, coalesce(sum(CASE WHEN perishable THEN cost END), 0) AS p,
                    coalesce(sum(CASE WHEN perishable IS NULL THEN cost END), 0) AS u
             FROM raw_supplies GROUP BY sku)
SELECT per.sku, pr.name AS product_name, CAST(per.c / 100 AS DECIMAL(26,2)) AS supply_cost,
       CAST(per.p / 100 AS DECIMAL(26,2)) AS perishable_cost, CAST(per.u / 100 AS DECIMAL(26,2)) AS unknown_cost,
       CAST(per.p AS DOUBLE) / nullif(CAST(per.c AS DOUBLE), 0) AS perishable_share
FROM per LEFT JOIN raw_products pr ON pr.sku = per.sku
"""

HOURLY_ORDER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL)
SELECT store_id, CAST(isodow(ordered_at) AS INTEGER) AS weekday, CAST(hour(ordered_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, avg(order_total) AS avg_total_cents
FROM o GROUP BY 1, 2, 3
"""

RAW_ORDERS_DEDUPLICATED_SQL = """
SELECT id, store_id, customer, subtotal, tax_paid, order_total, ordered_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_orders GROUP BY ALL
"""

CUSTOMER_LATEST_RECORD_SQL = """
SELECT id, arg_max(name, (delivered_at, name)) FILTER (name IS NOT NULL) AS name,
       max(delivered_at) AS last_delivered_at
FROM raw_customer_deliveries WHERE id IS NOT NULL GROUP BY 1
"""

CUSTOMER_NAME_HISTORY_SQL = """
WITH n AS (SELECT id, delivered_at, max(name) AS name FROM raw_customer_deliveries
           WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(name) OVER (PARTITION BY id ORDER BY delivered_at) AS before FROM n)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, delivered_at AS valid_from,
       lead(delivered_at) OVER w AS valid_to, lead(delivered_at) OVER w IS NULL AS is_current
FROM c WHERE before IS DISTINCT FROM name
WINDOW w AS (PARTITION BY id ORDER BY delivered_at)
"""

STORE_HOURLY_CAPACITY_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL),
taken AS (SELECT store_id, isodow(ordered_at) AS weekday, hour(ordered_at) AS hour, count(*) AS orders FROM o GROUP BY 1, 2, 3),
dates AS (
  SELECT store_id, unnest(generate_series(CAST(min(ordered_at) AS DATE), CAST(max(ordered_at) AS DATE), INTERVAL 1 DAY)) AS date
  FROM o GROUP BY 1),
days AS (SELECT store_id, isodow(date) AS weekday, count(*) AS days FROM dates GROUP BY 1, 2),
open AS (
  SELECT h.store_id, h.weekday, m // 60 AS hour, count(DISTINCT m) AS open_minutes
  FROM raw_store_hours h JOIN range(1440) t(m) ON m >= h.opens_minute AND m < h.closes_minute GROUP BY 1, 2, 3)
SELECT store_id, CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour,
       CAST(coalesce(open_minutes, 0) AS INTEGER) AS open_minutes, coalesce(orders, 0) AS orders, coalesce(days, 0) AS days,
       coalesce(orders, 0) / nullif(coalesce(days, 0) * coalesce(open_minutes, 0) / 60.0, 0) AS orders_per_open_hour
FROM open FULL JOIN taken USING (store_id, weekday, hour) LEFT JOIN days USING (store_id, weekday)
"""
