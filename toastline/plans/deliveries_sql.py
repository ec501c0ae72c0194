"""Reference SQL (DuckDB dialect) for the reports over the order delivery log."""

ORDER_LOAD_MONITOR_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(loaded_at) AS DATE), CAST(max(loaded_at) AS DATE), INTERVAL 1 DAY)) AS DATE)
         AS load_day FROM raw_order_deliveries),
firsts AS (SELECT order_id, CAST(min(loaded_at) AS DATE) AS load_day FROM raw_order_deliveries GROUP BY 1),
report AS (
  SELECT d.load_day, count(r.loaded_at) AS rows_loaded,
         (SELECT count(*) FROM firsts f WHERE f.load_day = d.load_day) AS new_orders,
         count(r.loaded_at) - count(r.store_id) AS missing_store,
         count(r.loaded_at) - count(r.ordered_at) AS missing_time,
         count(r.loaded_at) - count(r.order_total) AS missing_total,
         max((epoch_us(r.loaded_at) - epoch_us(r.ordered_at)) / 1e6) AS max_delay_seconds
  FROM days d LEFT JOIN raw_order_deliveries r ON CAST(r.loaded_at AS DATE) = d.load_day GROUP BY d.load_day)
SELECT a.*, coalesce((SELECT count(*) = 28 AND (a.rows_loaded < avg(b.rows_loaded) / 2 OR a.rows_loaded > avg(b.rows_loaded) * 2)
                      FROM report b WHERE b.load_day BETWEEN a.load_day - 28 AND a.load_day - 1), false) AS volume_alert
FROM report a
"""

# States every order's record at each month's close by looking it up among all earlier records.
CLOSED_MONTH_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM raw_order_deliveries),
moments AS (
  SELECT DISTINCT order_id, month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS moment, true AS closing FROM r
  WHERE month IS NOT NULL
  UNION ALL SELECT DISTINCT order_id, NULL, TIMESTAMP '9999-01-01', false FROM r),
states AS (
  SELECT m.month AS closing_month, m.closing, r.*,
         row_number() OVER (PARTITION BY m.order_id, m.moment ORDER BY r.loaded_at DESC, r.order_total DESC NULLS LAST,
                            r.ordered_at DESC NULLS LAST, r.store_id DESC NULLS LAST) AS n
  FROM moments m JOIN r ON r.order_id = m.order_id AND r.loaded_at < m.moment),
counted AS (SELECT * FROM states WHERE n = 1 AND month IS NOT NULL AND (NOT closing OR month = closing_month))
SELECT store_id, month AS metric_time,
       count(*) FILTER (closing) AS orders_at_close,
       CAST(coalesce(sum(order_total) FILTER (closing), 0) AS BIGINT) AS cents_at_close,
       count(*) FILTER (NOT closing) AS orders_final,
       CAST(coalesce(sum(order_total) FILTER (NOT closing), 0) AS BIGINT) AS cents_final,
       CAST(coalesce(sum(order_total) FILTER (NOT closing), 0) - coalesce(sum(order_total) FILTER (closing), 0) AS BIGINT)
       AS restated_cents
FROM counted GROUP BY 1, 2
"""
