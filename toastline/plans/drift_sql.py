"""Reference SQL for the drift of the order feed, in DuckDB's dialect."""

ORDER_LOAD_DRIFT_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM raw_order_deliveries),
s AS (SELECT store_id, dense_rank() OVER (ORDER BY store_id) AS x FROM (SELECT DISTINCT store_id FROM r WHERE store_id IS NOT NULL)),
v AS (
  SELECT 'store_id' AS measure, m, x FROM r JOIN s USING (store_id)
  UNION ALL SELECT 'order_total', m, order_total FROM r
  UNION ALL SELECT 'time_of_day', m, epoch_us(ordered_at) % 86400000000 FROM r
  UNION ALL SELECT 'delay', m, epoch_us(loaded_at) - epoch_us(ordered_at) FROM r),
c AS (SELECT measure, m, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY ALL),
t AS (SELECT measure, m, sum(n) AS total FROM c GROUP BY ALL),
p AS (SELECT *, lag(m) OVER w AS em, lag(total) OVER w AS et FROM t WINDOW w AS (PARTITION BY measure ORDER BY m)),
u AS (
  SELECT p.measure, p.m, c.x, c.n / p.total AS d FROM p JOIN c ON c.measure = p.measure AND c.m = p.m WHERE em IS NOT NULL
  UNION ALL SELECT p.measure, p.m, c.x, -c.n / p.et FROM p JOIN c ON c.measure = p.measure AND c.m = p.em),
g AS (SELECT measure, m, abs(sum(sum(d)) OVER (PARTITION BY measure, m ORDER BY x)) AS gap FROM u GROUP BY measure, m, x),
k AS (SELECT measure, m, max(gap) AS gap FROM g GROUP BY ALL)
SELECT measure, m AS load_month, em AS earlier_month, CAST(total AS BIGINT) AS values_now, CAST(et AS BIGINT) AS values_earlier,
       gap AS statistic, gap > 1.628 * sqrt((total + et) / (total * et)) AS drifted
FROM k JOIN p USING (measure, m)
"""
