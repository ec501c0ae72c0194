"""Reference SQL for the customer reports, in DuckDB's dialect."""

from toastline.plans.analysis_sql import CUSTOMER_NAME_HISTORY_SQL

ORDER_CUSTOMER_NAME_AT_TIME_SQL = f"""
WITH h AS ({CUSTOMER_NAME_HISTORY_SQL})
SELECT o.id AS order_id, o.customer AS customer_id, o.ordered_at, h.name AS name_at_order, h.version AS name_version
FROM raw_orders o LEFT JOIN h ON h.id = o.customer AND h.valid_from <= o.ordered_at
     AND (h.valid_to IS NULL OR o.ordered_at < h.valid_to)
"""
