"""Reference SQL (DuckDB dialect) for metrics by declared dimension: plain joins of facts and dimensions."""

from toastline.plans.dimensions import CUSTOMER, LOCATION, ORDER, PRODUCT
from toastline.plans.models_sql import MART_CTES

_ORDERS = "(SELECT *, order_total AS order_total_dim FROM silver_orders)"
_PRODUCTS = "LEFT JOIN bronze_products p ON f.product_id = p.product_id"
_BY_ORDER = f"LEFT JOIN {_ORDERS} o ON f.order_id = o.order_id"
_CUSTOMERS = "LEFT JOIN gold_customers c ON o.customer_id = c.customer_id"
_LOCATIONS = "LEFT JOIN bronze_locations l ON o.location_id = l.location_id"

_REVENUE = {"revenue": "sum(f.product_price)",
            "food_revenue": "sum(CASE WHEN f.is_food_item = 1 THEN f.product_price ELSE 0 END)"}
_ORDER_METRICS = {"orders": "count(*)", "order_total": "sum(o.order_total)"}

# (metrics, joined tables, alias of the table with the dimensions, dimensions)
_REPORTS = [
    (_REVENUE, f"silver_order_items f {_PRODUCTS}", "p", PRODUCT),
    (_REVENUE, f"silver_order_items f {_BY_ORDER}", "o", ORDER),
    (_REVENUE, f"silver_order_items f {_BY_ORDER} {_CUSTOMERS}", "c", CUSTOMER),
    (_REVENUE, f"silver_order_items f {_BY_ORDER} {_LOCATIONS}", "l", LOCATION),
    (_ORDER_METRICS, f"{_ORDERS} o", "o", ORDER),
    (_ORDER_METRICS, f"{_ORDERS} o {_CUSTOMERS}", "c", CUSTOMER),
    (_ORDER_METRICS, f"{_ORDERS} o {_LOCATIONS}", "l", LOCATION),
    ({"lifetime_spend_pretax": "sum(c.lifetime_spend_pretax)"}, "gold_customers c", "c", CUSTOMER),
    ({"average_tax_rate": "avg(l.tax_rate)"}, "bronze_locations l", "l", LOCATION),
]

METRICS_BY_DECLARED_DIMENSION_SQL = "WITH " + MART_CTES + " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, '{d}' AS dimension, CAST({table}.{d} AS VARCHAR) AS dimension_value, "
    f"CAST({value} AS DOUBLE) AS value FROM {source} GROUP BY {table}.{d}\n"
    for metrics, source, table, dimensions in _REPORTS for metric, value in metrics.items() for d in dimensions)
