"""Reference SQL (DuckDB dialect) for the models, used by the tests as an independent statement
of what each model returns. Each constant is a complete query over the raw tables."""

# Bronze models as common table expressions over the six raw tables.
BRONZE_CTES = """
bronze_customers AS (
  SELECT id AS customer_id, name AS customer_name FROM raw_customers),
bronze_locations AS (
  SELECT id AS location_id, name AS location_name, tax_rate, CAST(opened_at AS DATE) AS opened_date
  FROM raw_stores),
bronze_order_items AS (
  SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items),
bronze_orders AS (
  SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
         subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
         CAST(CAST(subtotal AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS subtotal,
         CAST(CAST(tax_paid AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS tax_paid,
         CAST(CAST(order_total AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS order_total,
         CAST(ordered_at AS DATE) AS ordered_at
  FROM raw_orders),
bronze_products AS (
  SELECT sku AS product_id, name AS product_name, type AS product_type,
         description AS product_description,
         CAST(CAST(price AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS product_price,
         CAST(CASE WHEN type = 'jaffle' THEN 1 ELSE 0 END AS INTEGER) AS is_food_item,
         CAST(CASE WHEN type = 'beverage' THEN 1 ELSE 0 END AS INTEGER) AS is_drink_item
  FROM raw_products),
bronze_supplies AS (
  SELECT upper(md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')
                   || coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS supply_uuid,
         id AS supply_id, sku AS product_id, name AS supply_name,
         CAST(CAST(cost AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS supply_cost,
         perishable AS is_perishable_supply
  FROM raw_supplies)
"""

# Silver and gold models, built on the bronze expressions.
MART_CTES = BRONZE_CTES + """,
product_supply_cost AS (
  SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(26,2)) AS supply_cost
  FROM bronze_supplies GROUP BY product_id),
silver_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.ordered_at, p.product_name, p.product_price,
         p.is_food_item, p.is_drink_item, c.supply_cost
  FROM bronze_order_items i
  LEFT JOIN bronze_orders o ON i.order_id = o.order_id
  LEFT JOIN bronze_products p ON i.product_id = p.product_id
  LEFT JOIN product_supply_cost c ON i.product_id = c.product_id),
order_item_summary AS (
  SELECT order_id,
         CAST(sum(supply_cost) AS DECIMAL(36,2)) AS order_cost,
         CAST(sum(product_price) AS DECIMAL(26,2)) AS order_items_subtotal,
         CAST(count(order_item_id) AS BIGINT) AS count_order_items,
         CAST(sum(CASE WHEN is_food_item = 1 THEN 1 ELSE 0 END) AS BIGINT) AS count_food_items,
         CAST(sum(CASE WHEN is_drink_item = 1 THEN 1 ELSE 0 END) AS BIGINT) AS count_drink_items
  FROM silver_order_items GROUP BY order_id),
silver_orders AS (
  SELECT o.*, s.order_cost, s.order_items_subtotal, s.count_food_items, s.count_drink_items,
         s.count_order_items,
         CAST(CASE WHEN s.count_food_items > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_food_order,
         CAST(CASE WHEN s.count_drink_items > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_drink_order,
         CAST(row_number() OVER (PARTITION BY o.customer_id
              ORDER BY o.ordered_at ASC NULLS FIRST, o.order_id ASC NULLS FIRST,
                       o.order_total_cents ASC NULLS FIRST, o.location_id ASC NULLS FIRST,
                       o.subtotal_cents ASC NULLS FIRST, o.tax_paid_cents ASC NULLS FIRST) AS INTEGER)
           AS customer_order_number
  FROM bronze_orders o LEFT JOIN order_item_summary s ON o.order_id = s.order_id),
customer_order_summary AS (
  SELECT customer_id,
         CAST(count(DISTINCT order_id) AS BIGINT) AS count_lifetime_orders,
         CAST(CASE WHEN count(DISTINCT order_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_buyer,
         min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
         CAST(sum(subtotal) AS DECIMAL(26,2)) AS lifetime_spend_pretax,
         CAST(sum(tax_paid) AS DECIMAL(26,2)) AS lifetime_tax_paid,
         CAST(sum(order_total) AS DECIMAL(26,2)) AS lifetime_spend
  FROM silver_orders GROUP BY customer_id),
gold_customers AS (
  SELECT c.customer_id, c.customer_name, s.count_lifetime_orders, s.first_ordered_at,
         s.last_ordered_at, s.lifetime_spend_pretax, s.lifetime_tax_paid, s.lifetime_spend,
         CASE WHEN coalesce(s.count_lifetime_orders, 0) > 1 THEN 'returning' ELSE 'new' END AS customer_type
  FROM bronze_customers c LEFT JOIN customer_order_summary s ON c.customer_id = s.customer_id)
"""


def _select(model: str, ctes: str = MART_CTES) -> str:
    return f"WITH {ctes}\nSELECT * FROM {model}"


BRONZE_CUSTOMERS_SQL = _select("bronze_customers", BRONZE_CTES)
BRONZE_LOCATIONS_SQL = _select("bronze_locations", BRONZE_CTES)
BRONZE_LOCATIONS_LEGACY_DAY_SQL = """
SELECT id AS location_id, name AS location_name, tax_rate,
       CAST(opened_at + INTERVAL 1666 MICROSECONDS AS DATE) AS opened_date
FROM raw_stores
"""
BRONZE_ORDER_ITEMS_SQL = _select("bronze_order_items", BRONZE_CTES)
BRONZE_ORDERS_SQL = _select("bronze_orders", BRONZE_CTES)
BRONZE_ORDERS_WHOLE_DOLLARS_SQL = """
SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       CAST(trunc(subtotal / 100) AS DECIMAL(16,2)) AS subtotal,
       CAST(trunc(tax_paid / 100) AS DECIMAL(16,2)) AS tax_paid,
       CAST(trunc(order_total / 100) AS DECIMAL(16,2)) AS order_total,
       CAST(ordered_at AS DATE) AS ordered_at
FROM raw_orders
"""
BRONZE_PRODUCTS_SQL = _select("bronze_products", BRONZE_CTES)
BRONZE_SUPPLIES_SQL = _select("bronze_supplies", BRONZE_CTES)
PRODUCT_SUPPLY_COST_SQL = _select("product_supply_cost")
SILVER_ORDER_ITEMS_SQL = _select("silver_order_items")
ORDER_ITEM_SUMMARY_SQL = _select("order_item_summary")
SILVER_ORDERS_SQL = _select("silver_orders")
CUSTOMER_ORDER_SUMMARY_SQL = _select("customer_order_summary")
GOLD_CUSTOMERS_SQL = _select("gold_customers")
TIME_SPINE_SQL = """
SELECT CAST(DATE '2000-01-01' + CAST(i AS INTEGER) AS DATE) AS date_day FROM range(3650) t(i)
"""
