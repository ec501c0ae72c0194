"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from toastline.plans.models_sql import BRONZE_CTES, MART_CTES

W = f"WITH {MART_CTES}"


def _nn(model: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS \"check\", "
            f"CAST(count(*) AS BIGINT) AS failures FROM {model} WHERE {col} IS NULL")


def _uq(model: str, col: str) -> str:
    return (f"SELECT '{model}', '{col}', 'unique', CAST(count(*) AS BIGINT) FROM "
            f"(SELECT {col} FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")


_PARTS = [
    _nn("bronze_customers", "customer_id"), _uq("bronze_customers", "customer_id"),
    _nn("bronze_locations", "location_id"), _uq("bronze_locations", "location_id"),
    _nn("bronze_order_items", "order_item_id"), _uq("bronze_order_items", "order_item_id"),
    _nn("bronze_order_items", "order_id"),
    _nn("bronze_orders", "order_id"), _uq("bronze_orders", "order_id"),
    _nn("bronze_products", "product_id"), _uq("bronze_products", "product_id"),
    _nn("bronze_supplies", "supply_uuid"), _uq("bronze_supplies", "supply_uuid"),
    _nn("silver_order_items", "order_item_id"), _uq("silver_order_items", "order_item_id"),
    "SELECT 'silver_order_items', 'order_id', 'relationships', CAST(count(*) AS BIGINT) FROM silver_order_items i "
    "WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)",
    _nn("silver_orders", "order_id"), _uq("silver_orders", "order_id"),
    "SELECT 'silver_orders', 'customer_id', 'relationships', CAST(count(*) AS BIGINT) FROM silver_orders o "
    "WHERE o.customer_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id)",
    _nn("gold_customers", "customer_id"), _uq("gold_customers", "customer_id"),
    "SELECT 'gold_customers', 'customer_type', 'accepted_values', CAST(count(*) AS BIGINT) FROM gold_customers "
    "WHERE customer_type IS NOT NULL AND customer_type NOT IN ('new', 'returning')",
]

DATA_TEST_RUN_SQL = W + ", results AS (" + "\nUNION ALL\n".join(_PARTS) + """)
SELECT model, column_name, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
"""

ORDER_ITEMS_NULL_ORDER_ID_SQL = f"WITH {BRONZE_CTES} SELECT * FROM bronze_order_items WHERE order_id IS NULL"

DUPLICATE_ORDER_IDS_SQL = f"""WITH {BRONZE_CTES},
versions AS (SELECT order_id, count(*) AS n FROM bronze_orders WHERE order_id IS NOT NULL
             GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS n_records, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT order_id, location_id, customer_id, subtotal_cents, tax_paid_cents, order_total_cents,
             subtotal, tax_paid, order_total, ordered_at, count(*) AS n
      FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id HAVING sum(n) > 1
"""

ORPHAN_ORDER_ITEMS_SQL = W + """
SELECT i.order_item_id, i.order_id, i.product_id FROM silver_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
"""

ORDERS_UNKNOWN_CUSTOMER_SQL = f"""WITH {BRONZE_CTES}
SELECT o.order_id, o.customer_id, o.ordered_at FROM bronze_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id)
"""

PRODUCT_TYPE_UNEXPECTED_VALUES_SQL = """
SELECT type AS value, CAST(count(*) AS BIGINT) AS n_records FROM raw_products
WHERE type IS NOT NULL AND type NOT IN ('jaffle', 'beverage', 'merch') GROUP BY type
"""

SOURCE_FRESHNESS_CHECK_SQL = """
SELECT 'raw_orders' AS source_name, max(ordered_at) AS max_loaded_at,
       CAST(trunc(epoch_us(TIMESTAMP '2027-01-02 00:00:00' - max(ordered_at)) / 1000000) AS BIGINT) AS age_seconds,
       CAST(count(*) AS BIGINT) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_stores', max(opened_at),
       CAST(trunc(epoch_us(TIMESTAMP '2027-01-02 00:00:00' - max(opened_at)) / 1000000) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM raw_stores
"""

ORDERS_AMOUNT_RECONCILIATION_SQL = """
WITH items AS (SELECT DISTINCT id, order_id, sku FROM raw_items WHERE order_id IS NOT NULL),
ic AS (SELECT i.order_id, sum(p.price) AS items_cents FROM items i JOIN raw_products p ON i.sku = p.sku
       GROUP BY i.order_id),
o AS (SELECT DISTINCT * FROM raw_orders),
f AS (SELECT o.id AS order_id, o.subtotal, o.tax_paid, o.order_total, CAST(ic.items_cents AS BIGINT) AS items_cents,
             coalesce(o.order_total <> o.subtotal + o.tax_paid, false) AS total_mismatch,
             coalesce(ic.items_cents <> o.subtotal, false) AS subtotal_mismatch
      FROM o LEFT JOIN ic ON o.id = ic.order_id)
SELECT * FROM f WHERE total_mismatch OR subtotal_mismatch
"""

STORE_TAX_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM raw_stores),
o AS (SELECT DISTINCT * FROM raw_orders WHERE subtotal IS NOT NULL),
agg AS (SELECT s.id, count(o.id) AS orders,
               sum(CASE WHEN abs(o.tax_paid - o.subtotal * coalesce(s.tax_rate, 0)) >= 1 THEN 1 ELSE 0 END) AS mism,
               sum(o.tax_paid) AS tax, sum(o.subtotal) AS sub
        FROM s LEFT JOIN o ON o.store_id = s.id GROUP BY s.id)
SELECT s.id AS store_id, s.name, s.tax_rate, CAST(coalesce(agg.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(agg.mism, 0) AS BIGINT) AS tax_mismatches,
       CAST(agg.tax AS DOUBLE) / nullif(CAST(agg.sub AS DOUBLE), 0) AS effective_rate
FROM s LEFT JOIN agg ON s.id = agg.id
"""

SUPPLIES_UNKNOWN_PRODUCTS_SQL = """
WITH s AS (SELECT sku, count(*) AS n FROM raw_supplies WHERE sku IS NOT NULL GROUP BY sku),
p AS (SELECT DISTINCT sku FROM raw_products WHERE sku IS NOT NULL)
SELECT s.sku, 'supply_without_product' AS issue, CAST(s.n AS BIGINT) AS supply_rows FROM s
WHERE s.sku NOT IN (SELECT sku FROM p)
UNION ALL
SELECT p.sku, 'product_without_supply', CAST(0 AS BIGINT) FROM p WHERE p.sku NOT IN (SELECT sku FROM s)
"""

RAW_ORDERS_QUARANTINE_SQL = """
WITH v AS (SELECT id, store_id, customer, subtotal, tax_paid, order_total, ordered_at, count(*) AS copies
           FROM raw_orders GROUP BY ALL),
ids AS (SELECT id, count(*) AS versions FROM v GROUP BY id),
r AS (SELECT v.*, list_sort(list_filter([
        CASE WHEN v.customer IS NULL THEN 'null_customer' END,
        CASE WHEN v.customer IS NOT NULL AND v.customer NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)
             THEN 'unknown_customer' END,
        CASE WHEN v.store_id IS NULL OR v.store_id NOT IN (SELECT id FROM raw_stores WHERE id IS NOT NULL)
             THEN 'unknown_store' END,
        CASE WHEN v.ordered_at IS NULL THEN 'null_ordered_at' END,
        CASE WHEN v.subtotal IS NULL OR v.tax_paid IS NULL OR v.order_total IS NULL THEN 'null_amount' END,
        CASE WHEN coalesce(v.order_total <> v.subtotal + v.tax_paid, false) THEN 'total_mismatch' END,
        CASE WHEN ids.versions > 1 THEN 'repeated_id' END], lambda x: x IS NOT NULL)) AS reasons
      FROM v JOIN ids ON v.id = ids.id)
SELECT id, store_id, customer, subtotal, tax_paid, order_total, ordered_at, reasons
FROM r, range(copies) t(i) WHERE len(reasons) > 0
"""


def _profile_sql() -> str:
    from toastline.sources.schemas import RAW_SCHEMAS
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        cols = ", ".join(schema.fieldNames())
        for c in schema.fieldNames():
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM {table} WHERE {c} IS NULL) AS null_count,
  (SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM {table}) AS distinct_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL
                                          GROUP BY {c} HAVING count(*) > 1)) AS repeated_values,
  (SELECT CAST(count(*) AS BIGINT) FROM {table})
    - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {cols} FROM {table})) AS duplicate_rows""")
    return "\nUNION ALL\n".join(parts)


# Profile of every raw column: rows, NULLs, distinct and repeated values, repeated whole rows.
RAW_TABLE_PROFILE_SQL = _profile_sql()
