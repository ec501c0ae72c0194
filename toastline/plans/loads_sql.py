"""Reference SQL (DuckDB dialect) for the loading jobs."""

# A round trip returns the raw orders unchanged, every row once per occurrence.
WAREHOUSE_ORDERS_ROUNDTRIP_SQL = "SELECT * FROM raw_orders"
