"""Data-quality jobs: the project's column assertions, profiles, reconciliations and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.functions.flags import ACCEPTED_PRODUCT_TYPES, CUSTOMER_TYPES
from toastline.operators import quality as q
from toastline.plans.models import Models, build_models
from toastline.sources.raw import RawTables
from toastline.sources.tables import write_table

# The 22 column assertions: (model, column, checks). Relationship checks name their parent.
ASSERTIONS = (
    ("bronze_customers", "customer_id", ("not_null", "unique")),
    ("bronze_locations", "location_id", ("not_null", "unique")),
    ("bronze_order_items", "order_item_id", ("not_null", "unique")),
    ("bronze_order_items", "order_id", ("not_null",)),
    ("bronze_orders", "order_id", ("not_null", "unique")),
    ("bronze_products", "product_id", ("not_null", "unique")),
    ("bronze_supplies", "supply_uuid", ("not_null", "unique")),
    ("silver_order_items", "order_item_id", ("not_null", "unique")),
    ("silver_order_items", "order_id", ("relationships:silver_orders.order_id",)),
    ("silver_orders", "order_id", ("not_null", "unique")),
    ("silver_orders", "customer_id", ("relationships:bronze_customers.customer_id",)),
    ("gold_customers", "customer_id", ("not_null", "unique")),
    ("gold_customers", "customer_type", ("accepted_values",)),
)


def _digest(text: Column | str) -> Column:
    """128 bits that stand for a text which is only compared, and are shorter than most ids."""
    return F.unhex(F.md5(text))


def _model_pass(df: DataFrame, model: str, checks: list[tuple[str, str]]) -> DataFrame:
    """Evaluate a model's not_null, unique and accepted_values checks in one grouped pass.

    The checked columns are unpivoted and grouped once by a 128-bit digest of each value, which is
    shorter than most ids; the counts give NULL rows, repeated values and unexpected values per
    column. Partial aggregation keeps a hot value from piling into one task.
    """
    cols = sorted({c for c, _ in checks})

    def cell(number: int, column: str) -> Column:
        text = F.col(column).cast("string")
        # Only repeats need the values told apart.
        value = _digest(text) if (column, "unique") in checks else F.when(text.isNotNull(), F.lit(b""))
        return F.struct(F.lit(number).alias("column"), value.alias("value"),
                        F.coalesce(~text.isin(list(CUSTOMER_TYPES)), F.lit(False)).alias("unexpected"))

    cells = df.select(F.inline(F.array(*[cell(number, column) for number, column in enumerate(cols)])))
    per_value = cells.groupBy("column", "value", "unexpected").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy(F.get(F.array(*map(F.lit, cols)), F.col("column")).alias("column_name")).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
        F.count_if(F.col("value").isNotNull() & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("unexpected"), F.col("_n"))), F.lit(0)).alias("accepted_values"))
    wanted = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(k).alias("k")) for c, k in checks])
    picked = per_col.select("*", F.explode(wanted).alias("_w")).where(F.col("_w.c") == F.col("column_name"))
    return picked.select(F.lit(model).alias("model"), "column_name", F.col("_w.k").alias("check"),
                         F.expr("CASE _w.k WHEN 'not_null' THEN not_null WHEN 'unique' THEN `unique` "
                                "ELSE accepted_values END").alias("failures"))


def assertion_failures(models: Models) -> DataFrame:
    """One row per assertion: model, column_name, check, failures, status.

    Each model's column checks share one grouped pass; each relationship
    check is one anti join; the 22 results are unioned.
    """
    parts: list[DataFrame] = []
    per_model: dict[str, list[tuple[str, str]]] = {}
    for model, column, checks in ASSERTIONS:
        for c in checks:
            if c.startswith("relationships:"):
                parent_model, field = c.split(":", 1)[1].split(".")
                bad = q.unmatched_keys(getattr(models, model).select(_digest(column).alias(column)), column,
                                       getattr(models, parent_model).select(_digest(field).alias(field)), field)
                parts.append(bad.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit("relationships").alias("check"), "failures"))
            else:
                per_model.setdefault(model, []).append((column, c))
    for model, checks in per_model.items():
        parts.append(_model_pass(getattr(models, model), model, checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # An empty model yields no counts, so the list of assertions decides which rows there are.
    listed = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                F.lit(c.split(":")[0]).alias("check"))
                       for model, column, checks in ASSERTIONS for c in checks])
    every = out.sparkSession.range(1).select(F.inline(listed))
    out = every.join(out, ["model", "column_name", "check"], "left").select(
        "model", "column_name", "check", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def data_test_run(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Build the models (written as tables), evaluate all 22 assertions and write the report."""
    models = build_models(RawTables.load(spark, root), table_root)
    return write_table(assertion_failures(models), "data_test_results", table_root)


def order_items_null_order_id(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_null(Models.load(spark, root).bronze_order_items, "order_id")


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids on two or more rows: how many rows and how many distinct versions of the row."""
    orders = Models.load(spark, root).bronze_orders.where(F.col("order_id").isNotNull())
    versions = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("order_id")
            .agg(F.sum("_n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_records") > 1))


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    models = Models.load(spark, root)
    items = models.bronze_order_items.select("order_item_id", "order_id", "product_id")
    return q.check_relationships(items, "order_id", models.bronze_orders, "order_id")


def orders_unknown_customer(spark: SparkSession, root: str) -> DataFrame:
    models = Models.load(spark, root)
    orders = models.bronze_orders.select("order_id", "customer_id", "ordered_at")
    return q.check_relationships(orders, "customer_id", models.bronze_customers, "customer_id")


def product_type_unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    return q.check_accepted_values(RawTables.load(spark, root).products, "type", ACCEPTED_PRODUCT_TYPES)


DEFAULT_AS_OF = dt.datetime(2027, 1, 2)


def source_freshness_check(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables.load(spark, root)
    return (q.source_freshness(raw.orders, "raw_orders", "ordered_at", as_of)
            .unionByName(q.source_freshness(raw.stores, "raw_stores", "opened_at", as_of)))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, values seen more than once,
    and the table's repeated whole rows.

    Columns are unpivoted into (column, value-as-text) pairs and grouped once;
    each (column, value) group is partially aggregated, so a hot value does
    not pile into one task. Values are compared exactly as text, which keeps
    distinct values distinct for the strings, integers, doubles, booleans and
    timestamps of the raw tables.
    """
    cols = df.columns
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    dup = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("_p")).select("_p.column_name", "_p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.count_if(F.col("value").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("repeated_values"))
    # An empty table yields no pairs, so the list of columns decides which rows there are.
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("null_count", "distinct_count", "repeated_values")]
    # Table-level facts are scalar subqueries: computed once each, attached without a join.
    return every.join(per_col, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", total.scalar().alias("row_count"), *counts,
        dup.scalar().alias("duplicate_rows"))


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, df in RawTables.load(spark, root).by_name().items():
        p = table_profile(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def orders_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total is not subtotal plus tax, or whose subtotal differs from item list prices."""
    raw = RawTables.load(spark, root)
    items = raw.items.where(F.col("order_id").isNotNull()).dropDuplicates(["id"])
    prices = raw.products.select(F.col("sku").alias("_sku"), "price")
    items_cents = (items.join(prices, items.sku == prices._sku, "inner")
                   .groupBy("order_id").agg(F.sum("price").alias("items_cents")))
    orders = raw.orders.distinct()
    joined = orders.join(items_cents.withColumnRenamed("order_id", "_oid"),
                         F.col("id") == F.col("_oid"), "left")
    total_mismatch = F.coalesce(F.col("order_total") != F.col("subtotal") + F.col("tax_paid"), F.lit(False))
    subtotal_mismatch = F.coalesce(F.col("items_cents") != F.col("subtotal"), F.lit(False))
    return joined.select(F.col("id").alias("order_id"), "subtotal", "tax_paid", "order_total",
                         F.col("items_cents").cast("bigint").alias("items_cents"),
                         total_mismatch.alias("total_mismatch"),
                         subtotal_mismatch.alias("subtotal_mismatch")
                         ).where(F.col("total_mismatch") | F.col("subtotal_mismatch"))


QUARANTINE_REASONS = ("null_customer", "unknown_customer", "unknown_store", "null_ordered_at", "null_amount",
                      "total_mismatch", "repeated_id")


def order_quarantine_reasons(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct raw order rows with `_copies` and `reasons`: the sorted rules each row breaks.

    Unknown customer and store ids are found on distinct keys first (a hot
    customer id is one row there); the rows then meet only that small set of
    failing keys, which Spark broadcasts when it has measured it small.
    """
    versions = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ids = versions.groupBy(F.col("id").alias("_rid")).agg(F.count(F.lit(1)).alias("_versions"))
    bad_cust = q.unmatched_keys(versions, "customer", customers, "id").select(F.col("_ck").alias("_bad_cust"))
    bad_store = q.unmatched_keys(versions, "store_id", stores, "id").select(F.col("_ck").alias("_bad_store"))
    t = (versions.join(ids, F.col("id").eqNullSafe(F.col("_rid")), "left")
         .join(bad_cust, F.col("customer") == F.col("_bad_cust"), "left")
         .join(bad_store, F.col("store_id") == F.col("_bad_store"), "left"))
    rules = {
        "null_customer": F.col("customer").isNull(),
        "unknown_customer": F.col("_bad_cust").isNotNull(),
        "unknown_store": F.col("store_id").isNull() | F.col("_bad_store").isNotNull(),
        "null_ordered_at": F.col("ordered_at").isNull(),
        "null_amount": F.col("subtotal").isNull() | F.col("tax_paid").isNull() | F.col("order_total").isNull(),
        "total_mismatch": F.coalesce(F.col("order_total") != F.col("subtotal") + F.col("tax_paid"), F.lit(False)),
        "repeated_id": F.col("_versions") > 1,
    }
    reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()]),
                                    lambda x: x.isNotNull()))
    return t.select(*orders.columns, "_copies", reasons.alias("reasons"))


def raw_orders_quarantine(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Split raw orders into a clean table (distinct good rows) and a quarantine (every bad row).

    Rows are grouped into distinct versions once; each version carries its
    copy count, so the quarantine repeats a bad row as often as it arrived
    without a second pass over the raw table.
    """
    raw = RawTables.load(spark, root)
    checked = order_quarantine_reasons(raw.orders, raw.customers, raw.stores)
    cols = raw.orders.columns
    write_table(checked.where(F.size("reasons") == 0).select(*cols), "orders_clean", table_root)
    bad = checked.where(F.size("reasons") > 0)
    repeated = bad.select(*cols, "reasons", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return write_table(repeated.select(*cols, "reasons"), "orders_quarantine", table_root)


def store_tax_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per store: distinct orders, orders whose tax is a cent or more off the declared rate,
    and the effective rate collected."""
    raw = RawTables.load(spark, root)
    stores = raw.stores.distinct()
    orders = raw.orders.where(F.col("subtotal").isNotNull()).distinct()
    rates = stores.select(F.col("id").alias("_sid"), F.coalesce("tax_rate", F.lit(0.0)).alias("_rate"))
    priced = orders.join(rates, F.col("store_id") == F.col("_sid"), "inner")
    per_store = priced.groupBy("_sid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.abs(F.col("tax_paid") - F.col("subtotal") * F.col("_rate")) >= 1).alias("tax_mismatches"),
        F.sum("tax_paid").alias("_tax"), F.sum("subtotal").alias("_sub"))
    out = stores.join(per_store, stores.id == per_store._sid, "left")
    return out.select(
        F.col("id").alias("store_id"), "name", "tax_rate",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("tax_mismatches", F.lit(0)).cast("bigint").alias("tax_mismatches"),
        F.try_divide(F.col("_tax").cast("double"), F.when(F.col("_sub") != 0, F.col("_sub").cast("double")))
        .alias("effective_rate"))


def supplies_unknown_products(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    sup = raw.supplies.where(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("_s")).agg(
        F.count(F.lit(1)).alias("supply_rows"))
    prod = raw.products.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_p")).distinct()
    j = sup.join(prod, F.col("_s") == F.col("_p"), "full")
    return j.where(F.col("_s").isNull() | F.col("_p").isNull()).select(
        F.coalesce("_s", "_p").alias("sku"),
        F.when(F.col("_p").isNull(), "supply_without_product").otherwise("product_without_supply").alias("issue"),
        F.coalesce("supply_rows", F.lit(0)).cast("bigint").alias("supply_rows"))
