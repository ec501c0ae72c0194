"""Scans of the raw tables (Parquet) and of catalog seed files (CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.sources.schemas import RAW_SCHEMAS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table from `<root>/<name>.parquet` with its declared schema.

    The schema is given to the reader, so planning reads no file footers, and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """The six raw tables of one extract folder, each scanned only when first used."""

    NAMES = {"customers": "raw_customers", "orders": "raw_orders", "items": "raw_items",
             "stores": "raw_stores", "products": "raw_products", "supplies": "raw_supplies"}

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        self._spark, self._root = spark, root
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(spark, root)

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._frames:
            self._frames[attr] = read_raw(self._spark, self._root, self.NAMES[attr])
        return self._frames[attr]

    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    items = property(lambda self: self._get("items"))
    stores = property(lambda self: self._get("stores"))
    products = property(lambda self: self._get("products"))
    supplies = property(lambda self: self._get("supplies"))

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(attr) for attr, name in self.NAMES.items()}


class HeaderMismatch(ValueError):
    """A CSV file's header does not name the declared columns in order."""


def check_catalog_header(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the file's header names the declared columns in the declared order."""
    schema = RAW_SCHEMAS[name]
    first = (spark.read.text(path).limit(1)
             .select(F.regexp_replace("value", "^\ufeff|\r$", "").alias("h")).first())
    names = [c.strip().strip('"') for c in (first.h.split(",") if first is not None else [])]
    if names != schema.fieldNames():
        raise HeaderMismatch(f"{path}: header {names} differs from {schema.fieldNames()}")


def read_catalog_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a catalog seed CSV (header row, CRLF, quoted text, True/False, ISO times) with its schema.

    The header must name the declared columns in order; rows that do not
    parse fail the read (FAILFAST). Blanks inside text are kept, an empty
    quoted field stays an empty string and an empty unquoted field is NULL.
    """
    schema = RAW_SCHEMAS[name]
    check_catalog_header(spark, path, name)
    df = (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("emptyValue", _EMPTY_TEXT)
            .csv(path))
    # The parser maps both an empty field and "" to one value; a marker for "" keeps them apart.
    return df.select(*[
        (F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name))
         if f.dataType.typeName() == "string" else F.col(f.name)).alias(f.name) for f in schema.fields])


# Stand-in the CSV parser gives a quoted empty field, so it is not read as NULL.
_EMPTY_TEXT = "\u0000empty\u0000"
