"""Readers for the retail feeds.

``read_feed`` reads one stored table with a declared schema.  The ``load_*``
functions turn raw feed rows into typed rows; they keep every received row and
turn unparseable fields into NULL.  ``FeedSet`` binds a folder that holds one
table per feed (``<folder>/<name>.parquet``, or text records in ``<name>.text``) and
hands out the typed tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.parsing import blank_to_null, parse_money, parse_sale_time
from tillroll.session import full_address
from tillroll.sources import schemas
from tillroll.sources.sinks import table_source
from tillroll.sources.text import read_records, scan_delimited


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with a declared schema, in any Spark file format.

    Columns are taken by name; the scan reads only the columns a query uses,
    and filters on stored columns reach the file reader.
    """
    return spark.read.format(fmt).schema(schema).load(path)


def load_products(raw: DataFrame) -> DataFrame:
    """Typed products: ``price_text`` becomes ``product_price`` money."""
    return raw.select(
        "product_id",
        "product_name",
        "product_type",
        "product_version",
        parse_money("price_text").alias("product_price"),
    )


def load_customers(raw: DataFrame) -> DataFrame:
    """Typed customers: empty names become NULL; nothing else changes."""
    return raw.select(
        "customer_id",
        blank_to_null("customer_first_name").alias("customer_first_name"),
        blank_to_null("customer_last_name").alias("customer_last_name"),
        "phone_number",
    )


def load_purchases(raw: DataFrame) -> DataFrame:
    """Every received purchase row with parsed sale time and amount."""
    return raw.select(
        "transaction_id",
        "customer_id",
        "product_id",
        parse_sale_time("sold_text").alias("sold_at"),
        parse_money("amount_text").alias("total_amount"),
        F.col("quantity").alias("total_quantity"),
        "received_at",
    )


def load_refunds(raw: DataFrame) -> DataFrame:
    """Every received refund row with parsed refund time and amount."""
    return raw.select(
        "refund_id",
        "original_transaction_id",
        "customer_id",
        "product_id",
        parse_sale_time("refunded_text").alias("refunded_at"),
        parse_money("refund_amount_text").alias("refund_amount"),
        "refund_quantity",
        "received_at",
    )


def current_versions(raw_purchases: DataFrame) -> DataFrame:
    """One row per transaction: the version received last, parsed.

    A correction re-sends a sale with a later ``received_at``; exact repeats
    share it.  Nearly every transaction has a single version, so a map-side
    partial aggregate would reduce nothing; the rows are shuffled once by
    transaction id and the newest version is kept with ``row_number``.  The
    text is parsed after the shuffle, over all shuffle partitions, and only
    for the surviving versions.  Any split of the feed into batches, merged
    in any order, gives the same table.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(F.col("received_at").desc())
    latest = (
        raw_purchases.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
    return load_purchases(latest)


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Typed refunds with repeated ``refund_id`` rows (exact copies) collapsed."""
    return refunds.dropDuplicates(["refund_id"])


def read_delimited_feeds(spark: SparkSession, paths: dict[str, str], sep: str = "|") -> dict[str, DataFrame]:
    """Typed products, customers, sales and refunds from headerless delimited text.

    ``paths`` maps ``products``, ``customers``, ``sales`` and ``refunds`` to
    files or folders.  Each is read with its declared schema: a short record
    is padded with NULL, extra fields are dropped and a field that does not
    fit its type is NULL.  Text records carry no arrival time, so every sale
    is its own current version.
    """
    no_arrival = F.lit(None).cast("timestamp_ntz").alias("received_at")
    products = load_products(scan_delimited(spark, paths["products"], schemas.RAW_PRODUCTS, sep))
    customers = load_customers(scan_delimited(spark, paths["customers"], schemas.RAW_CUSTOMERS, sep))
    sales = load_purchases(
        scan_delimited(spark, paths["sales"], schemas.DELIMITED_SALES, sep).select("*", no_arrival)
    )
    refunds = load_refunds(
        scan_delimited(spark, paths["refunds"], schemas.DELIMITED_REFUNDS, sep).select("*", no_arrival)
    )
    return {"products": products, "customers": customers, "sales": sales, "refunds": refunds}


class FeedSet:
    """The retail feeds stored as ``<tables_dir>/<name>.<fmt>``.

    ``fmt`` is a Spark file format, or ``text`` for '|'-delimited records without a header.  By default it
    is what the session names in ``tillroll.feed.format``, else ``parquet``.
    """

    FORMAT_CONF = "tillroll.feed.format"

    PRODUCTS = "shop_products"
    CUSTOMERS = "shop_customers"
    PURCHASES = "purchases"
    REFUNDS = "refund_requests"
    CUSTOMER_BASE = "customer_base_raw"
    TAG_TALLIES = "tag_tallies"
    TAG_NOTES = "tag_notes"
    EXPORT_LINES = "export_lines"

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt or spark.conf.get(self.FORMAT_CONF, None) or "parquet"

    @property
    def source(self) -> str:
        """The folder's full address, as noted in tables that are built from it."""
        return full_address(self.spark, self.tables_dir)

    def path(self, name: str) -> str:
        return os.path.join(self.tables_dir, f"{name}.{self.fmt}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if self.fmt == "text":
            return read_records(self.spark, self.path(name), schema)
        return read_feed(self.spark, self.path(name), schema, self.fmt)

    # raw feeds
    def raw_products(self) -> DataFrame:
        return self._read(self.PRODUCTS, schemas.RAW_PRODUCTS)

    def raw_customers(self) -> DataFrame:
        return self._read(self.CUSTOMERS, schemas.RAW_CUSTOMERS)

    def raw_purchases(self) -> DataFrame:
        return self._read(self.PURCHASES, schemas.RAW_PURCHASES)

    def raw_refunds(self) -> DataFrame:
        return self._read(self.REFUNDS, schemas.RAW_REFUNDS)

    def customer_base(self) -> DataFrame:
        return self._read(self.CUSTOMER_BASE, schemas.RAW_CUSTOMER_BASE)

    def tag_tallies(self) -> DataFrame:
        return self._read(self.TAG_TALLIES, schemas.RAW_TAG_TALLIES)

    def tag_notes(self) -> DataFrame:
        return self._read(self.TAG_NOTES, schemas.RAW_TAG_NOTES)

    def export_lines(self) -> DataFrame:
        return self._read(self.EXPORT_LINES, schemas.RAW_EXPORT_LINES)

    # typed tables
    def products(self) -> DataFrame:
        return load_products(self.raw_products())

    def customers(self) -> DataFrame:
        return load_customers(self.raw_customers())

    def purchases(self) -> DataFrame:
        return load_purchases(self.raw_purchases())

    def refunds(self) -> DataFrame:
        return load_refunds(self.raw_refunds())

    SALES_TABLE_CONF = "tillroll.sales.table"

    def sales(self) -> DataFrame:
        """Current sales: one row per transaction, latest version.

        When the session names a published sales table in
        ``tillroll.sales.table`` (written by ``current_purchases`` or kept by
        the ingest stream), that typed table is read, so reports neither
        re-parse nor re-shuffle the whole feed and their filters reach its
        scan.  Otherwise the table is derived from the feed.  A table that was
        not built from this folder is refused.
        """
        table = self.spark.conf.get(self.SALES_TABLE_CONF, None)
        if table:
            built_from = table_source(self.spark, table)
            if built_from != self.source:
                raise ValueError(f"table {table} was built from {built_from}, not from {self.source}")
            return self.spark.table(table).select(*schemas.SALES.names)
        return self.sales_from_feed()

    def sales_from_feed(self) -> DataFrame:
        """Current sales derived from the purchase feed, whatever the session names.

        Jobs that write the sales table use this, so they never read the
        table they replace.
        """
        return current_versions(self.raw_purchases())

    def unique_refunds(self) -> DataFrame:
        return distinct_refunds(self.refunds())


# ---- the same readings in SQL, for DuckDB over the stored feeds -------------
# Each constant is one SELECT over the feeds registered as views under their
# own names.  They state what the loaders return; the tests compare with them.


def money_sql(text: str) -> str:
    """SQL reading of ``parse_money`` for a text column."""
    return (
        f"(CASE WHEN regexp_full_match(trim({text}), '-?\\$?([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)(\\.[0-9]+)?') "
        f"THEN TRY_CAST(replace(replace(trim({text}), '$', ''), ',', '') AS DECIMAL(18,2)) END)"
    )


def sale_time_sql(text: str) -> str:
    """SQL reading of ``parse_sale_time`` for a text column."""
    t = f"trim({text})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/([0-9]{{4}}|[0-9]{{2}}) [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND CAST(right({t}, 2) AS INTEGER) < 60 AND NOT (length({t}) = 19 AND substr({t}, 7, 4) = '0000') "
        f"THEN TRY_CAST((CASE WHEN length({t}) = 19 THEN substr({t}, 7, 4) ELSE '20' || substr({t}, 7, 2) END) "
        f"|| '-' || substr({t}, 1, 2) || '-' || substr({t}, 4, 2) || ' ' || right({t}, 8) AS TIMESTAMP) END)"
    )


LOAD_PRODUCTS_SQL = f"""
SELECT product_id, product_name, product_type, product_version,
       {money_sql('price_text')} AS product_price
FROM shop_products
"""

LOAD_CUSTOMERS_SQL = """
SELECT customer_id, nullif(customer_first_name, '') AS customer_first_name,
       nullif(customer_last_name, '') AS customer_last_name, phone_number
FROM shop_customers
"""

LOAD_PURCHASES_SQL = f"""
SELECT transaction_id, customer_id, product_id, {sale_time_sql('sold_text')} AS sold_at,
       {money_sql('amount_text')} AS total_amount, quantity AS total_quantity, received_at
FROM purchases
"""

LOAD_REFUNDS_SQL = f"""
SELECT refund_id, original_transaction_id, customer_id, product_id,
       {sale_time_sql('refunded_text')} AS refunded_at,
       {money_sql('refund_amount_text')} AS refund_amount, refund_quantity, received_at
FROM refund_requests
"""

CURRENT_PURCHASES_SQL = f"""
SELECT * FROM ({LOAD_PURCHASES_SQL}) p
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
"""

UNIQUE_REFUNDS_SQL = f"""
SELECT * FROM ({LOAD_REFUNDS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY received_at DESC) = 1
"""

# Common table expressions shared by the reports' SQL statements.
FEED_CTES_SQL = f"""
sales AS ({CURRENT_PURCHASES_SQL}),
refunds AS ({LOAD_REFUNDS_SQL}),
unique_refunds AS ({UNIQUE_REFUNDS_SQL}),
products AS ({LOAD_PRODUCTS_SQL}),
customers AS ({LOAD_CUSTOMERS_SQL})
"""
