"""Entry points that bring text files into tables, and the monthly record of sales."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.analytics import month_close
from tillroll.plans.customer_list import refresh_customers, split_usable
from tillroll.session import database, ensure_database, output_path
from tillroll.sources import feeds as loaders
from tillroll.sources import schemas, sinks
from tillroll.sources.feeds import FEED_CTES_SQL, FeedSet
from tillroll.sources.text import read_line_files, read_records, write_line_files, write_records


def _new_folder(spark: SparkSession, name: str) -> str:
    return output_path(spark, name, uuid.uuid4().hex)


def import_records(spark: SparkSession, paths: dict[str, str], sep: str = "|") -> dict[str, DataFrame]:
    """Import delimited text files as the tables ``imported_<feed>``.

    ``paths`` names the files or folders of ``products``, ``customers``, ``purchases`` and ``refunds``.
    """
    kinds = {
        "products": (schemas.RAW_PRODUCTS, loaders.load_products),
        "customers": (schemas.RAW_CUSTOMERS, loaders.load_customers),
        "purchases": (schemas.RAW_PURCHASES, loaders.load_purchases),
        "refunds": (schemas.RAW_REFUNDS, loaders.load_refunds),
    }
    db = ensure_database(spark, database(spark))
    tables = {}
    for feed, path in paths.items():
        schema, load = kinds[feed]
        table = f"imported_{feed}"
        typed = load(read_records(spark, path, schema, sep))
        tables[feed] = sinks.publish_table(typed, f"{db}.{table}", output_path(spark, "tables", table), source=path)
    return tables


def load_figures(feed: str, table: DataFrame, time_col: str | None, money_col: str | None) -> DataFrame:
    """Rows, missing times, missing amounts and the sum of amounts of an imported table."""
    missing = lambda c: F.count_if(F.col(c).isNull()) if c else F.lit(None).cast("long")
    total = F.coalesce(F.sum(money_col), F.lit(0)) if money_col else F.lit(None)
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        missing(time_col).alias("missing_times"),
        missing(money_col).alias("missing_amounts"),
        total.cast("decimal(28,2)").alias("amount_total"),
    ).select(F.lit(feed).alias("feed"), "*")


def import_text_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the four retail feeds as '|'-delimited text, import them and report what arrived."""
    feeds, folder = FeedSet(spark, tables_dir), _new_folder(spark, "text_feeds")
    raw = {
        "products": feeds.raw_products(),
        "customers": feeds.raw_customers(),
        "purchases": feeds.raw_purchases(),
        "refunds": feeds.raw_refunds(),
    }
    tables = import_records(spark, {feed: write_records(df, f"{folder}/{feed}") for feed, df in raw.items()})
    figures = [
        load_figures("products", tables["products"], None, "product_price"),
        load_figures("customers", tables["customers"], None, None),
        load_figures("purchases", tables["purchases"], "sold_at", "total_amount"),
        load_figures("refunds", tables["refunds"], "refunded_at", "refund_amount"),
    ]
    return reduce(DataFrame.unionByName, figures)


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer-export lines as one text file per name and read them back, numbered."""
    lines = FeedSet(spark, tables_dir).export_lines()
    return read_line_files(spark, write_line_files(lines, _new_folder(spark, "export_files")))


def refresh_customer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the customer list with the export lines applied, and the rejected lines beside it."""
    feeds, db = FeedSet(spark, tables_dir), ensure_database(spark, database(spark))
    records, rejected = split_usable(feeds.export_lines())
    sinks.publish_table(rejected, f"{db}.rejected_customer_lines", output_path(spark, "tables", "rejected_customer_lines"), source=feeds.source)
    refreshed = refresh_customers(feeds.customers(), records)
    return sinks.publish_table(refreshed, f"{db}.customer_list", output_path(spark, "tables", "customer_list"), source=feeds.source)


def record_month_close(spark: SparkSession, raw_purchases: DataFrame, name: str) -> DataFrame:
    """Write the month-close figures as the new table ``name``; fail if there is one already."""
    db = ensure_database(spark, database(spark))
    sinks.create_table(month_close(raw_purchases), f"{db}.{name}", _new_folder(spark, name))
    return spark.table(f"{db}.{name}")


def month_close_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record each month's sales as known at its close, beside today's figures, in a table of its own."""
    return record_month_close(spark, FeedSet(spark, tables_dir).raw_purchases(), f"month_close_{uuid.uuid4().hex}")


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

IMPORT_TEXT_FEEDS_SQL = f"""
WITH {FEED_CTES_SQL}, received AS ({loaders.LOAD_PURCHASES_SQL})
SELECT 'products' AS feed, count(*) AS row_count, NULL AS missing_times,
       count(*) FILTER (product_price IS NULL) AS missing_amounts, coalesce(sum(product_price), 0) AS amount_total FROM products
UNION ALL SELECT 'customers', count(*), NULL, NULL, NULL FROM customers
UNION ALL SELECT 'purchases', count(*), count(*) FILTER (sold_at IS NULL), count(*) FILTER (total_amount IS NULL),
       coalesce(sum(total_amount), 0) FROM received
UNION ALL SELECT 'refunds', count(*), count(*) FILTER (refunded_at IS NULL), count(*) FILTER (refund_amount IS NULL),
       coalesce(sum(refund_amount), 0) FROM refunds
"""

READ_EXPORT_FILES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line FROM export_lines
"""

REFRESH_CUSTOMER_LIST_SQL = f"""
WITH customers AS ({loaders.LOAD_CUSTOMERS_SQL}),
lines AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), '|') AS f FROM export_lines),
usable AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS customer_id, nullif(f[2], '') AS a, nullif(f[3], '') AS b, nullif(f[4], '') AS c
  FROM lines WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(f[1] AS BIGINT) ORDER BY file_name DESC, line_no DESC) = 1)
SELECT coalesce(u.customer_id, k.customer_id) AS customer_id,
       CASE WHEN u.customer_id IS NULL THEN customer_first_name ELSE a END AS customer_first_name,
       CASE WHEN u.customer_id IS NULL THEN customer_last_name ELSE b END AS customer_last_name,
       CASE WHEN u.customer_id IS NULL THEN phone_number ELSE c END AS phone_number,
       CASE WHEN k.customer_id IS NULL THEN 'new' WHEN u.customer_id IS NULL THEN 'unchanged'
            WHEN (a, b, c) IS DISTINCT FROM (customer_first_name, customer_last_name, phone_number) THEN 'changed'
            ELSE 'unchanged' END AS change
FROM customers k FULL JOIN usable u ON u.customer_id = k.customer_id
"""

MONTH_CLOSE_SNAPSHOT_SQL = f"""
WITH {FEED_CTES_SQL},
versions AS (SELECT DISTINCT * FROM ({loaders.LOAD_PURCHASES_SQL})),
months AS (SELECT DISTINCT date_trunc('month', sold_at) AS m FROM versions WHERE sold_at IS NOT NULL),
stood AS (
  SELECT m, sold_at, total_amount FROM months JOIN versions ON received_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, transaction_id ORDER BY received_at DESC) = 1),
closed AS (SELECT m, count(*) AS n, sum(total_amount) AS amount FROM stood WHERE date_trunc('month', sold_at) = m GROUP BY m),
today AS (SELECT date_trunc('month', sold_at) AS m, count(*) AS n, sum(total_amount) AS amount FROM sales
          WHERE sold_at IS NOT NULL GROUP BY 1)
SELECT CAST(year(m) AS INTEGER) AS sale_year, CAST(month(m) AS INTEGER) AS sale_month, coalesce(c.n, 0) AS closed_count,
       coalesce(c.amount, 0) AS closed_amount, coalesce(t.n, 0) AS current_count, coalesce(t.amount, 0) AS current_amount
FROM closed c FULL JOIN today t USING (m)
"""
