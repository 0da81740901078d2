"""Entry points for the data-quality checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from tillroll.jobs.lines import PARSE_EXPORT_LINES_SQL, parse_export_lines
from tillroll.plans import quality
from tillroll.session import database, ensure_database, output_path
from tillroll.sources import schemas, sinks
from tillroll.sources.feeds import FEED_CTES_SQL, LOAD_PURCHASES_SQL, FeedSet


def validate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish clean purchase rows and quarantined rows with their reason.

    The checked feed is written once, partitioned by outcome, into a folder of
    this run; the clean table and the quarantine table are catalog tables over
    the two partition folders, so nothing is cached and each table holds only
    its own rows.  The result is read back from the two tables.
    """
    feeds = FeedSet(spark, tables_dir)
    checked = quality.validate_purchases(feeds.purchases(), feeds.raw_customers(), feeds.raw_products())
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    base = output_path(spark, "tables", "purchase_checks", f"version={uuid.uuid4().hex}")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(base)
    db = ensure_database(spark, database(spark))
    clean, quarantine = f"{db}.purchases_clean", f"{db}.purchases_quarantine"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in checked.schema.fields)
    for name, part in ((clean, "clean"), (quarantine, "quarantine")):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{base}/outcome={part}'")
        sinks.note_source(spark, name, feeds.source)
    passed = spark.table(clean).select("transaction_id", "received_at", "reason")
    held = spark.table(quarantine).select("transaction_id", "received_at", "reason")
    return passed.unionByName(held)


def refund_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return quality.refund_reconciliation(feeds.unique_refunds(), feeds.sales())


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values, range and most frequent value's weight of every column as received."""
    feeds = FeedSet(spark, tables_dir)
    received = {
        FeedSet.PRODUCTS: feeds.raw_products(),
        FeedSet.CUSTOMERS: feeds.raw_customers(),
        FeedSet.PURCHASES: feeds.raw_purchases(),
        FeedSet.REFUNDS: feeds.raw_refunds(),
        FeedSet.CUSTOMER_BASE: feeds.customer_base(),
    }
    return reduce(DataFrame.unionByName, [quality.column_profile(table, name) for name, table in received.items()])


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

VALIDATE_PURCHASES_SQL = f"""
WITH p AS ({LOAD_PURCHASES_SQL})
SELECT p.transaction_id, p.received_at,
  CASE WHEN p.sold_at IS NULL THEN 'bad_time'
       WHEN p.total_amount IS NULL OR p.total_amount < 0 THEN 'bad_amount'
       WHEN p.total_quantity IS NULL OR p.total_quantity < 1 THEN 'bad_quantity'
       WHEN p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = p.customer_id)
         THEN 'unknown_customer'
       WHEN p.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_products d WHERE d.product_id = p.product_id)
         THEN 'unknown_product'
  END AS reason
FROM p
"""

REFUND_RECONCILIATION_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT r.refund_id, r.original_transaction_id,
  CASE WHEN r.original_transaction_id IS NULL THEN 'no_sale_id'
       WHEN s.transaction_id IS NULL THEN 'orphan'
       WHEN r.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_mismatch'
       WHEN coalesce(r.refund_amount > s.total_amount OR r.refund_quantity > s.total_quantity, false) THEN 'over_refund'
       WHEN EXISTS (SELECT 1 FROM unique_refunds o WHERE o.original_transaction_id = r.original_transaction_id
                    AND o.refund_id < r.refund_id) THEN 'repeat_refund'
       ELSE 'ok' END AS status
FROM unique_refunds r LEFT JOIN sales s ON r.original_transaction_id = s.transaction_id
"""


def export_customer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that disagree with the customer list for the same id."""
    feeds = FeedSet(spark, tables_dir)
    return quality.export_customer_drift(parse_export_lines(spark, tables_dir), feeds.customers())


EXPORT_CUSTOMER_DRIFT_SQL = f"""
WITH {FEED_CTES_SQL},
parsed AS ({PARSE_EXPORT_LINES_SQL})
SELECT e.file_name, e.line_no, e.customer_id,
       e.customer_first_name IS DISTINCT FROM c.customer_first_name AS first_name_differs,
       e.customer_last_name IS DISTINCT FROM c.customer_last_name AS last_name_differs,
       e.phone_number IS DISTINCT FROM c.phone_number AS phone_differs
FROM parsed e JOIN customers c ON e.customer_id = c.customer_id
WHERE e.customer_first_name IS DISTINCT FROM c.customer_first_name
   OR e.customer_last_name IS DISTINCT FROM c.customer_last_name
   OR e.phone_number IS DISTINCT FROM c.phone_number
"""


def customer_base_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage checks of the customer-base extract against the customer list."""
    feeds = FeedSet(spark, tables_dir)
    return quality.customer_base_coverage(feeds.customer_base(), feeds.raw_customers())


CUSTOMER_BASE_COVERAGE_SQL = """
WITH rows_ AS (
  SELECT trim(_col0) AS text_id, TRY_CAST(trim(_col0) AS BIGINT) AS customer_id, lower(trim(_col2)) AS segment
  FROM customer_base_raw),
ids AS (SELECT DISTINCT text_id, customer_id FROM rows_),
known AS (SELECT DISTINCT customer_id FROM shop_customers)
SELECT 'customer_without_profile' AS "check", count(*)::BIGINT AS row_count FROM known k
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.customer_id = k.customer_id)
UNION ALL
SELECT 'profile_without_customer', count(*)::BIGINT FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.customer_id = i.customer_id)
UNION ALL
SELECT 'customer_with_many_segments', count(*)::BIGINT FROM (
  SELECT customer_id FROM rows_ WHERE customer_id IS NOT NULL AND segment IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT segment) > 1)
UNION ALL
SELECT 'repeated_profile_rows', coalesce(sum(n - 1), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM customer_base_raw GROUP BY _col0, _col1, _col2, _col3, _col4)
"""


def _column_profile_sql(table: str, field: StructField) -> str:
    column = field.name
    text = f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')" if isinstance(field.dataType, TimestampNTZType) else column
    blank = f"{column} IS NOT NULL AND trim({column}, ' ') = ''" if isinstance(field.dataType, StringType) else "false"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(*) FILTER ({blank}) AS blank_count, count(DISTINCT {column}) AS distinct_count,
       CAST(min({text}) AS VARCHAR) AS min_value, CAST(max({text}) AS VARCHAR) AS max_value,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count
FROM {table}"""


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, field)
    for table, schema in {
        FeedSet.PRODUCTS: schemas.RAW_PRODUCTS,
        FeedSet.CUSTOMERS: schemas.RAW_CUSTOMERS,
        FeedSet.PURCHASES: schemas.RAW_PURCHASES,
        FeedSet.REFUNDS: schemas.RAW_REFUNDS,
        FeedSet.CUSTOMER_BASE: schemas.RAW_CUSTOMER_BASE,
    }.items()
    for field in schema.fields
)
