"""Entry points for loading the feeds and for the retail reports.

Report parameters follow the retail programme: year 2013, May 2013, rank 2,
top 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_bounds, within, year_bounds
from tillroll.operators.relational import drop_refunded
from tillroll.plans import reports
from tillroll.session import database, ensure_database, output_path, stored
from tillroll.sources import sinks
from tillroll.sources.feeds import FEED_CTES_SQL, FeedSet
from tillroll.streaming import feeds as streams

YEAR = 2013
MONTH = 5
RANK = 2
TOP = 100


def _published(feeds: FeedSet, df: DataFrame, table: str) -> DataFrame:
    spark = feeds.spark
    name = f"{ensure_database(spark, database(spark))}.{table}"
    return sinks.publish_table(df, name, output_path(spark, "tables", table), source=feeds.source)


# ---- loaders -----------------------------------------------------------------


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).products()


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).customers()


def load_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).purchases()


def load_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).refunds()


def current_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table ``<db>.sales``: one row per transaction, the version received last.

    The first run builds it from the whole feed; later runs merge only the files that have arrived since,
    in whatever order.  A received file is never changed, only added.  Feeds that are not stored as Parquet
    are read whole each time.
    """
    feeds = FeedSet(spark, tables_dir)
    if feeds.fmt == "parquet":
        source = feeds.path(FeedSet.PURCHASES)
        folder = streams.job_folder(spark, "current_purchases", source)
        sales, table = streams.ingest_purchases(spark, source, folder), streams.sales_table(spark, folder)
        if table.exists():
            sinks.note_source(spark, table.register(f"{ensure_database(spark, database(spark))}.sales"), feeds.source)
            return sales
    return _published(feeds, feeds.sales_from_feed(), "sales")


# ---- reports -------------------------------------------------------------------


def sales_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of sales per product name and type, also written as one CSV file."""
    feeds = FeedSet(spark, tables_dir)
    result = stored(reports.sales_distribution(feeds.sales(), feeds.products()))
    sinks.write_csv(result, output_path(spark, "sales_distribution"), single_file=True)
    return result


def top_customers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    result = reports.top_customers_by_name(feeds.sales(), feeds.customers(), TOP)
    return _published(feeds, result, "top_customers")


def top_customers_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return reports.top_customers_by_id(feeds.sales(), feeds.customers(), TOP)


def unrefunded_total_2013(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return reports.unrefunded_total(feeds.sales(), feeds.refunds(), YEAR)


def second_ranked_customers_may_2013(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    result = reports.nth_ranked_customers(feeds.sales(), feeds.refunds(), feeds.customers(), RANK, YEAR, MONTH)
    return _published(feeds, result, "second_ranked_customers")


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return _published(feeds, reports.unsold_products(feeds.products(), feeds.sales()), "unsold_products")


def repeat_customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customer_days(FeedSet(spark, tables_dir).sales())


def repeat_customer_day_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customer_day_detail(FeedSet(spark, tables_dir).sales())


def repeat_product_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_product_customers(FeedSet(spark, tables_dir).sales())


def consecutive_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consecutive_repeat_customers(FeedSet(spark, tables_dir).sales())


def yearly_sales_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    published = _published(feeds, reports.yearly_sales_count(feeds.sales()), "yearly_sales")
    return published.orderBy(F.col("sale_year").asc_nulls_first())


def yearly_sales_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_sales_amount(FeedSet(spark, tables_dir).sales())


def monthly_customer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return reports.monthly_customer_rank(feeds.sales(), feeds.refunds(), feeds.customers())


# ---- filters and joins over current sales -------------------------------------


def purchases_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).sales().where(within("sold_at", year_bounds(YEAR)))


def purchases_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).sales().where(within("sold_at", month_bounds(YEAR, MONTH)))


def unrefunded_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return drop_refunded(feeds.sales(), feeds.refunds())


def purchases_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    names = feeds.customers().select("customer_id", "customer_first_name", "customer_last_name")
    return feeds.sales().join(names, "customer_id").select(
        "transaction_id", "customer_id", "customer_first_name", "customer_last_name", "sold_at", "total_amount"
    )


def purchases_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    names = feeds.customers().select("customer_id", "customer_first_name", "customer_last_name")
    kinds = feeds.products().select("product_id", "product_name", "product_type")
    return (
        feeds.sales()
        .join(names, "customer_id", "left")
        .join(kinds, "product_id", "left")
        .select(
            "transaction_id",
            "customer_id",
            "customer_first_name",
            "customer_last_name",
            "product_id",
            "product_name",
            "product_type",
            "sold_at",
            "total_amount",
            "total_quantity",
        )
    )


def products_sales_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products FULL JOIN current sales on product id, both keys kept.

    Built as ``sales LEFT JOIN products`` plus the products no sale names:
    adaptive execution cannot split a best seller in a full outer join.
    """
    feeds = FeedSet(spark, tables_dir)
    products = feeds.products().select("product_id", "product_name", "product_type")
    sales = feeds.sales().select("product_id", "transaction_id")
    listed = products.withColumn("_listed", F.lit(True))
    with_product = sales.join(listed, "product_id", "left").select(
        F.when(F.col("_listed"), F.col("product_id")).alias("product_id"),
        "product_name",
        "product_type",
        F.col("product_id").alias("sale_product_id"),
        "transaction_id",
    )
    sold_ids = (
        sales.select(F.col("product_id").alias("sale_product_id")).where(F.col("sale_product_id").isNotNull()).distinct()
    )
    unsold = products.join(sold_ids, products["product_id"] == sold_ids["sale_product_id"], "left_anti")
    cols = ["product_id", "product_name", "product_type", "sale_product_id", "transaction_id"]
    return with_product.select(*cols).unionByName(unsold, allowMissingColumns=True).select(*cols)


def distinct_sold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).sales().select("product_id").distinct()


# ---- SQL statements of these jobs, for DuckDB over the stored feeds ------------

SALES_COLUMNS = "transaction_id, customer_id, product_id, sold_at, total_amount, total_quantity, received_at"

PURCHASES_IN_YEAR_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT {SALES_COLUMNS} FROM sales
WHERE sold_at >= TIMESTAMP '2013-01-01 00:00:00' AND sold_at < TIMESTAMP '2014-01-01 00:00:00'
"""

PURCHASES_IN_MONTH_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT {SALES_COLUMNS} FROM sales
WHERE sold_at >= TIMESTAMP '2013-05-01 00:00:00' AND sold_at < TIMESTAMP '2013-06-01 00:00:00'
"""

UNREFUNDED_PURCHASES_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT {SALES_COLUMNS} FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id)
"""

PURCHASES_WITH_CUSTOMERS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT s.transaction_id, s.customer_id, c.customer_first_name, c.customer_last_name, s.sold_at, s.total_amount
FROM sales s JOIN customers c ON s.customer_id = c.customer_id
"""

PURCHASES_ENRICHED_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT s.transaction_id, s.customer_id, c.customer_first_name, c.customer_last_name, s.product_id,
       p.product_name, p.product_type, s.sold_at, s.total_amount, s.total_quantity
FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN products p ON s.product_id = p.product_id
"""

PRODUCTS_SALES_FULL_OUTER_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT p.product_id, p.product_name, p.product_type, s.product_id AS sale_product_id, s.transaction_id
FROM products p FULL OUTER JOIN sales s ON p.product_id = s.product_id
"""

DISTINCT_SOLD_PRODUCTS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT DISTINCT product_id FROM sales
"""
