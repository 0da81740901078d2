"""Entry points for the sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import analytics
from tillroll.sources.feeds import FEED_CTES_SQL, LOAD_PURCHASES_SQL, FeedSet

SAMPLE_FRACTION = 0.01


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.customer_lifetime_summary(feeds.sales(), feeds.unique_refunds())


def monthly_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.monthly_net_revenue(feeds.sales(), feeds.unique_refunds())


def product_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.product_refund_rates(feeds.sales(), feeds.refunds())


def daily_sales_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.daily_sales_by_type(feeds.sales(), feeds.products())


def top_products_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.top_products_per_year(feeds.sales(), feeds.refunds())


def sales_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.sales_by_customer_segment(feeds.sales(), feeds.customer_base())


def segment_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.segment_age_summary(FeedSet(spark, tables_dir).customer_base())


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.namesake_customers(FeedSet(spark, tables_dir).customers())


def late_purchase_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_purchase_arrivals(FeedSet(spark, tables_dir).sales())


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(FeedSet(spark, tables_dir).sales())


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.approx_amount_quantiles_by_type(feeds.sales(), feeds.products())


def sample_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sample_rows(FeedSet(spark, tables_dir).sales(), SAMPLE_FRACTION)


def customer_refund_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' refunded purchases against what the products they buy explain; high scores are the outliers."""
    feeds = FeedSet(spark, tables_dir)
    return analytics.customer_refund_outliers(feeds.sales(), feeds.refunds())


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {FEED_CTES_SQL},
per_sale AS (
  SELECT original_transaction_id AS transaction_id, count(*) AS n, sum(refund_amount) AS amt
  FROM unique_refunds WHERE original_transaction_id IS NOT NULL GROUP BY 1)
SELECT s.customer_id, count(*)::BIGINT AS sale_count, coalesce(sum(s.total_quantity), 0)::BIGINT AS units,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS gross_amount,
       coalesce(sum(r.n), 0)::BIGINT AS refund_count,
       CAST(coalesce(sum(r.amt), 0) AS DECIMAL(28,2)) AS refunded_amount,
       min(s.sold_at) AS first_sale_at, max(s.sold_at) AS last_sale_at
FROM sales s LEFT JOIN per_sale r ON s.transaction_id = r.transaction_id
WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id
"""

MONTHLY_NET_REVENUE_SQL = f"""
WITH {FEED_CTES_SQL},
per_sale AS (
  SELECT original_transaction_id AS transaction_id, sum(refund_amount) AS amt
  FROM unique_refunds WHERE original_transaction_id IS NOT NULL GROUP BY 1),
m AS (
  SELECT CAST(year(s.sold_at) AS INTEGER) AS sale_year, CAST(month(s.sold_at) AS INTEGER) AS sale_month,
         count(*)::BIGINT AS sale_count, CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS gross_amount,
         CAST(coalesce(sum(r.amt), 0) AS DECIMAL(28,2)) AS refunded_amount
  FROM sales s LEFT JOIN per_sale r ON s.transaction_id = r.transaction_id
  WHERE s.sold_at IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(gross_amount - refunded_amount AS DECIMAL(28,2)) AS net_amount FROM m
"""

PRODUCT_REFUND_RATES_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT product_id, count(*)::BIGINT AS sale_count,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id))::BIGINT
         AS refunded_sale_count,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id))
            AS DOUBLE) / count(*) AS refund_rate
FROM sales s WHERE product_id IS NOT NULL GROUP BY product_id
"""

DAILY_SALES_BY_TYPE_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT CAST(s.sold_at AS DATE) AS sale_date, p.product_type, count(*)::BIGINT AS sale_count,
       coalesce(sum(s.total_quantity), 0)::BIGINT AS units,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS amount
FROM sales s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.sold_at IS NOT NULL GROUP BY 1, 2
"""

YEARLY_TOP_PRODUCTS_SQL = f"""
WITH {FEED_CTES_SQL},
rev AS (
  SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, product_id,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM sales s
  WHERE sold_at IS NOT NULL AND product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY sale_year ORDER BY revenue DESC) AS INTEGER) AS rnk FROM rev)
SELECT * FROM ranked WHERE rnk <= 10
"""

SALES_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH {FEED_CTES_SQL},
seg AS (
  SELECT DISTINCT TRY_CAST(trim(_col0) AS BIGINT) AS customer_id, lower(trim(_col2)) AS customer_segment
  FROM customer_base_raw
  WHERE TRY_CAST(trim(_col0) AS BIGINT) IS NOT NULL AND _col2 IS NOT NULL)
SELECT g.customer_segment, count(*)::BIGINT AS sale_count,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS amount
FROM sales s LEFT JOIN seg g ON s.customer_id = g.customer_id
GROUP BY g.customer_segment
"""

SEGMENT_AGE_SUMMARY_SQL = """
SELECT lower(trim(_col2)) AS customer_segment, _col3 AS customer_vintage_group,
       count(DISTINCT trim(_col0))::BIGINT AS customer_count, avg(CAST(_col1 AS DOUBLE)) AS avg_age
FROM (SELECT DISTINCT * FROM customer_base_raw) GROUP BY 1, 2
"""

# DuckDB maps the sharp s to its capital letter; Unicode's full upper-case
# mapping, which Spark applies, turns it into "SS".
NAMESAKE_CUSTOMERS_SQL = f"""
WITH {FEED_CTES_SQL},
n AS (
  SELECT customer_id, replace(upper(trim(customer_first_name)), 'ẞ', 'SS') AS first_name,
         replace(upper(trim(customer_last_name)), 'ẞ', 'SS') AS last_name
  FROM customers)
SELECT first_name, last_name, count(DISTINCT customer_id)::BIGINT AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM n WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND first_name <> '' AND last_name <> ''
GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 2
"""

LATE_PURCHASE_ARRIVALS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month,
       count(*)::BIGINT AS sale_count,
       count(*) FILTER (WHERE received_at > sold_at + INTERVAL 24 HOUR)::BIGINT AS late_count
FROM sales WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""

# Exact counts; the estimate must lie within 5% of them.
DISTINCT_CUSTOMERS_MONTHLY_EXACT_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_customers
FROM sales WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""

# Every amount of a type with its rank, for checking approximate quantiles.
AMOUNT_RANKS_BY_TYPE_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT p.product_type, s.total_amount,
       row_number() OVER (PARTITION BY p.product_type ORDER BY s.total_amount) AS rnk,
       count(*) OVER (PARTITION BY p.product_type) AS n
FROM sales s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.total_amount IS NOT NULL
"""


def sale_corrections_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sale_corrections_monthly(FeedSet(spark, tables_dir).raw_purchases())


def refund_delay_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.refund_delay_by_type(feeds.sales(), feeds.unique_refunds(), feeds.products())


def discounted_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    return analytics.discounted_sales_by_product(feeds.sales(), feeds.products())


SALE_CORRECTIONS_MONTHLY_SQL = f"""
WITH p AS ({LOAD_PURCHASES_SQL}),
per_sale AS (
  SELECT transaction_id, count(*) AS rows_, count(DISTINCT received_at) AS versions,
         arg_max(sold_at, received_at) AS sold_at, arg_max(total_amount, received_at) AS cur,
         arg_min(total_amount, received_at) AS first_
  FROM p GROUP BY transaction_id)
SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month,
       count(*)::BIGINT AS sale_count, count(*) FILTER (WHERE versions > 1)::BIGINT AS corrected_count,
       sum(rows_ - versions)::BIGINT AS repeated_rows,
       CAST(coalesce(sum(CASE WHEN versions > 1 THEN cur - first_ END), 0) AS DECIMAL(28,2)) AS amount_change
FROM per_sale WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""

REFUND_DELAY_BY_TYPE_SQL = f"""
WITH {FEED_CTES_SQL},
linked AS (
  SELECT p.product_type, epoch(r.refunded_at - s.sold_at) / 86400.0 AS delay
  FROM unique_refunds r JOIN sales s ON r.original_transaction_id = s.transaction_id
  LEFT JOIN products p ON s.product_id = p.product_id)
SELECT product_type, count(*)::BIGINT AS refund_count, avg(delay) AS avg_delay_days,
       count(*) FILTER (WHERE delay > 30)::BIGINT AS late_count,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS early_count
FROM linked GROUP BY product_type
"""

DISCOUNTED_SALES_BY_PRODUCT_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT s.product_id, count(*)::BIGINT AS sale_count,
       count(*) FILTER (WHERE s.total_amount < p.product_price * s.total_quantity)::BIGINT AS discounted_count,
       CAST(coalesce(sum(CASE WHEN s.total_amount < p.product_price * s.total_quantity
                              THEN p.product_price * s.total_quantity - s.total_amount END), 0) AS DECIMAL(28,2))
         AS discount_amount
FROM sales s JOIN products p ON s.product_id = p.product_id
WHERE s.total_amount IS NOT NULL AND s.total_quantity >= 1 AND p.product_price IS NOT NULL
GROUP BY s.product_id
"""

CUSTOMER_REFUND_OUTLIERS_SQL = f"""
WITH {FEED_CTES_SQL},
marked AS (SELECT customer_id, product_id, CAST(EXISTS (
             SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id) AS INTEGER) AS refunded
           FROM sales s WHERE customer_id IS NOT NULL),
shared AS (SELECT *, avg(refunded) OVER (PARTITION BY product_id) AS share FROM marked)
SELECT customer_id, count(*) AS sale_count, sum(refunded)::BIGINT AS refunded_sale_count, sum(share) AS expected_refunds,
       round((sum(refunded) - sum(share)) / sqrt(nullif(sum(share * (1 - share)), 0)), 6) AS excess_score
FROM shared GROUP BY customer_id
"""
