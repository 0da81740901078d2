"""Entry points for the streaming jobs: each runs its stream over all available
input, stops, and returns the resulting table.  Running one again resumes from
its checkpoint and gives the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import database, ensure_database, full_address
from tillroll.sources import sinks
from tillroll.sources.feeds import CURRENT_PURCHASES_SQL, FEED_CTES_SQL, LOAD_PURCHASES_SQL, FeedSet
from tillroll.streaming import feeds as streams

#: Files that one micro-batch takes in, so that a backlog does not become a single huge batch.
FILES_PER_BATCH = 64


def stream_ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the purchase feed into the sales table and name it ``<db>.sales_stream``.

    The named table can serve as ``tillroll.sales.table`` for the reports.
    """
    source = FeedSet(spark, tables_dir).path(FeedSet.PURCHASES)
    folder = streams.job_folder(spark, "ingest_purchases", source)
    result = streams.ingest_purchases(spark, source, folder, FILES_PER_BATCH)
    name = f"{ensure_database(spark, database(spark))}.sales_stream"
    table = streams.sales_table(spark, folder)
    if table.exists():
        sinks.note_source(spark, table.register(name), full_address(spark, tables_dir))
    return result


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = FeedSet(spark, tables_dir).path(FeedSet.PURCHASES)
    folder = streams.job_folder(spark, "daily_sales", source)
    return streams.daily_sales_stream(spark, source, folder, FILES_PER_BATCH)


def stream_refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    purchases, refunds = feeds.path(FeedSet.PURCHASES), feeds.path(FeedSet.REFUNDS)
    folder = streams.job_folder(spark, "refund_matching", purchases + "|" + refunds)
    return streams.refund_matching_stream(spark, purchases, refunds, folder, FILES_PER_BATCH)


def stream_late_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = FeedSet(spark, tables_dir).path(FeedSet.PURCHASES)
    folder = streams.job_folder(spark, "late_purchases", source)
    return streams.late_purchase_alerts(spark, source, folder, FILES_PER_BATCH)


def sale_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each sale with the period in which it was current, so that any past report can be repeated."""
    source = FeedSet(spark, tables_dir).path(FeedSet.PURCHASES)
    folder = streams.job_folder(spark, "sale_history", source)
    return streams.record_sale_history(spark, source, folder, FILES_PER_BATCH)


# ---- SQL statements of the final tables, for DuckDB over the stored feeds ---------

STREAM_INGEST_PURCHASES_SQL = CURRENT_PURCHASES_SQL

STREAM_DAILY_SALES_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT CAST(sold_at AS DATE) AS sale_date, count(*)::BIGINT AS sale_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS amount
FROM sales WHERE sold_at IS NOT NULL GROUP BY 1
"""

STREAM_REFUND_MATCHING_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT r.refund_id, s.transaction_id, s.customer_id, s.sold_at, r.refunded_at, s.total_amount, r.refund_amount
FROM unique_refunds r JOIN sales s ON r.original_transaction_id = s.transaction_id
"""

STREAM_LATE_PURCHASES_SQL = f"""
SELECT DISTINCT transaction_id, received_at, sold_at,
       CAST(floor(epoch_us(received_at - sold_at) / 1000000) AS BIGINT) AS delay_seconds
FROM ({LOAD_PURCHASES_SQL})
WHERE sold_at IS NOT NULL AND received_at > sold_at + INTERVAL 24 HOUR
"""

SALE_VERSION_HISTORY_SQL = f"""
SELECT * EXCLUDE (received_at), received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at) AS valid_to
FROM (SELECT DISTINCT * FROM ({LOAD_PURCHASES_SQL}))
"""
