"""Entry points for the customer-base extract."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import customer_base
from tillroll.session import output_path
from tillroll.sources import sinks
from tillroll.sources.feeds import FeedSet

AGE_STEP = 5
AGE_PREDICATE = "age > 30"


def customer_base_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the columns, add ``newage``, write ORC and return what reads back."""
    named = customer_base.name_positional(FeedSet(spark, tables_dir).customer_base())
    derived = customer_base.add_years(named, "age", AGE_STEP, "newage")
    path = sinks.write_orc(derived, output_path(spark, "customer_base_orc", uuid.uuid4().hex))
    return sinks.read_orc(spark, path)


def conform_customer_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that fit the declared non-null schema; the rest go to a quarantine folder."""
    named = customer_base.name_positional(FeedSet(spark, tables_dir).customer_base())
    good, bad = customer_base.conform(named, customer_base.CUSTOMER_BASE)
    bad.write.mode("overwrite").parquet(output_path(spark, "customer_base_quarantine"))
    return good


def profiles_older_than_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = customer_base.name_positional(FeedSet(spark, tables_dir).customer_base())
    return customer_base.filter_expression(named, AGE_PREDICATE)


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

CUSTOMER_BASE_ETL_SQL = """
SELECT _col0 AS customer_id, _col1 AS age, _col2 AS customer_segment, _col3 AS customer_vintage_group,
       _col1 + 5 AS newage
FROM customer_base_raw
"""

CONFORM_CUSTOMER_BASE_SQL = """
SELECT _col0 AS customer_id, _col1 AS age, _col2 AS customer_segment, _col3 AS customer_vintage_group
FROM customer_base_raw
WHERE _col0 IS NOT NULL AND _col1 IS NOT NULL AND _col2 IS NOT NULL AND _col3 IS NOT NULL
"""

PROFILES_OLDER_THAN_30_SQL = """
SELECT _col0 AS customer_id, _col1 AS age, _col2 AS customer_segment, _col3 AS customer_vintage_group
FROM customer_base_raw WHERE _col1 > 30
"""
