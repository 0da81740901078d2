"""Data-quality checks on the purchase and refund feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType, TimestampType


def validate_purchases(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every received purchase row with the first failing check, or NULL.

    Checks in order: ``bad_time``, ``bad_amount`` (NULL or negative),
    ``bad_quantity`` (NULL or below 1), ``unknown_customer``,
    ``unknown_product``.  The id lookups are left joins against one row per
    known id.
    """
    known_customers = customers.select("customer_id", F.lit(True).alias("_known_customer"))
    known_products = products.select("product_id", F.lit(True).alias("_known_product"))
    rows = purchases.join(known_customers, "customer_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("sold_at").isNull(), "bad_time")
        .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "bad_amount")
        .when(F.col("total_quantity").isNull() | (F.col("total_quantity") < 1), "bad_quantity")
        .when(F.col("_known_customer").isNull(), "unknown_customer")
        .when(F.col("_known_product").isNull(), "unknown_product")
    )
    return rows.select(*purchases.columns, reason.alias("reason"))


def refund_reconciliation(unique_refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """Each refund classified against the sale it names.

    Status, first that applies: ``no_sale_id``, ``orphan`` (no current sale
    has the id), ``customer_mismatch`` (NULL equals only NULL),
    ``over_refund`` (more money or units than the sale), ``repeat_refund``
    (a smaller refund id names the same sale), else ``ok``.  Refunds without a
    sale id skip the joins, where they would all meet in one partition.
    """
    nameless = unique_refunds.where(F.col("original_transaction_id").isNull())
    refunds = unique_refunds.where(F.col("original_transaction_id").isNotNull())
    s = sales.select(
        F.col("transaction_id").alias("_sale_id"),
        F.col("customer_id").alias("_sale_customer"),
        F.col("total_amount").alias("_sale_amount"),
        F.col("total_quantity").alias("_sale_quantity"),
    )
    first_refund = (
        refunds.groupBy(F.col("original_transaction_id").alias("_first_of"))
        .agg(F.min("refund_id").alias("_first_refund"))
    )
    rows = refunds.join(s, F.col("original_transaction_id") == F.col("_sale_id"), "left").join(
        first_refund, F.col("original_transaction_id") == F.col("_first_of"), "left"
    )
    over = (F.col("refund_amount") > F.col("_sale_amount")) | (F.col("refund_quantity") > F.col("_sale_quantity"))
    status = (
        F.when(F.col("_sale_id").isNull(), "orphan")
        .when(~F.col("customer_id").eqNullSafe(F.col("_sale_customer")), "customer_mismatch")
        .when(F.coalesce(over, F.lit(False)), "over_refund")
        .when(F.col("_first_refund") < F.col("refund_id"), "repeat_refund")
        .otherwise("ok")
    )
    return rows.select("refund_id", "original_transaction_id", status.alias("status")).union(
        nameless.select("refund_id", "original_transaction_id", F.lit("no_sale_id").alias("status"))
    )


def export_customer_drift(parsed_export: DataFrame, customers: DataFrame) -> DataFrame:
    """Export records whose id names a customer but whose fields differ from the customer list.

    Fields compare exactly (NULL equals only NULL), so blanks, case and a
    trailing carriage return count as differences.  One row per export line
    with at least one differing field.
    """
    c = customers.select(
        "customer_id",
        F.col("customer_first_name").alias("_first"),
        F.col("customer_last_name").alias("_last"),
        F.col("phone_number").alias("_phone"),
    )
    joined = parsed_export.join(c, "customer_id", "inner")
    flags = [
        (~F.col("customer_first_name").eqNullSafe(F.col("_first"))).alias("first_name_differs"),
        (~F.col("customer_last_name").eqNullSafe(F.col("_last"))).alias("last_name_differs"),
        (~F.col("phone_number").eqNullSafe(F.col("_phone"))).alias("phone_differs"),
    ]
    flagged = joined.select("file_name", "line_no", "customer_id", *flags)
    return flagged.where(F.col("first_name_differs") | F.col("last_name_differs") | F.col("phone_differs"))


def customer_base_coverage(customer_base: DataFrame, customers: DataFrame) -> DataFrame:
    """How well the customer-base extract covers the customer list: one count per check.

    - ``customer_without_profile``: customers no extract row names (ids compared
      after trimming blanks from the extract's text id);
    - ``profile_without_customer``: distinct extract ids that name no customer,
      non-numeric ids included;
    - ``customer_with_many_segments``: customers whose rows give more than one
      segment (trimmed, lower-cased, NULL ignored);
    - ``repeated_profile_rows``: extract rows that exactly repeat an earlier row.

    Every check is an aggregate or an anti join over one row per id.
    """
    rows = customer_base.select(
        F.trim("_col0").alias("_text_id"),
        F.trim("_col0").try_cast("bigint").alias("customer_id"),
        F.lower(F.trim("_col2")).alias("_segment"),
    )
    profile_ids = rows.select("_text_id", "customer_id").distinct()
    known = customers.select("customer_id").distinct()
    without_profile = known.join(profile_ids.where(F.col("customer_id").isNotNull()), "customer_id", "left_anti")
    unknown = profile_ids.join(known, "customer_id", "left_anti")
    segments = (
        rows.where(F.col("customer_id").isNotNull() & F.col("_segment").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("_segment").alias("_segments"))
        .where(F.col("_segments") > 1)
    )
    repeats = customer_base.groupBy(*customer_base.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))

    def check(name: str, df: DataFrame, value=None) -> DataFrame:
        counted = df.agg((F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0))).alias("row_count"))
        return counted.select(F.lit(name).alias("check"), F.col("row_count").cast("bigint"))

    return (
        check("customer_without_profile", without_profile)
        .unionByName(check("profile_without_customer", unknown))
        .unionByName(check("customer_with_many_segments", segments))
        .unionByName(check("repeated_profile_rows", repeats, F.col("_extra")))
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table of numbers, times and text, over all its rows.

    Values are counted per column and value first, so a frequent value reaches the next step as a few
    rows.  Text compares by code point, numbers by value; times are given with six decimals.
    """

    def cell(field: StructField) -> Column:
        value, number = F.col(f"`{field.name}`"), F.lit(None).cast("decimal(38,0)")
        if isinstance(field.dataType, IntegralType):
            number = value.cast("decimal(38,0)")
        elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif not isinstance(field.dataType, StringType):
            raise ValueError(f"column {field.name} holds {field.dataType.simpleString()}: only whole numbers, times and text have a profile")
        return F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), value.cast("string").alias("value"))

    cells = table.select(F.explode(F.array(*[cell(f) for f in table.schema.fields])).alias("cell")).select("cell.*")
    counted = cells.groupBy("column_name", "number", "value").agg(F.count(F.lit(1)).alias("n"))
    known, in_order = F.col("value").isNotNull(), F.struct("number", "value")
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(known, in_order))["value"].alias("min_value"),
        F.max(F.when(known, in_order))["value"].alias("max_value"),
        F.max(F.when(known, F.col("n"))).alias("top_count"),
    )
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    whole = columns.join(profile, "column_name", "left")  # a table without rows still has columns
    counts = {"row_count", "null_count", "blank_count", "distinct_count", "top_count"}
    return whole.select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) if c in counts else c for c in profile.columns[1:]],
    )
