"""Keeping the customer list current from export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources import schemas
from tillroll.sources.text import parse_delimited_lines, split_fields

DETAILS = ["customer_first_name", "customer_last_name", "phone_number"]


def split_usable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed customer records, and the lines that hold none.

    A carriage return that ends a line is dropped and empty lines are skipped.  A usable line has
    all four fields and a whole number as customer id.
    """
    trimmed = lines.select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    fields = F.size(split_fields("line")).alias("fields")
    parsed = parse_delimited_lines(
        trimmed.select("*", fields), schemas.EXPORT_RECORD, keep=("file_name", "line_no", "line", "fields")
    )
    usable = (F.col("fields") >= len(schemas.EXPORT_RECORD)) & F.col("customer_id").isNotNull()
    return parsed.where(usable).drop("line", "fields"), parsed.where(~usable).select("file_name", "line_no", "line")


def _differs(column: str) -> Column:
    return ~F.col(f"last.{column}").eqNullSafe(F.col(f"known.{column}"))


def refresh_customers(customers: DataFrame, records: DataFrame) -> DataFrame:
    """The customer list after applying ``records``, the last record of each customer winning.

    ``change`` tells whether a customer is new, changed or unchanged.  Both sides of the join hold
    one row per customer, so no key is hot.
    """
    place = F.struct("file_name", "line_no", *DETAILS)
    last = records.groupBy("customer_id").agg(F.max(place).alias("last"))
    known = customers.select("customer_id", F.struct(*DETAILS).alias("known"))
    value = lambda c: F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(f"known.{c}")).alias(c)
    changed = _differs(DETAILS[0]) | _differs(DETAILS[1]) | _differs(DETAILS[2])
    return known.join(last, "customer_id", "full_outer").select(
        "customer_id",
        *[value(c) for c in DETAILS],
        F.when(F.col("known").isNull(), "new")
        .when(F.col("last").isNotNull() & changed, "changed")
        .otherwise("unchanged")
        .alias("change"),
    )
