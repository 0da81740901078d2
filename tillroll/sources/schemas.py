"""Declared schemas of the raw feeds and of the typed tables built from them.

Raw feeds are read with these schemas rather than inferred ones, so a file
with a drifted type fails loudly at read time instead of silently changing a
report.  Typed tables use ``decimal(18,2)`` for money and ``timestamp_ntz``
for times, because the feeds carry wall-clock times with no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- raw feeds, as delivered -------------------------------------------------

RAW_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_type", StringType()),
    ("product_version", StringType()),
    ("price_text", StringType()),
)

RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_first_name", StringType()),
    ("customer_last_name", StringType()),
    ("phone_number", StringType()),
)

RAW_PURCHASES = _schema(
    ("transaction_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("sold_text", StringType()),
    ("amount_text", StringType()),
    ("quantity", IntegerType()),
    ("received_at", TimestampNTZType()),
)

RAW_REFUNDS = _schema(
    ("refund_id", LongType()),
    ("original_transaction_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("refunded_text", StringType()),
    ("refund_amount_text", StringType()),
    ("refund_quantity", IntegerType()),
    ("received_at", TimestampNTZType()),
)

RAW_CUSTOMER_BASE = _schema(
    ("_col0", StringType()),
    ("_col1", IntegerType()),
    ("_col2", StringType()),
    ("_col3", StringType()),
    ("_col4", StringType()),
)

RAW_TAG_TALLIES = _schema(("tag", StringType()), ("tally", IntegerType()))

RAW_TAG_NOTES = _schema(("tag", StringType()), ("note", StringType()))

RAW_EXPORT_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Field order of the headerless '|'-delimited sales and refund text exports,
# which carry no arrival time.
DELIMITED_SALES = _schema(*[(f.name, f.dataType) for f in RAW_PURCHASES.fields if f.name != "received_at"])
DELIMITED_REFUNDS = _schema(*[(f.name, f.dataType) for f in RAW_REFUNDS.fields if f.name != "received_at"])

# ---- typed tables -------------------------------------------------------------

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_type", StringType()),
    ("product_version", StringType()),
    ("product_price", MONEY),
)

CUSTOMERS = RAW_CUSTOMERS

SALES = _schema(
    ("transaction_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("sold_at", TimestampNTZType()),
    ("total_amount", MONEY),
    ("total_quantity", IntegerType()),
    ("received_at", TimestampNTZType()),
)

REFUNDS = _schema(
    ("refund_id", LongType()),
    ("original_transaction_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("refunded_at", TimestampNTZType()),
    ("refund_amount", MONEY),
    ("refund_quantity", IntegerType()),
    ("received_at", TimestampNTZType()),
)

# Names given to the positional columns of the customer-base extract, and the
# declared types of the result.  The declared record has four fields; any
# further column of the extract is outside it.
CUSTOMER_BASE = StructType(
    [
        StructField("customer_id", StringType(), False),
        StructField("age", IntegerType(), False),
        StructField("customer_segment", StringType(), False),
        StructField("customer_vintage_group", StringType(), False),
    ]
)

# Four-field customer export: id|first|last|phone.
EXPORT_RECORD = _schema(
    ("customer_id", LongType()),
    ("customer_first_name", StringType()),
    ("customer_last_name", StringType()),
    ("phone_number", StringType()),
)
