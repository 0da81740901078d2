"""The customer-base extract: positional columns, declared schema, derived age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import CUSTOMER_BASE


def name_positional(raw: DataFrame, schema: StructType = CUSTOMER_BASE) -> DataFrame:
    """Give the first ``len(schema)`` columns the schema's names; drop the rest.

    Values are unchanged: no trimming, no case change, no type conversion.
    """
    if len(raw.columns) < len(schema.fields):
        raise ValueError(f"the extract has {len(raw.columns)} columns; the schema declares {len(schema.fields)}")
    return raw.select(*[F.col(c) for c in raw.columns[: len(schema.fields)]]).toDF(*schema.names)


def add_years(df: DataFrame, column: str, years: int, out: str) -> DataFrame:
    """``out = column + years``; NULL stays NULL and an overflow gives NULL."""
    return df.withColumn(out, F.try_add(F.col(column), F.lit(years)))


def conform(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit ``schema`` and those that break it.

    Columns are cast to the declared types (``try_cast``: a value that does
    not convert becomes NULL).  A row with NULL in a column the schema
    declares non-null goes to the second frame, with ``violations`` listing
    those columns.
    """
    typed = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    checked = typed.withColumn("violations", missing)
    good = checked.where(F.size("violations") == 0).drop("violations")
    bad = checked.where(F.size("violations") > 0)
    return good, bad


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate (e.g. ``'age > 30'``) is true."""
    return df.where(F.expr(predicate))
