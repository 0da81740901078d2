"""Key/value operators over two-column tables.

Keys compare exactly (case and blanks matter) and a NULL key is a group of
its own.  Every reduction runs as a partial (map-side) aggregate, so a key
that holds a third of all rows costs one partial row per task, not a hot
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def count_by_key(df: DataFrame, key: str, out: str = "pair_count") -> DataFrame:
    """Rows per key, repeated rows and NULL values included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sum of non-NULL values per key, as a 64-bit integer; NULL if none."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def max_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.max(value).alias(out))


def min_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(value).alias(out))


def values_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Each key with all of its non-NULL values, ascending, repeats kept.

    Rows are first counted per (key, value), which the map side does before
    the shuffle, so a hot key ships one row per distinct value instead of one
    per occurrence.  The list is rebuilt from (value, count) pairs when the
    output row is formed.  A key whose values are all NULL gets an empty list.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        ).alias("_pairs")
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return pairs.select(key, expanded.alias(out))


def lookup_key(df: DataFrame, key: str, value: str, wanted: str) -> DataFrame:
    """Every value stored for one key, duplicates kept."""
    return df.where(F.col(key) == F.lit(wanted)).select(value)


def full_outer_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` with one merged key column.

    Written as a left outer join plus the right rows whose key the left side
    never has, because hot keys of a full outer join can be neither broadcast
    nor split.  The anti join only ships the distinct left keys.  NULL keys never match.
    """
    matched = left.join(right, key, "left")
    r = right.withColumnRenamed(key, "_rkey")
    left_keys = left.select(F.col(key).alias("_lkey")).where(F.col("_lkey").isNotNull()).distinct()
    unmatched = r.join(left_keys, r["_rkey"] == left_keys["_lkey"], "left_anti").withColumnRenamed("_rkey", key)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def sort_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """All pairs sorted by key, then value, NULLs first, code-point order.

    A hidden scan-order column ends the sort key, so the range partitioner
    can split a run of identical hot pairs over several tasks; it is dropped
    from the result.
    """
    return (
        df.select(key, value, F.monotonically_increasing_id().alias("_tie"))
        .orderBy(F.col(key).asc_nulls_first(), F.col(value).asc_nulls_first(), F.col("_tie"))
        .drop("_tie")
    )


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Rows and value subtotal per physical partition: a skew report."""
    return (
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col(value).cast("bigint")).alias("value_total"),
        )
    )
