"""Relational building blocks shared by the reports.

The operators follow four rules that keep them fast on skewed data:
aggregate before joining on a hot key; when every row needs its dimension
row, write a plain join, whose hot keys adaptive execution splits; write "no match"
as a ``left_anti`` join (Catalyst keeps ``left join ... IS NULL`` as an outer
join); and rank the small table of distinct values rather than every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_refunded(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales that no refund row names, whatever the refund's amount or date.

    A refund with a NULL ``original_transaction_id`` names nothing.
    """
    named = refunds.select(F.col("original_transaction_id").alias("_refunded_id")).where(
        F.col("_refunded_id").isNotNull()
    )
    return sales.join(named, sales["transaction_id"] == named["_refunded_id"], "left_anti")


def keep_refunded(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales that at least one refund row names (the complement of ``drop_refunded``)."""
    named = refunds.select(F.col("original_transaction_id").alias("_refunded_id")).where(
        F.col("_refunded_id").isNotNull()
    )
    return sales.join(named, sales["transaction_id"] == named["_refunded_id"], "left_semi")


def refund_totals_per_sale(refunds: DataFrame) -> DataFrame:
    """Per refunded transaction: number of refunds and their summed amount.

    Refunds should already be collapsed to one row per ``refund_id``.
    """
    return (
        refunds.where(F.col("original_transaction_id").isNotNull())
        .groupBy(F.col("original_transaction_id").alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("refund_count"),
            F.sum("refund_amount").alias("refunded_amount"),
        )
    )


def groups_with_at_least(df: DataFrame, keys: Sequence[Column | str], min_count: int, count_col: str = "n") -> DataFrame:
    """``GROUP BY keys HAVING count(*) >= min_count``; NULL is a group value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= min_count)


def dense_rank_desc(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rnk",
    max_rank: int | None = None,
) -> DataFrame:
    """Add the dense rank of ``value_col`` (descending) within ``partition_cols``.

    Equal values share a rank and ranks have no gaps, so the rank of a value
    depends only on the distinct values of its partition.  The window runs
    over that small table of distinct values and the ranks are joined back,
    so one huge partition (a single month, a single year) never lands in one
    task.  ``max_rank`` keeps only rows ranked at or above it; the filter is
    applied to the distinct values before the join.
    """
    keys = [*partition_cols, value_col]
    order = Window.partitionBy(*partition_cols).orderBy(F.col(value_col).desc())
    ranks = df.select(*keys).distinct().withColumn(rank_col, F.dense_rank().over(order))
    if max_rank is not None:
        ranks = ranks.where(F.col(rank_col) <= max_rank)
    ranks = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in keys], rank_col)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return df.join(ranks, on=cond, how="inner").select(*df.columns, rank_col)


def nth_dense_rank_desc(
    df: DataFrame, partition_cols: Sequence[str], value_col: str, n: int, rank_col: str = "rnk"
) -> DataFrame:
    """Rows whose dense rank (descending ``value_col``) is exactly ``n``; may be none."""
    if n < 1:
        raise ValueError(f"rank must be at least 1, got {n}")
    ranked = dense_rank_desc(df, partition_cols, value_col, rank_col, max_rank=n)
    return ranked.where(F.col(rank_col) == n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a distributed top-k, never a full sort.

    ``order`` should end in a tie-break that makes it total, so the cut at
    ``k`` is deterministic.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    return df.orderBy(*order).limit(k)
