"""Consecutive positions (0, 1, 2, ...) in a total order, at any scale.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id()`` leaves gaps between partitions.  Here the
rows are range-partitioned on the order and sorted inside each partition;
the partitions are then contiguous, ascending slices of the order, so a
row's position is the number of rows in earlier partitions plus its place
in its own.  Only one small row per partition (its row count) is combined
across partitions.

Range boundaries come from sampling, so the partitioned rows are written
once to the checkpoint folder before they are counted: both uses then see
the same split, and the result does not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``: the number of rows before each row in ``order``.

    ``order`` must be total (no two rows equal in it) for the positions to be
    deterministic.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sliced = (
        df.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sliced = reliable_checkpoint(sliced)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sliced.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # one row per partition: a window over it is tiny whatever the data size
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    low_mask = (1 << _ROW_BITS) - 1
    placed = sliced.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    return placed.select(
        *[sliced[c] for c in df.columns],
        (offsets["_offset"] + F.col("_mid").bitwiseAND(F.lit(low_mask))).alias(position_col),
    )


def zip_rows(
    left: DataFrame,
    left_order: Sequence[Column | str],
    right: DataFrame,
    right_order: Sequence[Column | str],
    position_col: str = "position",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Both inputs must be equally long; a row without a partner raises an
    error when the result is computed rather than being dropped silently.
    Column names of the two sides must differ except for ``position_col``.
    """
    a = with_position(left, left_order, position_col)
    b = with_position(right, right_order, position_col)
    unmatched = F.col("_left_present").isNull() | F.col("_right_present").isNull()
    a_cols = [c for c in a.columns if c != position_col]
    b_cols = [c for c in b.columns if c != position_col]
    paired = a.withColumn("_left_present", F.lit(True)).join(
        b.withColumn("_right_present", F.lit(True)), on=position_col, how="full"
    )
    # a filter is never pruned, so every row passes the check when computed
    length_check = F.when(unmatched, F.raise_error(F.lit("zip_rows: the inputs differ in length"))).isNull()
    return paired.where(length_check).select(position_col, *a_cols, *b_cols)
