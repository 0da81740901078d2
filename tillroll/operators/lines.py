"""Operators over tables of text lines.

A line table has one row per line with columns that give file order (for the
export feed: ``file_name`` and ``line_no``).  Lengths count characters
(Unicode code points), never bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.positions import with_position
from tillroll.sources.text import split_fields


def index_lines(lines: DataFrame, order: Sequence[str], index_col: str = "line_index") -> DataFrame:
    """Every line with its 0-based position in file order."""
    return with_position(lines, order, index_col)


def line_lengths(lines: DataFrame, order: Sequence[str], line_col: str = "line") -> DataFrame:
    """Each line's position and length; lines are measured first, so no text is shuffled."""
    measured = lines.select(*order, F.char_length(line_col).alias("line_length"))
    return index_lines(measured, order).select("line_index", "line_length")


def lines_of_length(lines: DataFrame, order: Sequence[str], length: int, line_col: str = "line") -> DataFrame:
    """Lines of exactly ``length`` characters, with their position; only their text is shuffled."""
    matching = F.when(F.char_length(line_col) == length, F.col(line_col))
    indexed = index_lines(lines.select(*order, matching.alias(line_col)), order)
    return indexed.where(F.col(line_col).isNotNull()).select(line_col, "line_index")


def line_fields(lines: DataFrame, keys: Sequence[str], line_col: str = "line", sep: str = "|") -> DataFrame:
    """One row per ``sep``-separated field with its 0-based position; empty fields kept."""
    return lines.select(
        *keys, F.posexplode(split_fields(line_col, sep)).alias("field_pos", "field")
    ).withColumn("field_pos", F.col("field_pos").cast("int"))


def lines_by_prefix(lines: DataFrame, n: int, line_col: str = "line") -> DataFrame:
    """Lines grouped by their first ``n`` characters, with the sorted lines.

    Identical lines are counted on the map side first, so only distinct lines
    are shipped; the list of a prefix is rebuilt from (line, count) pairs.
    """
    prefix = F.substring(F.col(line_col), 1, n)
    counted = lines.groupBy(prefix.alias("prefix"), F.col(line_col).alias("_line")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = counted.groupBy("prefix").agg(
        F.sum("_n").alias("line_count"),
        F.array_sort(F.collect_list(F.struct(F.col("_line").alias("v"), F.col("_n").alias("n")))).alias("_pairs"),
    )
    lines_list = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return grouped.select("prefix", "line_count", lines_list.alias("lines"))


def total_line_length(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Characters over all lines, line ends excluded; 0 when there are no lines."""
    return lines.agg(F.coalesce(F.sum(F.char_length(line_col).cast("bigint")), F.lit(0).cast("bigint")).alias("total_chars"))
