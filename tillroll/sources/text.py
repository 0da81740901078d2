"""Delimited text: reading files, parsing line tables and rendering lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.session import stored

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def scan_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "|", header: bool = False
) -> DataFrame:
    """Read delimited text files with a declared schema.

    Bad fields become NULL, short rows are padded with NULL and extra fields
    are dropped (the reader's permissive mode).
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _record_options(sep: str) -> dict:
    """Text records that lose nothing: quotes doubled, blanks kept, line breaks allowed inside quotes."""
    return {
        "sep": sep,
        "lineSep": "\n",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }


def write_records(df: DataFrame, path: str, sep: str = "|") -> str:
    """Write rows as delimited text without a header into the new folder ``path``.

    NULL and empty text give an empty field.  Values are quoted only where they need it.
    """
    df.write.options(**_record_options(sep)).csv(path)
    return path


def _scanned_lines(spark: SparkSession, path: str, schema: str, *columns: str | Column) -> DataFrame:
    """Lines of text files with their file, block and an order inside the block; only a line feed ends one.

    Large files are read in blocks.  The scan is stored: two scans could cut the files differently.
    """
    return stored(
        spark.read.schema(schema)
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("file_block_start"),
            F.monotonically_increasing_id().alias("scan_order"),
            F.col("value").alias("line"),
            *columns,
        )
    )


def _whole_records(lines: DataFrame) -> DataFrame:
    """Lines joined where a quoted value spans several.

    A value's quotes come in pairs, so a line with an odd number of them opens or closes such a value.
    A line belongs to one if an odd number of these lines stand before it in its file.  They are counted
    in each block and over the blocks before it, so the blocks of a large file are handled side by side.
    """
    block = ["file_path", "file_block_start"]
    earlier_blocks = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier_lines = Window.partitionBy(*block).orderBy("scan_order").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("odd").alias("odds"))
    shifts = blocks.select(*block, F.coalesce(F.sum("odds").over(earlier_blocks), F.lit(0)).alias("shift"))
    counted = lines.join(shifts, block).withColumn(
        "before", F.col("shift") + F.coalesce(F.sum("odd").over(earlier_lines), F.lit(0))
    )
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    parts = F.sort_array(F.collect_list(F.struct("file_block_start", "scan_order", "line")))
    joined = (
        counted.where(~alone)
        .groupBy("file_path", F.floor(F.col("before") / 2))
        .agg(F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("line"))
    )
    return counted.where(alone).select("line").union(joined.select("line"))


def read_records(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Read what ``write_records`` wrote, with a declared schema; an empty field is NULL.

    Values may hold line breaks.  Files of any size are read by many tasks all the same.  Lines are
    shuffled only if some value does hold a line break.  Quotes may stand around a value, and doubled
    inside it, but nowhere else.
    """
    odd = ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("odd")
    lines = _scanned_lines(spark, path, "value string", odd)
    records = lines.select("line") if lines.where("odd = 1").isEmpty() else _whole_records(lines)
    options = {k: str(v) for k, v in _record_options(sep).items() if k != "lineSep"}
    fields = F.from_csv("line", schema.simpleString(), options).alias("fields")
    return records.where(F.col("line") != "").select(fields).select("fields.*")


def write_line_files(lines: DataFrame, path: str) -> str:
    """One text file per ``file_name``, its lines in ``line_no`` order, under the new folder ``path``.

    Each file lies in a folder that carries its name.
    """
    # a name that is never NULL lets the writer keep the order of the lines instead of sorting again
    named = lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "line_no", "line")
    ordered = named.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    ordered.select("line", "file_name").write.partitionBy("file_name").text(path)
    return path


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the files that ``write_line_files`` wrote.

    A line's number is its place in its block plus the lines of the blocks before it, so no text is
    shuffled.
    """
    block = ["file_path", "file_block_start"]
    scanned = _scanned_lines(spark, path, "value string, file_name string", "file_name")
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = scanned.groupBy(*block).agg(F.min("scan_order").alias("first"), F.count(F.lit(1)).alias("lines"))
    shifts = blocks.select(*block, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return scanned.join(shifts, block).select(
        "file_name", (F.col("scan_order") + F.col("shift")).alias("line_no"), "line"
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, with its file.

    ``file_path`` and ``file_block_start`` come from the scan's metadata and
    ``scan_order`` grows with the line's place inside its split, so the three
    give the file order (see ``operators.positions``).  Spark sizes the splits
    (``spark.sql.files.maxPartitionBytes``), so large files are read in
    parallel.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line"),
    )


def split_fields(line: Column | str, sep: str = "|") -> Column:
    """Split on every literal ``sep``; empty fields, leading and trailing, stay."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def parse_delimited_lines(
    lines: DataFrame, schema: StructType, line_col: str = "line", sep: str = "|", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse a table of text lines into the fields of a declared schema.

    Field ``i`` of the line feeds column ``i`` of ``schema``: integer columns
    take the field only when it is an optional sign and digits (else NULL),
    other columns take the text unchanged, and an empty or missing field is
    NULL.  Fields beyond the schema are dropped.  Empty lines give no row.
    """
    fields = split_fields(line_col, sep)
    parsed = lines.where(F.col(line_col) != "").select(*keep, fields.alias("_fields"))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_fields"), i)
        present = raw.isNotNull() & (raw != "")
        if isinstance(field.dataType, LongType):
            value = F.when(present & raw.rlike(INTEGER_TEXT), raw.try_cast(LongType()))
        else:
            value = F.when(present, raw.try_cast(field.dataType))
        cols.append(value.alias(field.name))
    return parsed.select(*keep, *cols)


def render_lines(columns: list[str], sep: str = "|", line_col: str = "line") -> Column:
    """Join ``columns`` by ``sep`` into one text line; NULL gives an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts).alias(line_col)
