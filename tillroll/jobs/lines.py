"""Entry points for the text-line operators over the customer export lines.

File order is ``file_name`` (code-point order), then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import lines as line_ops
from tillroll.operators.positions import zip_rows
from tillroll.session import output_path, stored
from tillroll.sources import schemas, sinks
from tillroll.sources.feeds import FeedSet
from tillroll.sources.text import parse_delimited_lines, render_lines

FILE_ORDER = ["file_name", "line_no"]
PREFIX_CHARS = 4
LINE_LENGTH = 37


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).export_lines()


def parse_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines parsed into the declared four-field customer record."""
    return parse_delimited_lines(
        _lines(spark, tables_dir), schemas.EXPORT_RECORD, keep=("file_name", "line_no")
    )


def line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.index_lines(_lines(spark, tables_dir).select(*FILE_ORDER), FILE_ORDER)


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.line_lengths(_lines(spark, tables_dir), FILE_ORDER)


def lines_of_length_37(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.lines_of_length(_lines(spark, tables_dir), FILE_ORDER, LINE_LENGTH)


def line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.line_fields(_lines(spark, tables_dir), FILE_ORDER)


def lines_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.lines_by_prefix(_lines(spark, tables_dir), PREFIX_CHARS)


def total_line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.total_line_length(_lines(spark, tables_dir))


def render_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as ``id|first|last|phone`` lines, also written as text files."""
    customers = FeedSet(spark, tables_dir).customers()
    rendered = stored(
        customers.select(
            "customer_id",
            render_lines(["customer_id", "customer_first_name", "customer_last_name", "phone_number"]),
        )
    )
    sinks.write_text(rendered, "line", output_path(spark, "customer_lines"))
    return rendered


def zip_line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line in file order paired with the line at the same place in sorted order.

    The right input is the same lines sorted by text (code-point order, ties by
    file order), so position ``i`` shows which line a sort would put there.
    """
    lines = _lines(spark, tables_dir)
    left = lines.select("file_name", "line_no", "line")
    right = lines.select(
        F.col("line").alias("sorted_line"),
        F.col("file_name").alias("sorted_file_name"),
        F.col("line_no").alias("sorted_line_no"),
    )
    paired = zip_rows(left, FILE_ORDER, right, ["sorted_line", "sorted_file_name", "sorted_line_no"])
    return paired.select("position", "file_name", "line_no", "line", "sorted_line")


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

_FIELDS = "string_split(line, '|')"

PARSE_EXPORT_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
       nullif(f[2], '') AS customer_first_name, nullif(f[3], '') AS customer_last_name,
       nullif(f[4], '') AS phone_number
FROM (SELECT file_name, line_no, {_FIELDS} AS f FROM export_lines WHERE line <> '')
"""

LINE_INDEX_SQL = """
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS line_index
FROM export_lines
"""

LINE_LENGTHS_SQL = """
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS line_index,
       length(line)::INTEGER AS line_length
FROM export_lines
"""

LINES_OF_LENGTH_37_SQL = """
SELECT line, line_index FROM (
  SELECT line, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS line_index FROM export_lines)
WHERE length(line) = 37
"""

LINE_FIELDS_SQL = f"""
SELECT file_name, line_no, CAST(pos AS INTEGER) AS field_pos, f[pos + 1] AS field
FROM (SELECT file_name, line_no, {_FIELDS} AS f FROM export_lines) t,
     unnest(range(len(t.f))) AS u(pos)
"""

LINES_BY_PREFIX_SQL = """
SELECT substring(line, 1, 4) AS prefix, count(*)::BIGINT AS line_count, list_sort(list(line)) AS lines
FROM export_lines GROUP BY 1
"""

TOTAL_LINE_LENGTH_SQL = "SELECT coalesce(sum(length(line)), 0)::BIGINT AS total_chars FROM export_lines"

RENDER_CUSTOMER_LINES_SQL = """
SELECT customer_id,
       coalesce(CAST(customer_id AS VARCHAR), '') || '|' || coalesce(nullif(customer_first_name, ''), '') || '|'
       || coalesce(nullif(customer_last_name, ''), '') || '|' || coalesce(phone_number, '') AS line
FROM shop_customers
"""

ZIP_LINE_PAIRS_SQL = """
SELECT a.pos AS position, a.file_name, a.line_no, a.line, b.line AS sorted_line
FROM (SELECT file_name, line_no, line, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS pos
      FROM export_lines) a
JOIN (SELECT line, (row_number() OVER (ORDER BY line, file_name, line_no) - 1)::BIGINT AS pos
      FROM export_lines) b ON a.pos = b.pos
"""
