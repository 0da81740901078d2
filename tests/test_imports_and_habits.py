"""Text imports, customer list, month close, cohorts, baskets and returning customers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from tests.conftest import tables_dir
from tillroll.jobs import imports
from tillroll.plans.customer_list import refresh_customers, split_usable
from tillroll.sources import schemas
from tillroll.sources.feeds import FeedSet
from tillroll.sources.text import read_line_files, read_records, write_line_files, write_records


def test_records_survive_text_files(spark, scratch):
    # made-up names with everything that delimited text could damage
    names = [' a "b" ', '"', "x|y", "back\\slash\\", "two\nlines", "cr\r\nlf", "end\r", "#", "\\N", "'", "é ß", None, " "]
    rows = [(k, name, "t", "v", name) for k, name in enumerate(names)]
    table = spark.createDataFrame(rows, schemas.RAW_PRODUCTS)
    back = read_records(spark, write_records(table, os.path.join(scratch, "records")), schemas.RAW_PRODUCTS)
    assert sorted(map(tuple, back.collect())) == rows


def test_times_survive_text_files(spark, scratch):
    sale = (1, None, 2, "01/02/2013 10:11:12", "$5", 1, dt.datetime(2013, 3, 10, 2, 30, 0, 123456))
    table = spark.createDataFrame([sale], schemas.RAW_PURCHASES)
    back = read_records(spark, write_records(table, os.path.join(scratch, "times")), schemas.RAW_PURCHASES)
    assert [tuple(r) for r in back.collect()] == [sale]


def test_lines_are_numbered_whatever_the_split(spark, scratch):
    rows = [(name, n, "" if n % 5 == 0 else f" {name} {n}\r") for name in ("a=b.txt", "2013", "ü c") for n in range(1, 400)]
    lines = spark.createDataFrame(rows, schemas.RAW_EXPORT_LINES).repartition(7)
    path = write_line_files(lines, os.path.join(scratch, "line-files"))
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == 3
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("500b", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert sorted(map(tuple, read_line_files(spark, path).collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_refreshing_twice_changes_nothing(spark):
    feeds = FeedSet(spark, tables_dir("odd"))
    records, _ = split_usable(feeds.export_lines())
    once = refresh_customers(feeds.customers(), records)
    assert refresh_customers(once.drop("change"), records).where("change != 'unchanged'").count() == 0


def test_a_month_close_is_never_overwritten(spark):
    feed = FeedSet(spark, tables_dir("odd")).raw_purchases()
    first = imports.record_month_close(spark, feed, "month_close_once").collect()
    with pytest.raises(AnalysisException):
        imports.record_month_close(spark, feed.limit(0), "month_close_once")
    assert spark.table("retail.month_close_once").collect() == first


def test_late_rows_leave_closed_months_alone(spark):
    sale = (1, 1, 1, "01/31/2013 10:00:00")
    rows = [
        (*sale, "$5", 1, dt.datetime(2013, 1, 31, 10)),
        (*sale, "$5", 1, dt.datetime(2013, 1, 31, 10)),
        (*sale, "$7", 2, dt.datetime(2013, 2, 1)),
    ]
    got = imports.month_close(spark.createDataFrame(rows, schemas.RAW_PURCHASES)).collect()
    assert [tuple(map(int, r)) for r in got] == [(2013, 1, 1, 5, 1, 7)]
