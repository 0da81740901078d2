"""Published results of several folders stay apart; text feeds give the same reports as stored tables."""

from __future__ import annotations

import glob
import os
import uuid

import pytest

from tests.compare import spark_rows
from tests.conftest import tables_dir
from tillroll.jobs import pipelines, retail
from tillroll.sources import sinks
from tillroll.sources.feeds import FeedSet
from tillroll.sources.text import read_records, write_records


def rows(df):
    return sorted(spark_rows(df), key=str)


def test_results_of_two_folders_stay_readable_side_by_side(spark):
    for job in (retail.yearly_sales_count, retail.current_purchases, pipelines.publish_purchases_by_month, pipelines.retail_reports_run):
        first = job(spark, tables_dir("odd"))
        before = rows(first)
        second = job(spark, tables_dir("sf0.001"))
        assert rows(first) == before != rows(second)
    assert sinks.table_source(spark, "retail.sales") == FeedSet(spark, tables_dir("sf0.001") + "/").source


def test_reports_refuse_the_sales_table_of_another_folder(spark):
    retail.current_purchases(spark, tables_dir("odd"))
    spark.conf.set(FeedSet.SALES_TABLE_CONF, "retail.sales")
    try:
        assert retail.repeat_customer_days(spark, tables_dir("odd")).count() == 1
        with pytest.raises(ValueError, match="was built from"):
            retail.repeat_customer_days(spark, tables_dir("sf0.001"))
    finally:
        spark.conf.unset(FeedSet.SALES_TABLE_CONF)


def test_publishing_never_drops_a_table_that_owns_its_files(spark):
    name = f"owned_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="owns its files"):
        sinks.publish_table(spark.range(5).toDF("id"), name, f"/tmp/{name}")
    assert spark.table(name).count() == 3


@pytest.mark.parametrize("block", ["128m", "200b"])
def test_records_with_line_breaks_are_read_in_blocks(spark, scratch, block):
    # made up for the test: values with quotes, separators, line ends and blanks, alone and combined
    values = ["plain", " outer ", 'a "quoted" one', '"', "x|y", "two\nlines", "\n", '\n"\n', "car\rriage\r\n", "\\", "é\n\nü|", None, "", "end\n"]
    data = [(k, values[k % len(values)], values[(k * 5 + k // 14) % len(values)]) for k in range(400)]
    schema = "n long, a string, b string"
    path = os.path.join(scratch, f"records-{uuid.uuid4().hex}")
    write_records(spark.createDataFrame(data, schema).coalesce(1), path)
    assert len(glob.glob(f"{path}/part-*")) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        declared = spark.createDataFrame([], schema).schema
        found = read_records(spark, path, declared).collect()
        assert spark.read.text(path).rdd.getNumPartitions() > (10 if block == "200b" else 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(n, a or None, b or None) for n, a, b in data]


def test_reports_on_text_feeds_equal_those_on_tables(spark, scratch):
    stored = FeedSet(spark, tables_dir("odd"))
    folder = os.path.join(scratch, f"text-{uuid.uuid4().hex}")
    for name, raw in (
        (FeedSet.PRODUCTS, stored.raw_products()),
        (FeedSet.CUSTOMERS, stored.raw_customers()),
        (FeedSet.PURCHASES, stored.raw_purchases()),
        (FeedSet.REFUNDS, stored.raw_refunds()),
    ):
        write_records(raw, f"{folder}/{name}.text")
    spark.conf.set(FeedSet.FORMAT_CONF, "text")
    try:
        found = [rows(job(spark, folder)) for job in (retail.top_customers_by_id, retail.unrefunded_total_2013, retail.unsold_products)]
    finally:
        spark.conf.unset(FeedSet.FORMAT_CONF)
    folder = tables_dir("odd")
    assert found == [rows(job(spark, folder)) for job in (retail.top_customers_by_id, retail.unrefunded_total_2013, retail.unsold_products)]


def test_folder_reports_stay_apart_and_rerun(spark, scratch):
    folders = {}
    for year, name in ((2013, "odd"), (2014, "sf0.001")):
        folders[year] = os.path.join(scratch, f"folder-{uuid.uuid4().hex}")
        feeds = FeedSet(spark, tables_dir(name))
        for feed, raw in (
            (FeedSet.PRODUCTS, feeds.raw_products()),
            (FeedSet.CUSTOMERS, feeds.raw_customers()),
            (FeedSet.PURCHASES, feeds.raw_purchases()),
            (FeedSet.REFUNDS, feeds.raw_refunds()),
        ):
            write_records(raw, f"{folders[year]}/{feed}.text")
    first = rows(pipelines.reports_by_feed_folder(spark, folders))
    assert len(first) == 10
    pipelines.publish_folder_reports(spark, folders[2014], "feeds_2014", 2014)
    assert rows(pipelines.folder_report_figures(spark, "feeds_2013")) == [r[1:] for r in first if r[0] == 2013]
    counts = {r[1]: r[2] for r in first if r[0] == 2013}
    assert counts["unsold_products"] == retail.unsold_products(spark, tables_dir("odd")).count()
