"""Round trips through the sources and sinks."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import tables_dir
from tillroll.jobs import lines
from tillroll.operators.positions import with_position
from tillroll.session import output_path
from tillroll.sources import sinks
from tillroll.sources.feeds import FeedSet
from tillroll.sources.text import scan_text_lines


def test_text_lines_come_back_in_file_order(spark, scratch):
    folder = os.path.join(scratch, f"text-{uuid.uuid4().hex}")
    os.makedirs(folder)
    expected = {}
    # made-up export text, written in three files
    for f in range(3):
        text = [f"file{f}|line{i}|" + "x" * (i % 7) for i in range(500)]
        expected[f"part{f}.txt"] = text
        with open(os.path.join(folder, f"part{f}.txt"), "w") as fh:
            fh.write("\n".join(text) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = scan_text_lines(spark, folder)
        placed = with_position(scanned, ["file_path", "file_block_start", "scan_order"], "pos")
        rows = spark_rows(placed.select("file_path", "line", "pos"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows.sort(key=lambda r: r[2])
    got = [r[1] for r in rows]
    want = [line for name in sorted(expected) for line in expected[name]]
    assert got == want


def test_rendered_lines_round_trip(spark):
    folder = tables_dir("odd")
    rendered = spark_rows(lines.render_customer_lines(spark, folder).select("line"))
    written = spark_rows(spark.read.text(output_path(spark, "customer_lines")))
    assert sorted(rendered) == sorted(written)


def test_create_table_refuses_to_replace(spark, scratch):
    name = f"create_once_{uuid.uuid4().hex[:8]}"
    df = FeedSet(spark, tables_dir("odd")).products()
    path = os.path.join(scratch, name)
    sinks.create_table(df, name, path)
    assert spark.table(name).count() == df.count()
    with pytest.raises(AnalysisException):
        sinks.create_table(df, name, path)


def test_csv_keeps_trailing_blanks(spark, scratch):
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    df = FeedSet(spark, tables_dir("odd")).products().select("product_id", "product_name")
    sinks.write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = sinks.read_csv(spark, path, "product_id bigint, product_name string")
    assert sorted(spark_rows(back)) == sorted(spark_rows(df))


def test_orc_round_trip_keeps_rows(spark, scratch):
    path = os.path.join(scratch, f"orc-{uuid.uuid4().hex}")
    df = FeedSet(spark, tables_dir("odd")).customer_base()
    sinks.write_orc(df, path)
    assert sorted(spark_rows(sinks.read_orc(spark, path)), key=str) == sorted(spark_rows(df), key=str)


def test_published_table_is_partitioned_and_replaced(spark, scratch):
    name = f"partitioned_{uuid.uuid4().hex[:8]}"
    path = os.path.join(scratch, name)
    df = FeedSet(spark, tables_dir("odd")).sales().withColumn("sale_year", F.year("sold_at"))
    sinks.publish_table(df, name, path, ["sale_year"])
    sinks.publish_table(df, name, path, ["sale_year"])
    assert spark.table(name).count() == df.count()
    versions = [os.path.join(path, d) for d in os.listdir(path)]
    assert len(versions) == 2
    assert all(any(d.startswith("sale_year=") for d in os.listdir(v)) for v in versions)
