"""Streaming jobs: fed in several files, stopped halfway and resumed."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import duckdb
import pytest

from tillroll.streaming.keyed_table import KeyedTable

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tillroll.jobs import streams as stream_jobs
from tillroll.streaming import feeds as streams

PARTS = 4


def split_feed(folder: str, table: str, out: str, parts: int = PARTS) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival (received_at) order."""
    os.makedirs(out, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(folder, f"{table}.parquet")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    step = -(-n // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"{table}-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (ORDER BY received_at) - 1 AS rn "
            f"FROM read_parquet('{src}')) WHERE rn >= {i * step} AND rn < {(i + 1) * step}) TO '{path}' (FORMAT PARQUET)"
        )
        paths.append(path)
    return paths


def feed_in(paths: list[str], into: str) -> None:
    os.makedirs(into, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(into, os.path.basename(p)))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_ingest_resumes_and_equals_current_sales(spark, duck_odd, duck_sf001, work, folder_name):
    con = duck_odd if folder_name == "odd" else duck_sf001
    parts = split_feed(tables_dir(folder_name), "purchases", os.path.join(work, "parts"))
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    feed_in(parts[:2], source)
    streams.ingest_purchases(spark, source, state, files_per_batch=1)
    feed_in(parts[2:], source)
    result = streams.ingest_purchases(spark, source, state, files_per_batch=1)
    assert_same_rows(result, con, stream_jobs.STREAM_INGEST_PURCHASES_SQL)
    again = streams.ingest_purchases(spark, source, state, files_per_batch=1)
    assert_same_rows(again, con, stream_jobs.STREAM_INGEST_PURCHASES_SQL)


def test_daily_sales_resume(spark, duck_odd, work):
    parts = split_feed(tables_dir("odd"), "purchases", os.path.join(work, "parts"))
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    feed_in(parts[:1], source)
    streams.daily_sales_stream(spark, source, state, files_per_batch=1)
    feed_in(parts[1:], source)
    result = streams.daily_sales_stream(spark, source, state, files_per_batch=1)
    assert_same_rows(result, duck_odd, stream_jobs.STREAM_DAILY_SALES_SQL)


def test_refunds_matched_whichever_arrives_first(spark, duck_odd, work):
    sale_parts = split_feed(tables_dir("odd"), "purchases", os.path.join(work, "sale_parts"))
    refund_parts = split_feed(tables_dir("odd"), "refund_requests", os.path.join(work, "refund_parts"))
    sales_src, refunds_src = os.path.join(work, "sales"), os.path.join(work, "refunds")
    state = os.path.join(work, "state")
    # refunds first, sales later, so many refunds wait for their sale
    feed_in(refund_parts, refunds_src)
    feed_in(sale_parts[:1], sales_src)
    streams.refund_matching_stream(spark, sales_src, refunds_src, state, files_per_batch=1)
    feed_in(sale_parts[1:], sales_src)
    result = streams.refund_matching_stream(spark, sales_src, refunds_src, state, files_per_batch=1)
    assert_same_rows(result, duck_odd, stream_jobs.STREAM_REFUND_MATCHING_SQL)


def test_late_alerts_resume_without_repeats(spark, duck_odd, work):
    parts = split_feed(tables_dir("odd"), "purchases", os.path.join(work, "parts"))
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    feed_in(parts[:2], source)
    streams.late_purchase_alerts(spark, source, state, files_per_batch=1)
    feed_in(parts[2:], source)
    result = streams.late_purchase_alerts(spark, source, state, files_per_batch=1)
    assert_same_rows(result, duck_odd, stream_jobs.STREAM_LATE_PURCHASES_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (stream_jobs.stream_ingest_purchases, stream_jobs.STREAM_INGEST_PURCHASES_SQL),
        (stream_jobs.stream_daily_sales, stream_jobs.STREAM_DAILY_SALES_SQL),
        (stream_jobs.stream_refund_matching, stream_jobs.STREAM_REFUND_MATCHING_SQL),
        (stream_jobs.stream_late_purchases, stream_jobs.STREAM_LATE_PURCHASES_SQL),
        (stream_jobs.sale_version_history, stream_jobs.SALE_VERSION_HISTORY_SQL),
    ],
    ids=["ingest", "daily", "matching", "late", "history"],
)
def test_stream_jobs_over_stored_feeds(spark, duck_sf001, job, sql):
    assert_same_rows(job(spark, tables_dir("sf0.01")), duck_sf001, sql)


def test_upsert_reads_only_touched_blocks(spark, work):
    from pyspark.sql import functions as F

    from tillroll.sources.feeds import FeedSet
    from tillroll.streaming.keyed_table import BLOCK, KeyedTable

    table = KeyedTable(spark, os.path.join(work, "sales"), "transaction_id", "received_at", block_bits=10)
    purchases = FeedSet(spark, tables_dir("odd")).purchases()
    table.upsert(purchases, 0)
    touched = purchases.limit(5).select(F.shiftright("transaction_id", 10).alias(BLOCK)).distinct()
    plan = table.stored(touched)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_block#\d+ >= \d+", plan), plan
    assert table.read(purchases.schema).count() == purchases.select("transaction_id").distinct().count()


def test_late_rows_do_not_widen_the_scan(spark, work):
    from tillroll.streaming.keyed_table import BLOCK, KeyedTable

    table = KeyedTable(spark, os.path.join(work, "late"), "id", "version", block_bits=4)
    table.upsert(spark.range(40 * 16).selectExpr("id", "1 AS version"), 0)
    touched = spark.createDataFrame([(0,), (20,), (39,), (None,)], f"{BLOCK} long")
    rows = table.stored(touched)
    assert sorted(r.id // 16 for r in rows.collect()) == [0] * 16 + [20] * 16 + [39] * 16
    assert {f.split(f"{BLOCK}=")[1].split("/")[0] for f in rows.inputFiles()} >= {"0", "20", "39"}
    pruned = rows._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"_block#\d+L? < 1\b.*_block#\d+L? > 19\b", pruned), pruned


def test_sale_history_grows_by_batches_in_any_order(spark, duck_odd, work):
    parts = split_feed(tables_dir("odd"), "purchases", os.path.join(work, "parts"))
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    feed_in(parts[1:], source)
    streams.record_sale_history(spark, source, state, files_per_batch=1)
    feed_in(parts[:1], source)
    history = streams.record_sale_history(spark, source, state, files_per_batch=1)
    assert_same_rows(history, duck_odd, stream_jobs.SALE_VERSION_HISTORY_SQL)
    current = stream_jobs.STREAM_INGEST_PURCHASES_SQL
    assert_same_rows(streams.sales_as_of(history, "9999-01-01 00:00:00"), duck_odd, current)
    then = "2014-06-01 00:00:00"
    stood = current.replace("QUALIFY", f"WHERE received_at <= TIMESTAMP '{then}' QUALIFY")
    assert_same_rows(streams.sales_as_of(history, then), duck_odd, stood)


def test_sales_table_takes_in_new_files_only(spark, duck_odd, work):
    from tillroll.jobs import retail

    parts = split_feed(tables_dir("odd"), "purchases", os.path.join(work, "parts"))
    source = os.path.join(work, "purchases.parquet")
    feed_in(parts[1:], source)
    retail.current_purchases(spark, work)
    feed_in(parts[:1], source)
    assert_same_rows(retail.current_purchases(spark, work), duck_odd, stream_jobs.STREAM_INGEST_PURCHASES_SQL)
    assert_same_rows(spark.table("retail.sales").drop("_block"), duck_odd, stream_jobs.STREAM_INGEST_PURCHASES_SQL)


def test_late_alerts_do_not_depend_on_arrival_order(spark, scratch):
    # made-up sales, each received two days late and once more as a copy; the newest file is read first
    import datetime as dt
    import os
    import time

    source = f"{scratch}/late-feed"
    schema = "transaction_id bigint, customer_id bigint, product_id bigint, sold_text string, amount_text string, quantity int, received_at timestamp_ntz"
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    for month in (6, 4, 3):
        received = dt.datetime(2014, month, 11, 2, 30)
        rows = [(month, 1, 1, f"{month:02d}/09/2014 02:30:00", "$1", 1, received)] * 2
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)  # file times order the stream
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        state = f"{scratch}/late-state-{os.getpid()}"
        alerts = streams.late_purchase_alerts(spark, source, state, files_per_batch=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", session_zone)
    assert sorted((r.transaction_id, r.delay_seconds) for r in alerts) == [(3, 172800), (4, 172800), (6, 172800)]


def test_first_write_that_failed_does_not_block_a_rerun(spark, scratch):
    import os

    table = KeyedTable(spark, f"{scratch}/failed-first", "id", "version")
    os.makedirs(f"{table.path}/_temporary")  # what a stopped first write leaves
    assert table.read("id bigint, version bigint").count() == 0
    table.upsert(spark.createDataFrame([(1, 1), (1, 2)], "id bigint, version bigint"), 0)
    assert [tuple(r) for r in table.read("id bigint, version bigint").collect()] == [(1, 2)]
