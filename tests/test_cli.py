"""The command-line runner."""

from __future__ import annotations

import os
import uuid

import pytest

from tests.compare import spark_rows
from tests.conftest import tables_dir
from tillroll.__main__ import main, resolve
from tillroll.jobs import retail
from tillroll.sources.feeds import FeedSet


def test_resolves_jobs_by_module_and_name():
    assert resolve("retail.sales_distribution") is retail.sales_distribution
    with pytest.raises(SystemExit):
        resolve("retail.no_such_job")
    with pytest.raises(SystemExit):
        resolve("sales_distribution")


def test_writes_the_result(spark, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    main(["keyed.tag_count", "--tables", tables_dir("odd"), "--out", out])
    written = sorted(spark_rows(spark.read.parquet(out)), key=str)
    assert written == sorted(spark_rows(FeedSet(spark, tables_dir("odd")).tag_tallies().groupBy("tag").count()), key=str)
