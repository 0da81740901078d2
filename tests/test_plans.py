"""Plan shapes and laws that row comparisons cannot see."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import tables_dir
from tillroll.jobs import analytics, customer_base, keyed, lines, quality, retail
from tillroll.operators.positions import with_position
from tillroll.operators.relational import drop_refunded
from tillroll.sources.feeds import FeedSet


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    retail.load_purchases, retail.sales_distribution, retail.top_customers_by_id, retail.unrefunded_total_2013,
    retail.repeat_customer_days, retail.repeat_product_customers, retail.consecutive_repeat_customers,
    retail.monthly_customer_rank, retail.purchases_enriched, retail.products_sales_full_outer,
    retail.unrefunded_purchases, keyed.tag_values_list, keyed.tag_notes_full_outer, keyed.sort_tag_pairs,
    lines.lines_by_prefix, lines.line_fields, lines.parse_export_lines, analytics.customer_lifetime_summary,
    analytics.monthly_net_revenue, analytics.daily_sales_by_type, analytics.top_products_per_year,
    analytics.sales_by_customer_segment, analytics.namesake_customers, analytics.approx_amount_quantiles_by_type,
    customer_base.profiles_older_than_30, quality.refund_reconciliation,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_rows_and_no_pairwise_joins(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.01")))
    for node in ("EvalPython", "InPandas", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (job.__name__, node)


def test_refund_removal_is_an_anti_join(spark):
    feeds = FeedSet(spark, tables_dir("sf0.01"))
    assert "LeftAnti" in plan_of(drop_refunded(feeds.sales(), feeds.refunds()))


def test_yearly_counts_sum_to_the_sales_and_come_in_order(spark):
    folder = tables_dir("sf0.01")
    rows = spark_rows(retail.yearly_sales_count(spark, folder))
    assert sum(r[1] for r in rows) == FeedSet(spark, folder).sales().count()
    years = [r[0] for r in rows]
    assert years == sorted(years, key=lambda y: (y is not None, y))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_do_not_depend_on_the_input_split(spark, parts):
    raw = FeedSet(spark, tables_dir("odd")).export_lines()
    want = {(r[0], r[1]): r[2] for r in spark_rows(lines.line_index(spark, tables_dir("odd")))}
    shuffled = raw.repartition(parts, F.rand(seed=parts))
    got = {(r[0], r[1]): r[3] for r in spark_rows(with_position(shuffled, ["file_name", "line_no"], "line_index"))}
    assert got == want
    assert sorted(got.values()) == list(range(len(got)))


def test_reports_can_read_a_published_sales_table(spark):
    folder = tables_dir("sf0.01")
    published = retail.current_purchases(spark, folder)
    from_feed = sorted(spark_rows(retail.sales_distribution(spark, folder)), key=str)
    spark.conf.set(FeedSet.SALES_TABLE_CONF, "retail.sales")
    try:
        df = retail.purchases_in_month(spark, folder)
        plan = plan_of(df)
        assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at" in plan
        assert "Window" not in plan
        from_table = sorted(spark_rows(retail.sales_distribution(spark, folder)), key=str)
    finally:
        spark.conf.unset(FeedSet.SALES_TABLE_CONF)
    assert from_table == from_feed
    assert published.count() == FeedSet(spark, folder).sales().count()


def test_zip_rows_pairs_equal_inputs_and_rejects_unequal_ones(spark):
    from tillroll.operators.positions import zip_rows

    # made-up ordered inputs
    left = spark.createDataFrame([(i, f"a{i}") for i in range(50)], "k int, a string")
    right = spark.createDataFrame([(i, f"b{49 - i}") for i in range(50)], "j int, b string")
    rows = spark_rows(zip_rows(left, ["k"], right, [F.col("j").desc()]))
    assert sorted(rows) == [(i, i, f"a{i}", 49 - i, f"b{i}") for i in range(50)]
    shorter = right.where("j < 49")
    with pytest.raises(Exception, match="differ in length"):
        zip_rows(left, ["k"], shorter, ["j"]).collect()


def test_sales_table_jobs_rebuild_from_the_feed_even_when_reading_the_table(spark):
    from tillroll.jobs import pipelines

    folder = tables_dir("odd")
    retail.current_purchases(spark, folder)
    spark.conf.set(FeedSet.SALES_TABLE_CONF, "retail.sales")
    try:
        again = retail.current_purchases(spark, folder).count()
        counts = dict(spark_rows(pipelines.retail_reports_run(spark, folder)))
    finally:
        spark.conf.unset(FeedSet.SALES_TABLE_CONF)
    assert again == FeedSet(spark, folder).sales().count()
    assert counts["yearly_sales"] == retail.yearly_sales_count(spark, folder).count()


@pytest.mark.parametrize("max_rank", [None, 1, 3])
def test_dense_rank_over_distinct_values_matches_a_plain_window(spark, max_rank):
    import random

    from pyspark.sql import Window

    from tillroll.operators.relational import dense_rank_desc

    # made-up counts with many ties, a NULL value and a NULL group
    rng = random.Random(max_rank or 0)
    rows = [(rng.choice(["a", "b", "c", None]), i, rng.choice([1, 2, 2, 3, 5, 5, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "grp string, id int, n int")
    plain = df.withColumn("rnk", F.dense_rank().over(Window.partitionBy("grp").orderBy(F.col("n").desc())))
    if max_rank is not None:
        plain = plain.where(F.col("rnk") <= max_rank)
    got = sorted(spark_rows(dense_rank_desc(df, ["grp"], "n", max_rank=max_rank)), key=str)
    assert got == sorted(spark_rows(plain), key=str)


def test_line_positions_shuffle_no_line_text(spark):
    for job in (lines.line_index, lines.line_lengths):
        assert "line#" not in plan_of(job(spark, tables_dir("odd"))), job.__name__


def test_sales_distribution_is_computed_once(spark):
    assert "Exchange" not in plan_of(retail.sales_distribution(spark, tables_dir("odd")))
