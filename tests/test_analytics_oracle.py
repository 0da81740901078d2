"""Analytics, customer-base, quality and pipeline jobs against their SQL statements."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import tables_dir
from tillroll.jobs import analytics, customer_base, pipelines, quality, retail

CASES = [
    (analytics.customer_lifetime_summary, analytics.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (analytics.monthly_net_revenue, analytics.MONTHLY_NET_REVENUE_SQL),
    (analytics.product_refund_rates, analytics.PRODUCT_REFUND_RATES_SQL),
    (analytics.daily_sales_by_type, analytics.DAILY_SALES_BY_TYPE_SQL),
    (analytics.top_products_per_year, analytics.YEARLY_TOP_PRODUCTS_SQL),
    (analytics.sales_by_customer_segment, analytics.SALES_BY_CUSTOMER_SEGMENT_SQL),
    (analytics.segment_age_summary, analytics.SEGMENT_AGE_SUMMARY_SQL),
    (analytics.namesake_customers, analytics.NAMESAKE_CUSTOMERS_SQL),
    (analytics.late_purchase_arrivals, analytics.LATE_PURCHASE_ARRIVALS_SQL),
    (customer_base.customer_base_etl, customer_base.CUSTOMER_BASE_ETL_SQL),
    (customer_base.conform_customer_base, customer_base.CONFORM_CUSTOMER_BASE_SQL),
    (customer_base.profiles_older_than_30, customer_base.PROFILES_OLDER_THAN_30_SQL),
    (quality.validate_purchases, quality.VALIDATE_PURCHASES_SQL),
    (quality.refund_reconciliation, quality.REFUND_RECONCILIATION_SQL),
    (pipelines.publish_purchases_by_month, pipelines.PUBLISH_PURCHASES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_sf001, duck_odd, job, sql, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(job(spark, tables_dir(folder)), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customer_estimate_within_five_percent(spark, duck_sf001, duck_odd, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    exact = {(r[0], r[1]): r[2] for r in duck_rows(con, analytics.DISTINCT_CUSTOMERS_MONTHLY_EXACT_SQL)}
    got = {(r[0], r[1]): r[2] for r in spark_rows(analytics.approx_distinct_customers_monthly(spark, tables_dir(folder)))}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_are_close_in_rank(spark, duck_sf001, duck_odd, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    ranks: dict = {}
    for t, amount, rnk, n in duck_rows(con, analytics.AMOUNT_RANKS_BY_TYPE_SQL):
        ranks.setdefault(t, {"n": n, "amounts": {}})["amounts"].setdefault(amount, []).append(rnk)
    got = spark_rows(analytics.approx_amount_quantiles_by_type(spark, tables_dir(folder)))
    assert {r[0] for r in got} == set(ranks)
    for t, med, p90 in got:
        info = ranks[t]
        n = info["n"]
        for value, q in ((med, 0.5), (p90, 0.9)):
            assert value in info["amounts"], (t, value)
            best = min(abs(r - q * n) for r in info["amounts"][value])
            assert best <= 0.01 * n + 1, (t, q, value, best, n)


def test_sample_is_a_subset_of_the_right_size(spark):
    folder = tables_dir("sf0.01")
    sample = spark_rows(analytics.sample_purchases(spark, folder))
    current = set(spark_rows(retail.current_purchases(spark, folder)))
    n = len(current)
    assert len({r[0] for r in sample}) == len(sample)
    assert set(sample) <= current
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_reports_run_counts_match_the_reports_and_rerun(spark):
    folder = tables_dir("sf0.01")
    first = dict(spark_rows(pipelines.retail_reports_run(spark, folder)))
    second = dict(spark_rows(pipelines.retail_reports_run(spark, folder)))
    assert first == second
    assert first["sales_distribution"] == retail.sales_distribution(spark, folder).count()
    assert first["top_customers"] == retail.top_customers_by_name(spark, folder).count()
    assert first["second_ranked_customers"] == retail.second_ranked_customers_may_2013(spark, folder).count()
    assert first["unsold_products"] == retail.unsold_products(spark, folder).count()
    assert first["yearly_sales"] == retail.yearly_sales_count(spark, folder).count()


def test_quarantine_holds_the_rows_that_break_the_schema(spark):
    from tillroll.session import output_path

    folder = tables_dir("odd")
    kept = customer_base.conform_customer_base(spark, folder).count()
    held = spark.read.parquet(output_path(spark, "customer_base_quarantine"))
    total = spark.read.parquet(f"{folder}/customer_base_raw.parquet").count()
    assert kept + held.count() == total
    assert held.where("size(violations) = 0").count() == 0


def test_validation_tables_split_the_feed_and_rerun(spark):
    folder = tables_dir("odd")
    first = quality.validate_purchases(spark, folder).count()
    second = quality.validate_purchases(spark, folder).count()
    total = spark.read.parquet(f"{folder}/purchases.parquet").count()
    assert first == second == total
    clean = spark.table("retail.purchases_clean")
    held = spark.table("retail.purchases_quarantine")
    assert clean.count() + held.count() == total
    assert clean.where("reason IS NOT NULL").count() == 0
    assert held.where("reason IS NULL").count() == 0
