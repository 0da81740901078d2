"""Further retail queries (corrections, refunds, discounts, export drift, column profiles) against their SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tillroll.jobs import analytics, quality

CASES = [
    (analytics.sale_corrections_monthly, analytics.SALE_CORRECTIONS_MONTHLY_SQL),
    (analytics.refund_delay_by_type, analytics.REFUND_DELAY_BY_TYPE_SQL),
    (analytics.discounted_sales_by_product, analytics.DISCOUNTED_SALES_BY_PRODUCT_SQL),
    (quality.export_customer_drift, quality.EXPORT_CUSTOMER_DRIFT_SQL),
    (quality.customer_base_coverage, quality.CUSTOMER_BASE_COVERAGE_SQL),
    (quality.feed_column_profile, quality.FEED_COLUMN_PROFILE_SQL),
    (analytics.customer_refund_outliers, analytics.CUSTOMER_REFUND_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_sf001, duck_odd, job, sql, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(job(spark, tables_dir(folder)), con, sql)


def test_profile_of_a_table_without_rows(spark):
    from tillroll.plans.quality import column_profile

    got = column_profile(spark.createDataFrame([], "a long, b string"), "none").collect()
    assert sorted(map(tuple, got)) == [("none", c, 0, 0, 0, 0, None, None, 0) for c in "ab"]
