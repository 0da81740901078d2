"""Row-level joins stay right and spread out when a few keys hold most rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tillroll.jobs import keyed, retail

# small enough for the test tables to count as large and skewed
LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_LIMITS}
    for k, v in LOW_LIMITS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_customers_and_products_are_split(skewed, duck_sf001):
    enriched = retail.purchases_enriched(skewed, tables_dir("sf0.01"))
    assert_same_rows(enriched, duck_sf001, retail.PURCHASES_ENRICHED_SQL)
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("skew=true") == 2


@pytest.mark.parametrize("job,sql", [
    (retail.purchases_with_customers, retail.PURCHASES_WITH_CUSTOMERS_SQL),
    (retail.products_sales_full_outer, retail.PRODUCTS_SALES_FULL_OUTER_SQL),
    (keyed.tag_notes_full_outer, keyed.TAG_NOTES_FULL_OUTER_SQL),
], ids=["customers", "products", "tags"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_joins_match_sql(skewed, duck_sf001, duck_odd, job, sql, folder):
    assert_same_rows(job(skewed, tables_dir(folder)), duck_sf001 if folder == "sf0.01" else duck_odd, sql)


def test_a_phone_number_that_many_customers_share_is_split(skewed, monkeypatch):
    from tillroll.operators import components

    # made-up customers: 20,000 share one number, the others come in pairs
    plans, keep = [], components.stored

    def watched(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return keep(df)

    monkeypatch.setattr(components, "stored", watched)
    rows = [(k, "hot") for k in range(20_000)] + [(k, f"n{k // 2}") for k in range(20_000, 26_000)]
    rows += [(19_999, "work"), (30_000, "work")]
    members = skewed.createDataFrame(rows, "customer long, phone string")
    found = components.min_label_components(members, "customer", "phone").collect()
    assert {r.customer: r.label for r in found} == {30_000: 0} | {
        k: 0 if k < 20_000 else k - k % 2 for k in range(26_000)
    }
    assert sum("skew=true" in plan for plan in plans) >= 2
