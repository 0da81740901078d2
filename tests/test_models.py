"""Identity clusters, refund propensity, value segments and the revenue forecast."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import spark_rows
from tests.conftest import tables_dir
from tillroll.plans import identity


def test_identity_links_on_built_rows(spark):
    # made-up customers and phone numbers
    rows = [
        (1, "ANA", "LUZ", "1-415-555-0101"),
        (2, " ana ", "luz", "(415) 777-0000"),  # same name, same area: linked to 1
        (3, "BO", "KIM", "4155550101"),  # same phone digits as 1
        (4, "ANA", "LUZ", "212 555 0101"),  # same name, other area: alone
        (5, None, "LUZ", None),  # nothing to link by
        (6, "", "KIM", "123"),  # too few digits, empty first name
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_first_name string, customer_last_name string, phone_number string")
    got = dict(spark_rows(identity.identity_clusters(df)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_components_settle_on_a_long_chain(spark):
    from tillroll.operators.components import min_label_components

    # made-up links: record i shares key i with record i + 1, so labels must
    # travel the whole chain; a second, separate pair and a loner ride along
    n = 1000
    links = [(i, f"k{i}") for i in range(n)] + [(i + 1, f"k{i}") for i in range(n)]
    links += [(5000, "x"), (5001, "x"), (6000, None)]
    df = spark.createDataFrame(links, "rec bigint, key string")
    got = dict(spark_rows(min_label_components(df, "rec", "key")))
    assert got == {i: 0 for i in range(n + 1)} | {5000: 5000, 5001: 5000, 6000: 6000}
