"""Reports over a small hand-checked fixture read from '|'-delimited text,
and the parsers' edge cases."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from tests.compare import spark_rows
from tillroll.functions.parsing import parse_money, parse_sale_time
from tillroll.sources import schemas
from tillroll.sources.feeds import read_delimited_feeds
from tillroll.sources.text import scan_delimited

# Made-up shop data for the test: an unsold product (4), namesakes (11, 12), a
# customer with no sales (14), a sale with unknown keys (110), month and year
# edges (108-111), a next-year refund (500), a partial refund (501), a sale
# refunded twice (502, 503), an orphan refund (504) and a refund with no sale id.
FIXTURE = {
    "products": """1|Kettle |K1|Rev A|$40
2|Toaster |K1|Rev B|$25
3|Lamp |H2|Rev A|$1200
4|Child's desk |H2|Rev C|$90""",
    "customers": """10|ALDER|NORTH|15550100001
11|BIRCH|SOUTH|15550100002
12|BIRCH|SOUTH|15550100003
13|CEDAR|EAST|
14|DOGWOOD|WEST|05550100005""",
    "sales": """100|10|1|05/02/2013 09:00:05|$40|1
101|10|1|05/02/2013 09:00:45|$40|1
102|10|2|05/03/2013 10:00:00|$25|1
103|10|3|05/03/2013 11:00:00|1200|1
104|11|1|05/10/2013 08:00:00|$40|1
105|11|2|05/10/2013 09:00:00|$50|2
106|11|1|05/10/2013 10:00:00|$40|1
107|12|2|05/20/2013 12:00:00|$25|1
108|12|3|05/31/2013 23:59:59|$1200|1
109|13|2|06/01/2013 00:00:00|$25|1
110|99|9|12/31/2013 23:59:59|$10|1
111|13|1|01/01/2014 00:00:00|$40|1
112|13|2|01/01/2014 08:00:00|$25|1""",
    "refunds": """500|103|10|3|02/01/2014 10:00:00|1200|1
501|105|11|2|05/11/2013 10:00:00|$25|1
502|109|13|2|06/02/2013 10:00:00|$10|1
503|109|13|2|06/03/2013 10:00:00|$15|1
504|999|10|1|07/01/2013 10:00:00|$40|1
505||10|1|07/02/2013 10:00:00|$40|1""",
}


@pytest.fixture(scope="module")
def shop(spark, scratch):
    folder = os.path.join(scratch, "fixture-text")
    os.makedirs(folder, exist_ok=True)
    paths = {}
    for name, text in FIXTURE.items():
        path = os.path.join(folder, f"{name}.txt")
        with open(path, "w") as fh:
            fh.write(text)  # no final newline, as exports often have
        paths[name] = path
    return read_delimited_feeds(spark, paths)


def test_money_parser(spark):
    # made-up amounts, junk included on purpose
    values = ["$12", "12", "$1,250.50", "-$5", "$1.005", " $18.99 ", "n/a", "", "$", "12,99", "USD 40", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    d = decimal.Decimal
    assert got == [d("12.00"), d("12.00"), d("1250.50"), d("-5.00"), d("1.01"), d("18.99")] + [None] * 6


def test_sale_time_parser(spark):
    # made-up sale times, impossible dates and other layouts included on purpose
    values = [
        "03/09/2021 10:20:45",
        "03/09/21 10:20:45",
        "03/09/97 10:20:45",
        " 05/31/2013 23:59:59 ",
        "02/30/2021 00:00:00",
        "13/45/2013 10:00:00",
        "2015-11-21T17:16:30",
        "unknown",
        "",
        "03/09/2021 10:20:60",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_sale_time("t")).collect()]
    t = dt.datetime
    assert got == [t(2021, 3, 9, 10, 20, 45), t(2021, 3, 9, 10, 20, 45), t(2097, 3, 9, 10, 20, 45),
                   t(2013, 5, 31, 23, 59, 59)] + [None] * 7


def test_delimited_scan_pads_drops_and_nulls(spark, scratch):
    path = os.path.join(scratch, "scan-edge.txt")
    # made-up export records: a short one, a long one and a non-numeric id
    with open(path, "w") as fh:
        fh.write("1|ANA\n2|BO|KIM|155|extra\nX3|CY|DU|177\n")
    rows = sorted(spark_rows(scan_delimited(spark, path, schemas.RAW_CUSTOMERS)), key=lambda r: str(r))
    assert rows == sorted([(1, "ANA", None, None), (2, "BO", "KIM", "155"), (None, "CY", "DU", "177")], key=lambda r: str(r))


def test_published_reports_from_text_feeds(spark, shop, scratch):
    from tillroll.jobs.pipelines import publish_retail_reports

    out = os.path.join(scratch, "fixture-reports")
    args = (spark, shop["products"], shop["customers"], shop["sales"], shop["refunds"], "fixture_shop", out)
    counts = dict(spark_rows(publish_retail_reports(*args, year=2013, month=5, rank=2, top=3)))
    assert counts == {
        "sales_distribution": 5,
        "top_customers": 3,
        "second_ranked_customers": 2,
        "unsold_products": 1,
        "yearly_sales": 2,
    }
    assert dict(spark_rows(publish_retail_reports(*args, year=2013, month=5, rank=2, top=3))) == counts
