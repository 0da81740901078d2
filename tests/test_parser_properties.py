"""The text parsers against plain-Python readings of the same rules, on random text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.parsing import parse_money, parse_sale_time

MONEY = re.compile(r"-?\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?")
TIME = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def money_by_hand(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not MONEY.fullmatch(t):
        return None
    value = decimal.Decimal(t.replace("$", "").replace(",", "")).quantize(
        decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP
    )
    return value if abs(value) < decimal.Decimal("1e16") else None


def time_by_hand(text):
    if text is None:
        return None
    m = TIME.fullmatch(text.strip(" "))
    if not m:
        return None
    mo, d, y, h, mi, s = m.groups()
    year = int(y) + (2000 if len(y) == 2 else 0)
    try:
        return dt.datetime(year, int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789$,.- ", max_size=14),
    st.builds(
        lambda sign, dollar, whole, frac: f"{sign}{dollar}{whole:,}{frac}",
        st.sampled_from(["", "-"]),
        st.sampled_from(["", "$"]),
        st.integers(min_value=0, max_value=10**9),
        st.sampled_from(["", ".5", ".05", ".005", ".995", ".12345"]),
    ),
)

time_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789/: ", max_size=20),
    st.builds(
        lambda mo, d, y, h, mi, s, pad: f"{pad}{mo:02d}/{d:02d}/{y} {h:02d}:{mi:02d}:{s:02d}{pad}",
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["2012", "2015", "13", "99", "1999", "0000"]),
        st.integers(0, 24),
        st.integers(0, 60),
        st.integers(0, 60),
        st.sampled_from(["", " "]),
    ),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_parser_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [money_by_hand(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_text, min_size=1, max_size=40))
def test_sale_time_parser_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_sale_time("t")).collect()]
    assert got == [time_by_hand(v) for v in values]


def test_line_ends_are_no_part_of_a_value(spark):
    from tillroll.functions.parsing import parse_money, parse_sale_time

    # made-up values with a stray line end
    df = spark.createDataFrame([("599\r", "01/02/2013 10:11:12\r"), ("599\n", "01/02/2013 10:11:12\n")], "m string, t string")
    assert all(r.m is None and r.t is None for r in df.select(parse_money("m").alias("m"), parse_sale_time("t").alias("t")).collect())
