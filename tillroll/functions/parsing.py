"""Parsers for the text fields of the retail feeds.

Money and sale times arrive as text.  Both parsers are built from native
Spark expressions (regular-expression match, ``try_cast``,
``try_make_timestamp_ntz``) so they run inside whole-stage code generation and
never raise under ANSI mode: text that does not fit the format becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)

# Accepted money text, after surrounding blanks are removed: an optional
# leading minus, an optional dollar sign, digits (plain, or grouped by commas
# in threes) and an optional fraction.
MONEY_PATTERN = r"^-?\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?\z"

# Accepted sale-time text: month/day/year hour:minute:second, with a four- or
# two-digit year.  Two-digit years mean 20yy.
SALE_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/([0-9]{4}|[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(text: Column | str) -> Column:
    """Money text to ``decimal(18,2)``; NULL for anything that is not money.

    ``'$1,250.50'`` gives 1250.50, ``'599'`` 599.00, ``'-$5'`` -5.00 and
    ``'$1.005'`` 1.01 (more than two decimals round half up).  ``'12,99'``,
    ``'n/a'``, ``''``, ``'$'`` and NULL give NULL.
    """
    t = F.trim(_col(text))
    digits = F.regexp_replace(t, r"[$,]", "")
    return F.when(t.rlike(MONEY_PATTERN), digits.try_cast(MONEY_TYPE))


def parse_sale_time(text: Column | str) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` or ``MM/dd/yy HH:mm:ss`` text to TIMESTAMP_NTZ.

    The value is built from its parts, so no session time zone or daylight
    saving gap can shift it.  Impossible dates (02/30, month 13, second 60,
    year 0000), other layouts (ISO text, empty, words) and NULL give NULL.
    """
    t = F.trim(_col(text))
    long_year = F.length(t) == 19
    year = F.when(long_year, F.substring(t, 7, 4).try_cast("int")).otherwise(
        F.substring(t, 7, 2).try_cast("int") + F.lit(2000)
    )
    month = F.substring(t, 1, 2).try_cast("int")
    day = F.substring(t, 4, 2).try_cast("int")
    hour = F.substring(t, -8, 2).try_cast("int")
    minute = F.substring(t, -5, 2).try_cast("int")
    second = F.substring(t, -2, 2).try_cast("int")
    valid = t.rlike(SALE_TIME_PATTERN) & (second < 60) & (year >= 1)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def blank_to_null(text: Column | str) -> Column:
    """An empty string becomes NULL, as an empty delimited field would."""
    c = _col(text)
    return F.when(c != "", c)
