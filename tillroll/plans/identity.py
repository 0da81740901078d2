"""Customer identity resolution: records that likely belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import min_label_components


def normalized_phone(phone: str = "phone_number") -> F.Column:
    """Digits of the phone number, last ten kept; NULL with fewer than ten digits."""
    digits = F.regexp_replace(F.col(phone), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def normalized_name(first: str = "customer_first_name", last: str = "customer_last_name") -> F.Column:
    """``FIRST|LAST`` trimmed and upper-cased; NULL when either part is NULL or empty."""
    f, l = F.upper(F.trim(F.col(first))), F.upper(F.trim(F.col(last)))
    ok = f.isNotNull() & l.isNotNull() & (f != "") & (l != "")
    return F.when(ok, F.concat_ws("|", f, l))


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, link key) rows: one key per shared phone, one per name in a phone area.

    A customer with no usable phone or name keeps one row with a NULL key.
    """
    phone = normalized_phone()
    name = normalized_name()
    keys = F.array(
        F.when(phone.isNotNull(), F.concat(F.lit("phone:"), phone)),
        F.when(phone.isNotNull() & name.isNotNull(), F.concat(F.lit("name:"), name, F.lit("|"), F.substring(phone, 1, 3))),
    )
    present = F.filter(keys, lambda k: k.isNotNull())
    return customers.select("customer_id", F.explode_outer(present).alias("link_key"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Each customer with ``cluster_id``, the smallest customer id of its cluster."""
    labels = min_label_components(identity_links(customers), "customer_id", "link_key")
    return labels.select("customer_id", F.col("label").alias("cluster_id"))
