"""Connected components of a graph of links, at any size and shape.

Every round rewires the links towards the smallest record in reach: first each
record's larger neighbours move to its smallest one, then its smaller
neighbours do.  Chains halve from round to round, so even a chain through
all records settles after a number of rounds that grows with the logarithm
of its length.  The number of links never grows, a record's neighbours are
never gathered in one place (only their minimum, by partial aggregation), and
each round is written to the shared checkpoint folder.  So are the minima: a
join of two stored tables can be split where one record has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def _rewired(links: DataFrame) -> DataFrame:
    """One round over links (node, to) with to < node."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    nearest = stored(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least")))
    outer = stored(
        both.where(F.col("to") > F.col("node"))
        .join(nearest, "node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )
    smallest = stored(outer.groupBy("node").agg(F.min("to").alias("least")))
    inner = (
        outer.join(smallest, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), "least")
    )
    return inner.union(smallest).distinct().toDF("node", "to")


def _settled(links: DataFrame) -> bool:
    """Whether every record has one link, to a record that has none."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        links.select("to", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return seen.where("out > 1 OR (out = 1 AND in = 1)").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)`` for every record in a link; the label is the smallest record of its component.

    Links with a null end are ignored; a record linked only with itself is its own component.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    alone = ends.where("a = b").select("a")
    current = stored(
        ends.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    while not _settled(current):
        current = stored(_rewired(current))
    labels = current.select("node", F.col("to").alias("label"))
    roots = current.select("to").union(alone).distinct().toDF("node")
    return labels.union(
        roots.join(labels.select("node"), "node", "left_anti").select("node", F.col("node").alias("label"))
    )


def min_label_components(memberships: DataFrame, record_col: str, key_col: str) -> DataFrame:
    """Label each record with the smallest record id it is connected to through shared keys.

    ``memberships`` has one row per (record, key) pair; records with only null keys are their
    own component.  Each record is linked with the smallest record of each of its keys, so a
    key shared by many records costs one link per record, never one per pair.
    """
    members = stored(
        memberships.select(F.col(record_col).alias("rec"), F.col(key_col).alias("key"))
        .where(F.col("rec").isNotNull())
        .distinct()
    )
    keyed = members.where(F.col("key").isNotNull())
    first = stored(keyed.groupBy("key").agg(F.min("rec").alias("first"), F.count("*").alias("n")).where("n > 1"))
    labels = connected_components(keyed.join(first, "key").select("rec", "first"), "rec", "first")
    return (
        members.select("rec")
        .distinct()
        .join(labels.withColumnRenamed("node", "rec"), "rec", "left")
        .select(F.col("rec").alias(record_col), F.coalesce("label", "rec").alias("label"))
    )
