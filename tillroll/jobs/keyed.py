"""Entry points for the key/value operators over the tag tallies.

Tags compare exactly: case and blanks matter and the NULL tag is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import keyed
from tillroll.sources.feeds import FeedSet

LOOKUP_TAG = "clearance"


def _tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedSet(spark, tables_dir).tag_tallies()


def tag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.count_by_key(_tallies(spark, tables_dir), "tag", "pair_count")


def tag_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.sum_by_key(_tallies(spark, tables_dir), "tag", "tally", "total_tally")


def tag_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.max_by_key(_tallies(spark, tables_dir), "tag", "tally", "max_tally")


def tag_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.min_by_key(_tallies(spark, tables_dir), "tag", "tally", "min_tally")


def tag_values_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.values_by_key(_tallies(spark, tables_dir), "tag", "tally", "tallies")


def tag_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.lookup_key(_tallies(spark, tables_dir), "tag", "tally", LOOKUP_TAG)


def tag_notes_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = FeedSet(spark, tables_dir)
    joined = keyed.full_outer_by_key(feeds.tag_tallies(), feeds.tag_notes(), "tag")
    return joined.select("tag", "tally", "note")


def tag_counts_with_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count per tag, joined to the note of tags that have one.

    The counts are one row per tag, so the join never meets the hot tag's rows.
    """
    feeds = FeedSet(spark, tables_dir)
    counts = keyed.count_by_key(feeds.tag_tallies(), "tag", "pair_count")
    return counts.join(feeds.tag_notes(), "tag", "inner").select("tag", "pair_count", "note")


def sort_tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.sort_pairs(_tallies(spark, tables_dir), "tag", "tally")


def tag_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and tally subtotal per partition of the stored tallies, largest first."""
    profile = keyed.partition_profile(_tallies(spark, tables_dir), "tally")
    return profile.withColumnRenamed("value_total", "tally_total").orderBy(F.col("row_count").desc())


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

TAG_COUNT_SQL = "SELECT tag, count(*)::BIGINT AS pair_count FROM tag_tallies GROUP BY tag"

TAG_SUM_SQL = "SELECT tag, sum(tally)::BIGINT AS total_tally FROM tag_tallies GROUP BY tag"

TAG_MAX_SQL = "SELECT tag, max(tally) AS max_tally FROM tag_tallies GROUP BY tag"

TAG_MIN_SQL = "SELECT tag, min(tally) AS min_tally FROM tag_tallies GROUP BY tag"

TAG_VALUES_LIST_SQL = """
SELECT tag, coalesce(list_sort(list(tally) FILTER (WHERE tally IS NOT NULL)), []::INTEGER[]) AS tallies
FROM tag_tallies GROUP BY tag
"""

TAG_LOOKUP_SQL = "SELECT tally FROM tag_tallies WHERE tag = 'clearance'"

TAG_NOTES_FULL_OUTER_SQL = """
SELECT coalesce(t.tag, n.tag) AS tag, t.tally, n.note
FROM tag_tallies t FULL OUTER JOIN tag_notes n ON t.tag = n.tag
"""

TAG_COUNTS_WITH_NOTES_SQL = """
SELECT c.tag, c.pair_count, n.note
FROM (SELECT tag, count(*)::BIGINT AS pair_count FROM tag_tallies GROUP BY tag) c
JOIN tag_notes n ON c.tag = n.tag
"""

SORT_TAG_PAIRS_SQL = "SELECT tag, tally FROM tag_tallies ORDER BY tag ASC NULLS FIRST, tally ASC NULLS FIRST"
