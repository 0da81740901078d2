"""Key/value and text-line jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tillroll.jobs import keyed, lines

CASES = [
    (keyed.tag_count, keyed.TAG_COUNT_SQL),
    (keyed.tag_sum, keyed.TAG_SUM_SQL),
    (keyed.tag_max, keyed.TAG_MAX_SQL),
    (keyed.tag_min, keyed.TAG_MIN_SQL),
    (keyed.tag_values_list, keyed.TAG_VALUES_LIST_SQL),
    (keyed.tag_lookup, keyed.TAG_LOOKUP_SQL),
    (keyed.tag_notes_full_outer, keyed.TAG_NOTES_FULL_OUTER_SQL),
    (keyed.tag_counts_with_notes, keyed.TAG_COUNTS_WITH_NOTES_SQL),
    (lines.parse_export_lines, lines.PARSE_EXPORT_LINES_SQL),
    (lines.line_index, lines.LINE_INDEX_SQL),
    (lines.line_lengths, lines.LINE_LENGTHS_SQL),
    (lines.lines_of_length_37, lines.LINES_OF_LENGTH_37_SQL),
    (lines.line_fields, lines.LINE_FIELDS_SQL),
    (lines.lines_by_prefix, lines.LINES_BY_PREFIX_SQL),
    (lines.total_line_length, lines.TOTAL_LINE_LENGTH_SQL),
    (lines.render_customer_lines, lines.RENDER_CUSTOMER_LINES_SQL),
    (lines.zip_line_pairs, lines.ZIP_LINE_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_sf001, duck_odd, job, sql, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(job(spark, tables_dir(folder)), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sorted_pairs_keep_order(spark, duck_sf001, duck_odd, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(keyed.sort_tag_pairs(spark, tables_dir(folder)), con, keyed.SORT_TAG_PAIRS_SQL, ordered=True)


def test_partition_profile_adds_up(spark, duck_sf001):
    rows = spark_rows(keyed.tag_partition_profile(spark, tables_dir("sf0.01")))
    total_rows, total_tally = duck_sf001.execute("SELECT count(*), sum(tally) FROM tag_tallies").fetchone()
    assert sum(r[1] for r in rows) == total_rows
    assert sum(r[2] or 0 for r in rows) == total_tally
