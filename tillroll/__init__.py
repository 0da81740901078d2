"""Retail analytics on Spark DataFrames.

The package turns raw retail feeds (catalog, customers, purchases, refunds,
customer-base extracts, tag tallies and delimited export lines) into typed
tables, reports, published outputs and streaming tables.  Every operation is
a DataFrame transformation, so Catalyst plans it and the work scales with the
cluster; nothing is gathered on the Spark driver.

Layout:

- ``functions``  column-level parsers (money, sale times) and calendar ranges
- ``sources``    declared schemas, feed readers and sinks
- ``operators``  reusable relational, key/value, text-line and graph operators
- ``plans``      the retail reports, analytics, data-quality checks and models
- ``streaming``  Structured Streaming ingestion with keyed upserts
- ``jobs``       one entry point per query, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
