"""One entry point per query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one stored table per feed.  Jobs that publish write
under the session's output root (``tillroll.session.output_root``) and into
the database named by ``tillroll.database`` (default ``retail``).
"""
