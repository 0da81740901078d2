"""Output sinks: delimited files, ORC, text lines and catalog tables.

Writers of files replace their target.  Published tables keep one folder per
version, so that rows read from an earlier version stay readable.
``single_file=True`` funnels the last stage into one task, so it is meant for
small, already aggregated results (a report), never for a fact table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_PROPERTY = "tillroll.source"


def _shape(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def write_csv(df: DataFrame, path: str, single_file: bool = True, sep: str = ",") -> str:
    """Replace ``path`` with comma-separated files that have a header.

    Leading and trailing blanks are kept: product names end in a blank that a
    default CSV writer would strip.
    """
    (
        _shape(df, single_file)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read what ``write_csv`` wrote, with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_orc(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace ``path`` with an ORC folder."""
    _shape(df, single_file).write.mode("overwrite").orc(path)
    return path


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC file or folder with the schema stored in its footers."""
    return spark.read.orc(path)


def write_text(df: DataFrame, column: str, path: str, single_file: bool = False) -> str:
    """Replace ``path`` with text files holding one line per row of ``column``."""
    _shape(df.select(column), single_file).write.mode("overwrite").text(path)
    return path


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write a new version of the catalog table ``name`` under ``path``; returns the rows of this version.

    Each version has a folder of its own.  The table points to the old one until the new one is
    complete, and rows returned by earlier calls stay as they were.  Old versions are never removed
    here: expire them by the rules of the store.  ``source`` notes in the table's properties what it
    was built from.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    fresh = f"{name}_{version}"
    folder = f"{path.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists").format("parquet").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(fresh)
    if source is not None:
        note_source(spark, fresh, source)
    rows = spark.read.schema(spark.table(fresh).schema).option("basePath", folder).parquet(folder)
    free_name(spark, name)
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    return rows


def free_name(spark: SparkSession, name: str) -> None:
    """Take a table's name out of the catalog; its files stay.  A table that owns its files is refused."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name} owns its files, which would be lost: drop or rename it first")
        spark.sql(f"DROP TABLE {name}")


def note_source(spark: SparkSession, name: str, source: str) -> None:
    """Note in a table's properties what it was built from."""
    quoted = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{quoted}')")


def table_source(spark: SparkSession, name: str) -> str | None:
    """What a table was built from, if its properties say so."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == SOURCE_PROPERTY).first()
    return properties["value"] if properties else None


def create_table(df: DataFrame, name: str, path: str) -> str:
    """Create the catalog table ``name``; fail if it already exists."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return name
